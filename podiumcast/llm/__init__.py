"""Prepare a text corpus for language-model training: score, scan, deduplicate, mix and tokenize it."""
