"""Readers for input tables, raw files and pages, and writers for stored tables."""
