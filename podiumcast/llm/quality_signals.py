"""Compute the signals used by the quality rules in a single pass over the texts."""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from podiumcast.llm.arrays import run_start_mask, factorize, mix64
from podiumcast.llm.corpus import select_document_texts
from podiumcast.llm.words import Words, alphanumeric, iter_blocks, not_space

REPEAT_WINDOW_WORDS = 8
_WHITE_SPACE = b" \t\n\v\f\r"

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was on with as be by are this at from
    der die und den von zu das sich mit des auf für ist im nicht dem ein eine als
    de la le et les en un du une que est pour par dans avec qui pas sur au
    el y los las se del por con no una su para es al lo""".split()
# Common English insults.
INSULTS = """
    idiot idiots moron morons imbecile stupid dumb loser losers pathetic worthless clown fool jerk
    scum trash garbage disgusting ugly hate""".split()

# Byte values included in each character count. A code point is counted by its UTF-8 leading byte.
_BYTE_CLASSES = {
    "word_chars": bytes({*range(0x80), *range(0xC0, 0x100)} - {*_WHITE_SPACE}),
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode()
    + bytes(range(0xC3, 0xE2))
    + bytes(range(0xE3, 0xEE)),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
}
SIGNAL_COLUMNS = [
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_bare_marks",
    "n_doubled_marks",
    "n_function_words",
    "n_insults",
]


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    spans = pairwise(words.text_offsets)
    histograms = np.array(
        [np.bincount(words.data[start:end], minlength=256) for start, end in spans]
    )
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    counts = []
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        lines = [line for line in text.split(b"\n") if line.strip(_WHITE_SPACE)]
        counts.append((len(lines), len(lines) - len(set(lines))))
    return dict(zip(["n_lines", "n_dup_lines"], np.array(counts).T))


def _repetition_counts(words: Words) -> dict[str, np.ndarray]:
    starts = np.flatnonzero(words.room >= REPEAT_WINDOW_WORDS)
    text_salts = mix64(np.arange(len(words.counts), dtype=np.uint64))[
        words.text_no[starts]
    ]
    window_codes = factorize(
        words.pattern_hashes(range(REPEAT_WINDOW_WORDS))[starts] ^ text_salts
    )
    duplicate_starts = starts[np.bincount(window_codes)[window_codes] > 1]
    newly_covered = np.minimum(
        np.diff(duplicate_starts, prepend=-REPEAT_WINDOW_WORDS), REPEAT_WINDOW_WORDS
    )
    return {
        "n_repeat_words": words.per_text(duplicate_starts, newly_covered).astype(
            np.int64
        ),
        "n_stutters": words.per_text(~run_start_mask(words.hashes, words.text_no)),
    }


def _punctuation_counts(words: Words) -> dict[str, np.ndarray]:
    first_byte = words.data[words.starts]
    last_byte = words.data[words.ends - 1]
    second_last_byte = words.data[words.ends - 2]
    ends_with_punct = ~alphanumeric(last_byte)
    has_repeated_punct = (
        ends_with_punct
        & (last_byte == second_last_byte)
        & (last_byte != ord("."))
        & not_space(second_last_byte)
    )
    return {
        "n_bare_marks": words.per_text(
            ends_with_punct
            & ~alphanumeric(first_byte)
            & (words.ends - words.starts <= 3)
        ),
        "n_doubled_marks": words.per_text(has_repeated_punct),
    }


def _vocabulary_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts, alphanumeric, lower=True)
    vocab_hashes = pa.array(Words(pa.array([*FUNCTION_WORDS, *INSULTS])).hashes)
    vocab_idx = pc.index_in(words.hashes, vocab_hashes).fill_null(-1).to_numpy()
    return {
        "n_function_words": words.per_text(
            (vocab_idx >= 0) & (vocab_idx < len(FUNCTION_WORDS))
        ),
        "n_insults": words.per_text(vocab_idx >= len(FUNCTION_WORDS)),
    }


def _compute_batch_signals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        texts, words = block["text"], Words(block["text"])
        counts = (
            {"n_words": words.counts} | _character_counts(words) | _line_counts(texts)
        )
        counts |= (
            _repetition_counts(words)
            | _punctuation_counts(words)
            | _vocabulary_counts(texts)
        )
        yield pa.record_batch(
            {"doc_id": block["doc_id"]}
            | {name: counts[name] for name in SIGNAL_COLUMNS}
        )


def compute_quality_signals(docs_df: DataFrame) -> DataFrame:
    """Compute the ``SIGNAL_COLUMNS`` counts for each document; all are 0 for a null or empty text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts words covered by 8-grams that occur more than once in the text, and ``n_stutters`` words
    equal to the previous word. ``n_bare_marks`` counts short punctuation tokens such as ``|``, and
    ``n_doubled_marks`` words ending in repeated punctuation such as ``!!``.
    """
    return select_document_texts(docs_df).mapInArrow(
        _compute_batch_signals,
        ", ".join(f"{name} bigint" for name in ["doc_id", *SIGNAL_COLUMNS]),
    )
