"""Deduplicate word sequences using one FM-index per shard.

:mod:`podiumcast.llm.passages` partitions the corpus so that all copies of a window land in the same shard.
Each shard is indexed and its passages are queried against the index: backward search gives the matching
statistic of every word, and matches that reach the threshold and occur in an earlier document are reported.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from podiumcast.llm.arrays import factorize
from podiumcast.llm.fm_index import FMIndex
from podiumcast.llm.passages import WindowConfig, remove_repeats
from podiumcast.llm.words import Words

_SEARCHES_PER_STEP = 1 << 13


def find_by_backward_search(
    passages: Words, doc_ids: np.ndarray, threshold: int
) -> np.ndarray:
    """Return the start positions of ``threshold``-word windows also found in a passage with a lower ``doc_id``."""
    # Terminate each passage with the sentinel 0 so that matches cannot cross passage boundaries.
    symbols = np.insert(factorize(passages.hashes) + 1, passages.offsets[1:], 0)
    doc_ranks = np.repeat(
        np.unique(doc_ids, return_inverse=True)[1], passages.counts + 1
    )
    index = FMIndex(symbols, doc_ranks, threshold)

    candidates = np.flatnonzero(passages.room >= threshold)
    duplicate_starts = []
    for starts in np.array_split(candidates, len(candidates) // _SEARCHES_PER_STEP + 1):
        ends = starts + passages.text_no[starts] + threshold
        # Every query matches itself in the index, so a duplicate requires a second occurrence.
        lengths, spans = index.matching_statistics(symbols, ends, occurrences=2)
        matches = np.flatnonzero(lengths >= threshold)
        duplicate_starts.append(
            starts[
                matches[
                    index.first_owner(spans[:, matches]) < doc_ranks[ends[matches] - 1]
                ]
            ]
        )
    return np.concatenate(duplicate_starts)


def remove_repeated_substrings(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly. Matches are computed on the original input, so
    the first document keeps a sequence and repeats within one document are kept. The result has ``doc_id``,
    ``n_words``, ``n_removed``, the removed ``spans`` as word offsets, and the remaining ``text``.

    Null or empty texts have no words and are returned unchanged, and long texts are not truncated.
    Rows are deduplicated by ``doc_id``, and rows with a null ``doc_id`` are dropped. Empty input yields no
    rows. Other columns are ignored.
    """
    windows = WindowConfig(min_words, anchor_length=max(min_words // 2, 1))
    return remove_repeats(
        docs, windows, partial(find_by_backward_search, threshold=min_words)
    )
