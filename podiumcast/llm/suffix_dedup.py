"""Deduplicate long passages using sparse suffix arrays.

Only suffixes that begin at a minimiser are indexed, about one in twenty. Sampling is content-defined, so two
copies of a long enough passage index a suffix at the same relative offset. :mod:`podiumcast.llm.passages`
shuffles the context of equal minimisers to the same shard. Within a shard, the suffixes are sorted, adjacent
suffixes are compared to extend matches to the right, and matches are then extended to the left word by word.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from podiumcast.llm.arrays import distinct, group_minimum, factorize
from podiumcast.llm.passages import WindowConfig, remove_repeats
from podiumcast.llm.words import Words


class SparseSuffixArray:
    """Sampled suffixes of a block of passages, stored as ``starts`` and sorted by their first ``depth`` words.

    ``common`` is the longest common prefix (LCP) length of each suffix and its predecessor, capped at ``depth``.
    """

    def __init__(self, passages: Words, starts: np.ndarray, depth: int):
        self._passages = passages
        self._symbols = factorize(passages.hashes) + 1
        for offset in reversed(range(depth)):
            starts = starts[np.argsort(self.word_at(starts, offset), kind="stable")]
        self.starts = starts
        self.common = np.zeros(len(starts), np.int64)
        matching = np.arange(1, len(starts))
        for offset in range(depth):
            word = self.word_at(starts[matching], offset)
            matching = matching[
                (word == self.word_at(starts[matching - 1], offset)) & (word > 0)
            ]
            self.common[matching] += 1

    def word_at(self, starts: np.ndarray, offset: int) -> np.ndarray:
        """Return the symbol ``offset`` words from each start, or 0 if that is outside its passage."""
        positions = starts + offset
        passage_idx = self._passages.text_no[starts]
        in_bounds = (positions >= self._passages.offsets[passage_idx]) & (
            positions < self._passages.offsets[passage_idx + 1]
        )
        return self._symbols.take(positions, mode="clip") * in_bounds


def find_by_suffix_array(
    passages: Words, doc_ids: np.ndarray, windows: WindowConfig
) -> np.ndarray:
    """Return the start positions of windows also found in a passage with a lower ``doc_id``."""
    suffix_array = SparseSuffixArray(
        passages,
        distinct(windows.minimisers(passages)[2]).astype(np.int64),
        windows.length,
    )
    suffix_doc_ids = doc_ids[passages.text_no[suffix_array.starts]]
    duplicate_starts = []

    # Matching ``left`` words to the left requires that many fewer to the right. Suffixes that match that far
    # to the right form a contiguous run; ``context_ids`` separates those whose left context differs.
    rows = np.arange(len(suffix_array.starts))
    context_ids = np.cumsum(suffix_array.common < windows.anchor_length)
    for left in range(windows.choices):
        run_ids = np.cumsum(suffix_array.common < windows.length - left)[rows]
        is_duplicate = suffix_doc_ids[rows] > group_minimum(
            factorize(run_ids << 32 | context_ids), suffix_doc_ids[rows]
        )
        duplicate_starts.append(suffix_array.starts[rows[is_duplicate]] - left)

        prev_word = suffix_array.word_at(suffix_array.starts[rows], -left - 1)
        context_ids = factorize(context_ids << 32 | prev_word)
        can_extend = (prev_word > 0) & (np.bincount(context_ids)[context_ids] > 1)
        rows = rows[can_extend]
        context_ids = context_ids[can_extend]
    return distinct(np.concatenate(duplicate_starts))


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every passage of ``min_words`` or more words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly. The first document keeps a passage,
    and repeats within one document are kept. The result has ``doc_id``, ``n_words``, ``n_removed``, the
    removed ``spans`` as word offsets, and the remaining ``text``.

    Null or empty texts have no words and are returned unchanged, and long texts are not truncated.
    Rows are deduplicated by ``doc_id``, and rows with a null ``doc_id`` are dropped. Empty input yields no
    rows. Other columns are ignored.
    """
    windows = WindowConfig(min_words, anchor_length=max(min_words // 3, 1))
    return remove_repeats(docs, windows, partial(find_by_suffix_array, windows=windows))
