"""Build word shingle sets and compare queries with the members of a group by Jaccard similarity."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from podiumcast.llm.arrays import (
    ODD_MULTIPLIER,
    distinct,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
)
from podiumcast.llm.words import Words

# A token shared by more than this fraction of all pairs is cheaper to count by matrix product than pair by pair.
_DENSITY_THRESHOLD = 1 / 256
_TOKENS_PER_PRODUCT = 1024
_PAIRS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their ``shingle_words``-word shingle sets have at least ``percent`` Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 1 to 100 percent."
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text with too few words, but not zero, gets one."""
        words = Words(texts, lower=True)
        shingles = words.pattern_hashes(range(self.shingle_words))
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.shingle_words:
                sets.append(distinct(shingles[start : end - self.shingle_words + 1]))
            else:
                positional_hashes = mix64(
                    words.hashes[start:end]
                    + np.arange(end - start, dtype=np.uint64) * ODD_MULTIPLIER
                )
                sets.append(
                    positional_hashes.sum(keepdims=True)
                    if end > start
                    else positional_hashes
                )
        return sets

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size must share with any linked set."""
        return -(-size * self.percent // 100)


class ShingleSetGroup:
    """Shingle sets of similar documents, stored as their token union and an inverted index from token to members."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        sort_order = np.argsort(tokens, kind="stable")
        self._holders = np.repeat(np.arange(len(sets)), self.sizes)[sort_order]
        self._first_holder, self._holder_counts = find_runs(tokens[sort_order])
        self.union = tokens[sort_order[self._first_holder]]

    def links(
        self, queries: list[np.ndarray], similarity: SimilarityConfig
    ) -> np.ndarray:
        """Return a boolean query-by-member matrix marking the pairs that meet the similarity threshold.

        A query's overlap with the union is an upper bound on its overlap with any member, so only
        queries that reach the minimum overlap with the union are compared with individual members.
        """
        linked = np.zeros((len(queries), len(self.sizes)), bool)
        candidates, union_positions = [], []
        for query_idx, tokens in enumerate(queries):
            positions = np.searchsorted(self.union, tokens)
            positions = positions[self.union.take(positions, mode="clip") == tokens]
            if len(positions) >= similarity.least_overlap(len(tokens)):
                candidates.append(query_idx)
                union_positions.append(positions)
        for query_idx, overlap in zip(
            candidates, self._overlaps(union_positions) if candidates else []
        ):
            overlap = overlap.astype(np.int64)
            linked[query_idx] = 100 * overlap >= similarity.percent * (
                len(queries[query_idx]) + self.sizes - overlap
            )
        return linked

    def _overlaps(self, queries: list[np.ndarray]) -> np.ndarray:
        """Return the intersection size of every query-member pair. Queries are given as positions in the union."""
        overlaps = np.zeros((len(queries), len(self.sizes)), np.int32)
        positions = np.concatenate(queries)
        query_indices = np.repeat(
            np.arange(len(queries)), [len(query) for query in queries]
        )
        pair_counts = (
            np.bincount(positions, minlength=len(self.union)) * self._holder_counts
        )
        is_dense = pair_counts > max(_DENSITY_THRESHOLD * overlaps.size, 16)

        dense_tokens = np.flatnonzero(is_dense)
        columns = np.where(is_dense, np.cumsum(is_dense) - 1, -1)[positions]
        for start in range(0, len(dense_tokens), _TOKENS_PER_PRODUCT):
            tokens = dense_tokens[start : start + _TOKENS_PER_PRODUCT]
            query_matrix, member_matrix = (
                np.zeros((n_rows, len(tokens)), np.float32) for n_rows in overlaps.shape
            )
            in_batch = (columns >= start) & (columns < start + len(tokens))
            query_matrix[query_indices[in_batch], columns[in_batch] - start] = 1
            member_matrix[
                self._holders_of(tokens),
                np.repeat(np.arange(len(tokens)), self._holder_counts[tokens]),
            ] = 1
            overlaps += (query_matrix @ member_matrix.T).astype(np.int32)

        query_indices = query_indices[columns < 0]
        positions = positions[columns < 0]
        for start, length in zip(
            *find_runs(
                lengths_to_offsets(self._holder_counts[positions])[:-1]
                // _PAIRS_PER_STEP
            )
        ):
            tokens = positions[start : start + length]
            rows = np.repeat(
                query_indices[start : start + length], self._holder_counts[tokens]
            )
            np.add.at(
                overlaps.reshape(-1),
                rows * len(self.sizes) + self._holders_of(tokens),
                np.int32(1),
            )
        return overlaps

    def _holders_of(self, positions: np.ndarray) -> np.ndarray:
        return self._holders[
            concat_ranges(self._first_holder[positions], self._holder_counts[positions])
        ]


def find_local_components(linked: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the minimum document id in each query's connected component.

    ``linked`` is the matrix from :meth:`ShingleSetGroup.links`. The members must be the first queries.
    """
    component_ids = doc_ids.copy()
    n_members = linked.shape[1]
    unvisited = np.ones(len(linked), bool)
    for seed in range(n_members):
        if not unvisited[seed]:
            continue
        visited, frontier = [], np.array([seed])
        while len(frontier):
            unvisited[frontier] = False
            visited.append(frontier)
            is_adjacent = linked[:, frontier[frontier < n_members]].any(axis=1)
            is_adjacent[:n_members] |= linked[frontier].any(axis=0)
            frontier = np.flatnonzero(is_adjacent & unvisited)
        component = np.concatenate(visited)
        component_ids[component] = doc_ids[component].min()
    return component_ids
