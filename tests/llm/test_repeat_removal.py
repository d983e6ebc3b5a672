"""Tests for the two operators that remove duplicate word sequences from documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from podiumcast.llm.fm_index import FMIndex, WaveletTree
from podiumcast.llm.passages import WindowConfig
from podiumcast.llm.substring_dedup import find_by_backward_search
from podiumcast.llm.suffix_dedup import SparseSuffixArray, find_by_suffix_array
from podiumcast.llm.words import Words
from tests.llm import brute_force


def test_wavelet_tree_rank_and_range_minimum():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 37, 300)
    tree = WaveletTree(values)
    queries = rng.choice(values, 200)
    positions = rng.integers(0, 301, 200)
    assert tree.rank(queries, positions).tolist() == [
        (values[:pos] == value).sum() for value, pos in zip(queries, positions)
    ]
    spans = np.sort(rng.choice(301, (2, 100), replace=False), axis=0)
    assert tree.minimum(spans).tolist() == [
        values[start:end].min() for start, end in spans.T
    ]


def test_fm_index_matching_statistics_for_streamed_text():
    rng = np.random.default_rng(2)
    text = np.append(rng.integers(1, 4, 500), 0)
    stream = rng.integers(1, 4, 200)
    index = FMIndex(text, np.arange(len(text)) // 50, depth=7)
    lengths, spans = index.matching_statistics(stream, np.arange(1, 201))
    text_str = "".join(map(str, text))
    stream_str = "".join(map(str, stream))
    for end, length, doc_id in zip(range(1, 201), lengths, index.first_owner(spans)):
        assert length == max(
            size
            for size in range(min(end, 7) + 1)
            if stream_str[end - size : end] in text_str
        )
        assert doc_id == text_str.index(stream_str[end - length : end]) // 50


def test_sparse_suffix_array_sorts_suffixes_and_computes_lcp():
    array = SparseSuffixArray(
        Words(pa.array(["a b a b c", "a b a"])), np.array([0, 2, 3, 5, 7]), depth=4
    )
    assert (array.starts.tolist(), array.common.tolist()) == (
        [7, 5, 0, 2, 3],
        [0, 1, 3, 2, 0],
    )


@pytest.mark.parametrize("length", [1, 2, 5, 9])
@pytest.mark.parametrize("letters", ["a", "ab", "abc"])
def test_both_indexes_find_exactly_the_windows_seen_in_earlier_documents(
    length, letters
):
    rng = random.Random(length)
    texts = [rng.choices(letters, k=rng.randint(length, 30)) for _ in range(60)]
    doc_ids = np.array([rng.randint(-9, 9) for _ in texts])
    words, first_doc_id = Words(pa.array([" ".join(text) for text in texts])), {}
    for doc_id, text in sorted(zip(doc_ids, texts), reverse=True):
        first_doc_id |= dict.fromkeys(brute_force.windows(text, length), doc_id)
    expected = [
        offset + pos
        for offset, doc_id, text in zip(words.offsets, doc_ids, texts)
        for pos, window in enumerate(brute_force.windows(text, length))
        if first_doc_id[window] < doc_id
    ]
    assert find_by_backward_search(words, doc_ids, length).tolist() == expected
    assert (
        find_by_suffix_array(
            words, doc_ids, WindowConfig(length, length // 3 + 1)
        ).tolist()
        == expected
    )
