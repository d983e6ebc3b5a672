"""Tests for a task's memory usage when building a token file."""

import tracemalloc

import numpy as np

from podiumcast.llm import token_store
from podiumcast.llm.addressable_codes import AddressableCodes


def test_token_ids_are_not_buffered_in_memory():
    block = (np.arange(50_000) % 1000).astype(np.uint16)
    encoded = (
        (block.copy(), np.array([len(block)]), [doc_id]) for doc_id in range(101)
    )
    batches = token_store._spool_file_batches(encoded, 100 * len(block))
    tracemalloc.start()
    batch = next(batches)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 20 * block.nbytes

    ids, counts, doc_ids = batch
    assert (
        AddressableCodes.encode(ids).take(np.arange(counts.sum()))
        == np.tile(block, 100)
    ).all()
    assert doc_ids == list(range(100)) and [
        remaining_doc_ids for _, _, remaining_doc_ids in batches
    ] == [[100]]
