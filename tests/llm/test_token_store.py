import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from podiumcast.llm import subwords
from podiumcast.llm.addressable_codes import AddressableCodes
from podiumcast.llm.corpus import read_documents
from podiumcast.llm.subwords import SubwordEncoder, load_tokenizer_definition
from podiumcast.llm.token_store import (
    open_token_file,
    read_token_store,
    write_token_store,
)
from tests.helpers import input_rows, sorted_rows


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(load_tokenizer_definition())


@pytest.mark.parametrize("different_ids", [0, 1, 256, 257, 70_000])
def test_serialized_codes_support_random_access(different_ids):
    rng = np.random.default_rng(different_ids)
    ids = rng.permutation(
        np.repeat(np.arange(different_ids) * 3, rng.integers(1, 4, different_ids))
    )
    codes = AddressableCodes.from_buffer(
        b"".join(AddressableCodes.encode(np.array_split(ids, 3)).sections())
    )
    positions = rng.permutation(len(ids))
    assert len(codes) == len(ids) and (codes.take(positions) == ids[positions]).all()


def test_rejects_invalid_files_and_unsupported_tokenizers():
    with pytest.raises(ValueError, match="not a token file"):
        AddressableCodes.from_buffer(b"something else")
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_tokenizer_definition(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@pytest.mark.parametrize("cache_size", [16, 1 << 16])
def test_cached_encoder_matches_reference_tokenizer(tokenizer, monkeypatch, cache_size):
    monkeypatch.setattr(subwords, "CACHED_PIECES", cache_size)
    monkeypatch.setattr(subwords, "CACHED_IDS", cache_size)
    rng = random.Random(1)
    encoder = SubwordEncoder(load_tokenizer_definition())
    parts = [
        *"    \n\n\t\r.,'!<1é×÷ß日😀\x00\x1c\x85\xa0 　",
        "the",
        "It",
        "'s",
        "'ll",
        "<|endoftext|>",
        "x" * 40,
    ]
    for _ in range(30):
        texts = [
            None,
            "",
            *["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(200)],
        ]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected
    assert encoder.encode(pa.array([None, ""], pa.string()))[1].tolist() == [0, 0]


def test_token_store_round_trips_texts_and_supports_random_access(
    spark, medium, tokenizer, tmp_path
):
    docs_df = read_documents(spark, medium)
    index = write_token_store(
        docs_df.union(docs_df),
        f"{tmp_path}/a store",
        end_id=70_000,
        tokens_per_file=1000,
    ).toPandas()
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "a store/tokens/000000-0000-lost.dac").write_bytes(b"half")

    texts = {row["doc_id"]: row["text"] for row in input_rows(medium, "documents")}
    stored = sorted_rows(
        read_token_store(spark, f"{tmp_path}/a store"), "start", "doc_id", "ids"
    )
    assert [doc_id for _, doc_id, _ in stored] == sorted([*texts] * 2)
    assert all(
        tokenizer.decode(np.frombuffer(ids, "<u4")[:-1]) == texts[doc_id]
        for _, doc_id, ids in stored[::7]
    )

    stream = np.frombuffer(b"".join(ids for _, _, ids in stored), "<u4")
    for row in index.sample(50, random_state=1).itertuples():
        positions = np.array([row.n_tokens // 2, row.n_tokens - 1])
        token_ids = open_token_file(f"{tmp_path}/a store/tokens/{row.file}").take(
            row.offset + positions
        )
        assert token_ids.tolist() == [stream[row.start + positions[0]], 70_000]
    assert index["file"].nunique() > 4
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.dac")) < 1.6 * len(
        stream
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, f"{tmp_path}/a store", end_id=2)
