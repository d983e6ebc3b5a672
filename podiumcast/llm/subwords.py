"""Encode text as subword ids with a byte-level BPE tokenizer from the ``tokenizers`` library.

These tokenizers never merge across word boundaries, so texts are split into pieces at those boundaries and
only pieces missing from the worker's cache are passed to the library. The ids match the library's output.
"""

import codecs
import json
import os
import re
from collections.abc import Callable
from itertools import batched, chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from podiumcast.llm.arrays import lengths_to_offsets, concat_ranges
from podiumcast.llm.words import PADDING, between, padded_bytes, span_hashes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHED_PIECES = 1 << 22
CACHED_IDS = 1 << 23
_PIECES_PER_CALL = 32

_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+")
# This byte never occurs in UTF-8, so no merge crosses it.
_SEPARATOR = b"\xff"
# Byte-to-character mapping of the vocabulary: printable bytes map to themselves, the rest to code points from 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def load_tokenizer_definition(path: str | None = None) -> str:
    """Validate a tokenizer file and return its JSON text. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR.")
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and "merges" in config["model"]
    )
    modifies_text = (
        config["normalizer"]
        or config["truncation"]
        or config["padding"]
        or pre_tokenizer.get("add_prefix_space")
    )
    unsupported_tokens = [
        token
        for token in config["added_tokens"]
        if token["lstrip"]
        or token["rstrip"]
        or token["content"][0] != "<"
        or min(token["content"]) <= "."
    ]
    if not is_byte_bpe or modifies_text or unsupported_tokens:
        raise ValueError(
            f"{path or DEFAULT_TOKENIZER} is not a plain byte-level BPE tokenizer."
        )
    return definition


def vocabulary_size(definition: str) -> int:
    return Tokenizer.from_str(definition).get_vocab_size()


def _piece_spans(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split padded texts at guaranteed pre-tokenizer boundaries and return each piece's start and end offsets."""
    current_byte = data[1:-1]
    is_letter = between(data | 0x20, "a", "z")
    # The UTF-8 lead bytes 0xC3 to 0xE0 never begin a whitespace character.
    begins_word = is_letter | between(data, "\xc3", "\xe0")
    # The lead byte 0xC3 covers accented letters, but also the multiplication and division signs.
    ends_letter = is_letter | (np.roll(data == 0xC3, 1) & (data | 0x20 != 0xB7))
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:-1] = (current_byte == ord(" ")) & begins_word[2:]
    is_boundary[1:-1] |= (
        (current_byte == ord(" ")) | (current_byte == ord("\n"))
    ) & between(data[:-2], "!", "~")
    is_boundary[1:-1] |= (current_byte <= ord(".")) & ends_letter[:-2]

    text_starts = text_offsets[:-1]
    text_ends = text_offsets[1:] - len(PADDING)
    non_empty = text_ends > text_starts
    is_boundary[text_ends[:, None] + np.arange(len(PADDING))] = False
    is_boundary[text_starts[non_empty]] = True
    starts = np.flatnonzero(is_boundary)
    ends = np.roll(starts, -1)
    ends[np.searchsorted(starts, text_ends[non_empty]) - 1] = text_ends[non_empty]
    return starts, ends


class SubwordEncoder:
    """A tokenizer with a fixed-size, direct-mapped cache whose slots map piece hashes to ranges in a pool of ids."""

    def __init__(self, definition: str, cached_pieces: int | None = None):
        self._cached_pieces = cached_pieces or CACHED_PIECES
        self._tokenizer = Tokenizer.from_str(definition)
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self._tokenizer.get_vocab(
            with_added_tokens=False
        ).items():
            self._token_bytes[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

        self._merger = Tokenizer(self._tokenizer.model)
        separator = _BYTE_CHARACTERS[_SEPARATOR[0]]
        self._separator_id = self._merger.token_to_id(separator)
        tokens_with_separator = [
            token for token in self._merger.get_vocab() if separator in token
        ]
        self._can_separate = (
            tokens_with_separator == [separator]
            and not self._merger.model.ignore_merges
        )
        self._forget(CACHED_IDS)

    def _forget(self, pool_size: int) -> None:
        self._slots = np.zeros(
            self._cached_pieces, [("hash", "u8"), ("start", "i4"), ("length", "i4")]
        )
        self._pool = np.zeros(pool_size, np.min_scalar_type(len(self._token_bytes)))
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each. Nulls are treated as empty."""
        data, text_offsets = padded_bytes(texts)
        if self._used + len(data) > len(self._pool):
            self._forget(max(CACHED_IDS, len(data)))
        starts, ends = _piece_spans(data, text_offsets)
        hashes = span_hashes(data, starts, ends)
        slots = hashes.view(np.int64) & (self._cached_pieces - 1)
        entries = self._slots.take(slots)

        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_entries = self._tokenize(
            data.tobytes(), starts[unique_misses], ends[unique_misses]
        )
        new_entries["hash"] = hashes[unique_misses]
        entries[misses] = new_entries[inverse]
        self._slots[slots[unique_misses]] = new_entries

        lengths = entries["length"].astype(np.int64)
        counts = np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(starts, text_offsets)]
        )
        return self._pool.take(concat_ranges(entries["start"], lengths)), counts

    def _tokenize(
        self, text: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Tokenize the given pieces, append their ids to the pool and return their cache entries."""
        pieces = [
            text[start:end].decode(errors="replace")
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        is_plain = (
            np.fromiter(
                map(bool, map(_PLAIN_WORD.fullmatch, pieces)), bool, len(pieces)
            )
            & self._can_separate
        )
        entries = np.zeros(len(pieces), self._slots.dtype)
        for mask, encode in (
            (is_plain, self._encode_plain_words),
            (~is_plain, self._encode_pieces),
        ):
            selected = list(compress(pieces, mask.tolist()))
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encode(selected)),
                np.int64,
            )
            ids = ids[ids != self._separator_id]
            byte_lengths = np.fromiter(
                map(len, map(str.encode, selected)), np.int64, len(selected)
            )
            offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes.take(ids)),
                lengths_to_offsets(byte_lengths),
            )
            entries["start"][mask], entries["length"][mask] = self._used + offsets[
                :-1
            ], np.diff(offsets)
            self._pool[self._used : self._used + len(ids)] = ids
            self._used += len(ids)
        return entries

    def _encode_pieces(self, pieces: list[str]) -> list[Encoding]:
        batches = [list(batch) for batch in batched(pieces, _PIECES_PER_CALL)]
        return self._tokenizer.encode_batch_fast(
            batches, is_pretokenized=True, add_special_tokens=False
        )

    def _encode_plain_words(self, words: list[str]) -> list[Encoding]:
        """Encode words that need no pre-tokenization directly with the BPE model, which takes a third of the time."""
        joined = [
            _SEPARATOR.join(map(str.encode, batch))
            for batch in batched(words, _PIECES_PER_CALL)
        ]
        batches = [
            codecs.charmap_decode(batch, "strict", _BYTE_CHARACTERS)[0]
            for batch in joined
        ]
        return self._merger.encode_batch_fast(batches, add_special_tokens=False)


def broadcast_encoder(
    spark: SparkSession, definition: str, cached_pieces: int | None = None
) -> Callable[[], SubwordEncoder]:
    """Broadcast the tokenizer so executors need no local file, and return a getter for the worker's encoder.

    The encoder is stored in the worker's copy of the broadcast variable, so its cache is reused across tasks.
    ``cached_pieces`` overrides the default cache size, ``CACHED_PIECES``, and must be a power of two.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> SubwordEncoder:
        if "encoder" not in broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = SubwordEncoder(
                broadcast.value["definition"], cached_pieces
            )
        return broadcast.value["encoder"]

    return get_encoder
