"""Directly addressable codes (DACs): a compressed sequence of ids that supports random access.

Ids are replaced by their frequency rank, and the ranks are split into one-byte chunks. Level 0 holds
the least significant chunk of every rank, level 1 the next chunk of those that need one, and so on. Each
level's continuation bitmap marks the ranks that have another chunk, and its rank directory locates that
chunk in the next level.

The file format is little-endian, and every section is padded to a multiple of eight bytes::

    magic          8 bytes
    sizes          u64: the number of distinct ids, then the length of each of the four levels
    ids by rank    u32 each
    per level      chunks, u8 each; continuation bitmap, u64 words; rank directory, u32 per word
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from podiumcast.llm.bit_vectors import RankedBits

MAGIC = b"TOKDAC01"
LEVELS = 4


@dataclass(frozen=True)
class AddressableCodes:
    ids_by_rank: np.ndarray
    levels: list[tuple[np.ndarray, RankedBits]]

    @classmethod
    def encode(cls, batches: Iterable[np.ndarray]) -> Self:
        """Encode one or more arrays of vocabulary ids as a single sequence. Makes multiple passes over ``batches``."""
        vocab_size = max(int(batch.max(initial=0)) for batch in batches) + 1
        counts = sum(np.bincount(batch, minlength=vocab_size) for batch in batches)
        ids_by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        ranks_by_id = np.zeros(
            vocab_size, np.uint16 if len(ids_by_rank) <= 1 << 16 else np.uint32
        )
        ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

        length, levels = counts.sum(), []
        for level in range(LEVELS):
            chunks = np.empty(length, np.uint8)
            continuation_bits = np.empty(length, bool)
            offset = 0
            for ranks in map(ranks_by_id.take, batches if length else ()):
                shifted_ranks = (
                    ranks[ranks >> 8 * level > 0] >> 8 * level if level else ranks
                )
                batch_slice = slice(offset, offset := offset + len(shifted_ranks))
                chunks[batch_slice], continuation_bits[batch_slice] = (
                    shifted_ranks & 0xFF,
                    shifted_ranks > 0xFF,
                )
            levels.append((chunks, RankedBits.of(continuation_bits)))
            length = np.count_nonzero(continuation_bits)
        return cls(ids_by_rank.astype("<u4"), levels)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Decode the ids at ``positions``. Each id costs one chunk lookup and one rank query per level it uses."""
        chunks, continuation_bits = self.levels[0]
        ranks = chunks.take(positions).astype(np.int64)
        pending = np.arange(len(positions))
        for level, (chunks, next_continuation_bits) in enumerate(self.levels[1:], 1):
            continued = np.flatnonzero(continuation_bits.are_set(positions))
            pending = pending[continued]
            positions = continuation_bits.rank(positions[continued])
            ranks[pending] |= chunks.take(positions).astype(np.int64) << 8 * level
            continuation_bits = next_continuation_bits
        return self.ids_by_rank.take(ranks)

    def sections(self) -> Iterator[bytes | memoryview]:
        """Yield the serialized sections and their padding in file order."""
        sizes = np.array(
            [len(self.ids_by_rank), *[len(chunks) for chunks, _ in self.levels]], "<u8"
        )
        level_arrays = [
            array
            for chunks, bits in self.levels
            for array in (chunks, bits.words, bits.directory)
        ]
        yield MAGIC
        for array in (sizes, self.ids_by_rank, *level_arrays):
            yield array.view(np.uint8).data
            yield bytes(-array.nbytes % 8)

    @classmethod
    def from_buffer(cls, buffer) -> Self:
        """Create a zero-copy view of a token file. Nothing is decoded, so a memory-mapped file is read on demand."""
        if bytes(buffer[: len(MAGIC)]) != MAGIC:
            raise ValueError("This is not a token file.")
        offset = len(MAGIC)

        def read_section(dtype: str, count: int) -> np.ndarray:
            nonlocal offset
            array = np.frombuffer(buffer, dtype, count, offset)
            offset += array.nbytes + -array.nbytes % 8
            return array

        n_distinct_ids, *lengths = read_section("<u8", 1 + LEVELS).tolist()
        ids_by_rank, levels = read_section("<u4", n_distinct_ids), []
        for length in lengths:
            n_words = RankedBits.word_count(length)
            levels.append(
                (
                    read_section("u1", length),
                    RankedBits(
                        read_section("<u8", n_words), read_section("<u4", n_words)
                    ),
                )
            )
        return cls(ids_by_rank, levels)
