"""Bit vectors with constant-time rank queries."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from podiumcast.llm.arrays import lengths_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


@dataclass(frozen=True)
class RankedBits:
    """Fewer than 2**32 bits packed into 64-bit ``words``. ``directory`` counts the set bits before each word."""

    words: np.ndarray
    directory: np.ndarray

    @staticmethod
    def word_count(num_bits: int) -> int:
        """Return the number of words needed, including a spare bit so that rank is defined at the end position."""
        return num_bits // 64 + 1

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        words = np.zeros(cls.word_count(len(bits)), "<u8")
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        return cls(
            words, lengths_to_offsets(np.bitwise_count(words))[:-1].astype("<u4")
        )

    def are_set(self, positions: np.ndarray) -> np.ndarray:
        byte_values = self.words.view(np.uint8).take(positions >> 3)
        return (byte_values >> (positions.astype(np.uint8) & 7) & 1).view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        rank_in_word = np.bitwise_count(
            self.words.take(word_indices) & _LOW_BIT_MASKS.take(positions & 63)
        )
        return (self.directory.take(word_indices) + rank_in_word).astype(np.int64)
