"""Vectorized tokenization and hashing of text blocks, without creating a Python object per word.

Words and word sequences are identified by 64-bit hashes throughout.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from podiumcast.llm.arrays import ODD_MULTIPLIER, lengths_to_offsets, find_runs, mix64

BLOCK_BYTES = 1 << 20
PADDING = b" " * 8
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def release_memory() -> None:
    """Return the memory that Arrow and NumPy have freed to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``size`` bytes in ``column``. Oversized rows are not split.

    Memory is released after each batch because Python workers are reused across tasks and their
    allocators retain freed memory.
    """
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, n_rows in zip(*find_runs(lengths_to_offsets(lengths)[:-1] // size)):
            yield batch.slice(start, n_rows)
        release_memory()


def padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of all texts, each followed by ``PADDING``, and their offsets. Nulls count as empty."""
    binary = pa.large_binary()
    filled = texts.cast(binary).fill_null(b"")
    padded = pc.binary_join_element_wise(
        filled, pa.scalar(PADDING, binary), pa.scalar(b"", binary)
    )
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive ASCII range."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, treating only ASCII whitespace as a delimiter."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of alphanumeric and non-ASCII bytes, so ASCII punctuation also delimits words."""
    return between(data | 0x20, "a", "z") | between(data, "0", "9") | (data >= 0x80)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of a :func:`padded_bytes` buffer, reading eight bytes at a time."""
    chunks = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (chunks[starts] & _BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.astype("u8") * ODD_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining_bytes = lengths[pending] - offset
        chunk = chunks[starts[pending] + offset] & _BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


class Words:
    """A tokenized block of texts, with words indexed consecutively across the block.

    ``starts`` and ``ends`` are byte offsets into ``data``. Text ``i`` has ``counts[i]`` words,
    starting at word index ``offsets[i]``.
    """

    def __init__(
        self, texts: pa.Array, is_word_byte: Callable = not_space, lower: bool = False
    ):
        self.data, self.text_offsets = padded_bytes(
            pc.ascii_lower(texts) if lower else texts
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte(self.data), prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    @cached_property
    def text_no(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words remaining in the text at each word, including the word itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def pattern_hashes(self, relative_offsets: Sequence[int]) -> np.ndarray:
        """Hash the words at ``relative_offsets`` from each word. Only valid where ``room`` exceeds every offset."""
        combined = np.zeros(len(self), np.uint64)
        for offset in relative_offsets:
            shifted = self.hashes[offset:]
            combined *= ODD_MULTIPLIER
            combined[: len(shifted)] += shifted
        return mix64(combined)

    def per_text(
        self, word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the selected words per text, or sum their weights if given."""
        return np.bincount(self.text_no[word_indices], weights, len(self.counts))
