"""Detect benchmark text in training documents using spaced seeds, allowing for word substitutions.

A seed is the hash of the words at a mask's ``#`` positions; ``-`` positions are wildcards. The masks
are chosen so that at least one avoids the allowed substitutions, wherever they fall in a window.
Documents and benchmark items are joined on their seeds, and each hit gives a candidate alignment. Each
candidate is then verified word by word, so no overlap is missed and false seed hits are discarded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.llm.arrays import (
    build_list_array,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
)
from podiumcast.llm.corpus import select_document_texts
from podiumcast.llm.words import Words, alphanumeric, iter_blocks
from podiumcast.operators.joins import size_aware_join
from podiumcast.scratch import materialize

# Document seeds are prefiltered with a Bloom filter of the benchmark seeds before the join. The filter
# is capped at 32 MiB; a larger benchmark only raises the false positive rate.
MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_SEED = 128
_FILTER_PROBES = 4
_SEEDED_TEXT_SCHEMA = (
    "id bigint, words array<bigint>, seeds array<struct<seed: bigint, position: int>>"
)


@dataclass(frozen=True)
class SeedConfig:
    """Matching settings. An overlap is ``window`` consecutive words with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items shorter than the first mask, which
    has no wildcards, never match because they are too short to distinguish from chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###-#-###", "###-#----###")

    def __post_init__(self):
        if "-" in self.masks[0]:
            raise ValueError("The first mask must be solid.")
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.places
            for start in range(self.window - offsets[-1])
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"The masks would miss a window with substitutions at {mismatch_positions}."
                )

    @property
    def places(self) -> list[list[int]]:
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter over the ``seed`` column and return it as 64-bit words."""
    num_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), MAX_FILTER_BITS
    )
    low = F.col("seed").bitwiseAND(num_bits - 1)
    high = F.shiftrightunsigned("seed", 32)
    probes = F.array(
        *[
            (low + probe * high).bitwiseAND(num_bits - 1)
            for probe in range(_FILTER_PROBES)
        ]
    )
    bits = seeds.select(F.explode(probes).alias("bit"))
    nonzero_words = (
        bits.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    words = np.zeros(num_bits // 64, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return words


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    candidates = np.arange(len(seeds))
    index_mask = 64 * len(bloom_filter) - 1
    for probe in range(_FILTER_PROBES):
        bits = (seeds + probe * (seeds >> 32 & 0xFFFFFFFF)) & index_mask
        hits = np.flatnonzero(bloom_filter.take(bits >> 6) >> (bits & 63) & 1)
        candidates, seeds = candidates[hits], seeds[hits]
    return candidates


def _extract_seeds(
    batches: Iterator[pa.RecordBatch],
    config: SeedConfig,
    bloom_filter: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield word hashes and seeds for batches of (id, text) rows, dropping texts with no seeds."""
    for block in iter_blocks(batches):
        words = Words(block["text"], alphanumeric, lower=True)
        candidates = []
        for mask_offsets in config.places:
            seeds = words.pattern_hashes(mask_offsets).view(np.int64)
            starts = (
                np.arange(len(words))
                if bloom_filter is None
                else _probe_bloom_filter(seeds, bloom_filter)
            )
            starts = starts[words.room[starts] > mask_offsets[-1]]
            candidates.append(np.stack([starts, seeds[starts]]))
        candidates = np.concatenate(candidates, axis=1)
        starts, seeds = candidates[:, np.argsort(candidates[0])]
        positions = (starts - words.offsets[words.text_no[starts]]).astype(np.int32)
        seeds_per_text = words.per_text(starts)
        yield pa.record_batch(
            {
                "id": block.column(0),
                "words": build_list_array(words.hashes.view(np.int64), words.counts),
                "seeds": build_list_array(
                    pa.StructArray.from_arrays(
                        [seeds, positions], ["seed", "position"]
                    ),
                    seeds_per_text,
                ),
            }
        ).filter(seeds_per_text > 0)


def _verify_alignments(
    batches: Iterator[pa.RecordBatch], config: SeedConfig
) -> Iterator[pa.RecordBatch]:
    """Compare aligned document (``words``) and item (``wanted``) hashes, and merge matching windows into spans."""
    for batch in batches:
        lengths = batch["words"].value_lengths().to_numpy()
        offsets = lengths_to_offsets(lengths)
        mismatch_cumsum = lengths_to_offsets(
            batch["words"].flatten().to_numpy() != batch["wanted"].flatten().to_numpy()
        )
        window_sizes = np.minimum(batch["item_words"].to_numpy(), config.window)
        max_mismatches = np.where(
            window_sizes == config.window, config.substitutions, 0
        )

        window_counts = np.maximum(lengths - window_sizes + 1, 0)
        rows = np.repeat(np.arange(len(batch)), window_counts)
        starts = concat_ranges(offsets[:-1], window_counts)
        is_match = (
            mismatch_cumsum[starts + window_sizes[rows]] - mismatch_cumsum[starts]
            <= max_mismatches[rows]
        )
        # Pack the row index into the upper bits so that spans from different alignments cannot merge.
        packed_starts = (rows << 32 | starts)[is_match]
        starts, ends = merge_spans(
            packed_starts, packed_starts + window_sizes[packed_starts >> 32]
        )
        rows = starts >> 32
        starts = starts & 0xFFFFFFFF
        ends = ends & 0xFFFFFFFF

        doc_offsets = batch["first"].to_numpy()[rows] - offsets[rows]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "item_id": batch["item_id"].take(rows),
                "start": starts + doc_offsets,
                "end": ends + doc_offsets,
                "n_substituted": mismatch_cumsum[ends] - mismatch_cumsum[starts],
            }
        )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return every document span that overlaps a benchmark item.

    The columns are ``doc_id``, ``item_id``, the span's ``start`` and exclusive ``end`` as zero-based word
    offsets, and ``n_substituted``. Words are runs of letters and digits with A to Z lowercased, so
    matching ignores punctuation, whitespace and ASCII case.

    Null or empty texts on either side never match, and long texts are not truncated. Documents are
    deduplicated by ``doc_id``, and those with a null id are dropped. Items are also deduplicated, but
    those with a null id are kept. An empty input produces no rows. Other columns are ignored.
    """
    item_texts = benchmark.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    )
    items = item_texts.mapInArrow(
        lambda batches: _extract_seeds(batches, config), _SEEDED_TEXT_SCHEMA
    )
    items = materialize(
        items.withColumn("item", F.xxhash64("id", "words")).dropDuplicates(["item"])
    )
    item_seeds = items.select("item", F.inline("seeds")).withColumnRenamed(
        "position", "item_position"
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )

    texts = select_document_texts(docs)
    candidates = texts.mapInArrow(
        lambda batches: _extract_seeds(batches, config, bloom_filter.value),
        _SEEDED_TEXT_SCHEMA,
    )
    candidates = materialize(candidates.withColumnRenamed("id", "doc_id"))
    hits = size_aware_join(
        candidates.select("doc_id", F.inline("seeds")), item_seeds, ["seed"], "inner"
    )
    alignments = hits.select(
        "doc_id", "item", (F.col("position") - F.col("item_position")).alias("shift")
    ).distinct()

    # One item may have leaked into much of the corpus, so this join must not send all its documents to one task.
    item_words = items.select(
        "item", F.col("id").alias("item_id"), F.col("words").alias("wanted")
    )
    aligned = size_aware_join(alignments, item_words, ["item"], "inner").join(
        candidates.select("doc_id", "words"), "doc_id"
    )
    doc_start = F.greatest("shift", F.lit(0))
    length = F.least(F.size("words"), F.col("shift") + F.size("wanted")) - doc_start
    aligned_slices = aligned.select(
        "doc_id",
        "item_id",
        doc_start.alias("first"),
        F.size("wanted").alias("item_words"),
        F.slice("words", doc_start + 1, length).alias("words"),
        F.slice("wanted", doc_start - F.col("shift") + 1, length).alias("wanted"),
    )
    schema = (
        "doc_id bigint, item_id bigint, start bigint, end bigint, n_substituted bigint"
    )
    return aligned_slices.mapInArrow(
        lambda batches: _verify_alignments(batches, config), schema
    )
