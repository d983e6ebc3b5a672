"""Shard a corpus by content so that each shard can be searched for duplicate text independently.

The *anchor* of a word window is its minimiser: the smallest hash among its n-grams. Identical windows
have identical anchors. Consecutive windows with the same anchor form a *passage*. Passages are
partitioned by anchor, which co-locates all copies of a window in one shard.

- Exact duplicates of a whole passage are resolved by hash, before any text is extracted for the shards.
- A passage is sent to a shard only if another document has an unresolved passage with the same anchor.
- An anchor shared by very many distinct passages is a hot key. Its windows are partitioned by their own
  hash instead, so no shard becomes too large for its task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.llm.arrays import (
    group_minimum,
    build_list_array,
    merge_spans,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
)
from podiumcast.llm.corpus import (
    select_document_texts,
    freeing_shuffle_files,
    flag_shared_keys,
    map_in_fixed_batches,
)
from podiumcast.llm.words import PADDING, Words, iter_blocks
from podiumcast.operators.joins import size_aware_join
from podiumcast.scratch import materialize
from podiumcast.sizing import task_count

HOT_ANCHOR_THRESHOLD = 4096
SHARD_WORDS = (1 << 15, 1 << 20)
_WINDOWS_PER_PASSAGE = 64
_BATCH_BYTES = 1 << 24
_BUCKET_PASSAGES = (1 << 15, 1 << 20)
_BYTES_PER_WORD = 4
# Passage metadata. ``settled`` means an earlier document has the same content hash (``wording``), and
# ``known`` means the anchor has been seen in unresolved passages from multiple documents.
_ENTRY_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("wording", "i8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("settled", "?"),
        ("known", "?"),
        ("windows", "i1"),
    ]
)
_ENTRY_SCHEMA = "anchor bigint, wording bigint, doc_id bigint, start int, settled boolean, known boolean, windows tinyint"
_PASSAGE_SCHEMA = "route bigint, doc_id bigint, start int, end int, passage binary"

# Takes a shard's passages and their document ids, and returns the starting word index of each window
# that also occurs in a document with a smaller id.
WindowFinder = Callable[[Words, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class WindowConfig:
    """Sliding windows of ``length`` words, anchored by n-grams of ``anchor_length`` words."""

    length: int
    anchor_length: int

    def __post_init__(self):
        if not 1 <= self.anchor_length <= self.length:
            raise ValueError(
                f"An anchor of {self.anchor_length} words does not fit a window of {self.length}."
            )

    @property
    def choices(self) -> int:
        """The number of possible anchor positions in a window."""
        return self.length - self.anchor_length + 1

    def minimisers(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's starting word index, its anchor, and the index of the anchor's leftmost occurrence."""
        min_hashes = words.pattern_hashes(range(self.anchor_length))
        positions = np.arange(len(words), dtype=np.int32)
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            positions = np.where(
                min_hashes[step:] < min_hashes[:-step],
                positions[step:],
                positions[:-step],
            )
            min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
            width += step
        starts = np.flatnonzero(words.room >= self.length)
        return starts, min_hashes[starts].view(np.int64), positions[starts]


def _passage_runs(
    words: Words, starts: np.ndarray, shard_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index into ``starts`` of each passage's first window, and each passage's window count."""
    run_starts, lengths = find_runs(
        shard_keys, words.text_no[starts], starts - np.arange(len(starts))
    )
    chunk_counts = -(-lengths // _WINDOWS_PER_PASSAGE)
    run_starts = np.repeat(
        run_starts, chunk_counts
    ) + _WINDOWS_PER_PASSAGE * concat_ranges(0, chunk_counts)
    return run_starts, np.diff(run_starts, append=len(starts))


def _build_passage_entries(block: pa.RecordBatch, windows: WindowConfig) -> np.ndarray:
    """Build one entry per passage. Its content hash, ``wording``, is the sum of its window hashes."""
    words = Words(block["text"])
    starts, anchors, _ = windows.minimisers(words)
    run_starts, lengths = _passage_runs(words, starts, anchors)
    starts, text_idx = starts[run_starts], words.text_no[starts[run_starts]]
    prefix_sums = lengths_to_offsets(
        words.pattern_hashes(range(windows.length)).view(np.int64)
    )
    entries = np.zeros(len(run_starts), _ENTRY_DTYPE)
    entries["anchor"], entries["wording"] = (
        anchors[run_starts],
        prefix_sums[starts + lengths] - prefix_sums[starts],
    )
    entries["doc_id"] = block["doc_id"].to_numpy()[text_idx]
    entries["start"], entries["windows"] = starts - words.offsets[text_idx], lengths
    return entries


def _find_candidate_duplicates(anchors: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate anchors, plus a few false positives whose low bits collide."""
    slots = anchors & (4 << len(anchors).bit_length()) - 1
    sorted_slots = np.sort(slots)
    has_collision = np.zeros(slots.max(initial=0) + 1, bool)
    has_collision[sorted_slots[1:][sorted_slots[1:] == sorted_slots[:-1]]] = True
    return np.flatnonzero(has_collision[slots])


def _mark_duplicate_entries(entries: np.ndarray) -> np.ndarray:
    """Set ``settled`` and ``known`` in place, and return a mask of entries that need no further comparison.

    Only one representative of a shared anchor has to propagate the flag, so hot anchors cannot overload a task.
    """
    candidate_idx = _find_candidate_duplicates(entries["anchor"])
    doc_ids = entries["doc_id"][candidate_idx]
    anchor_codes = factorize(entries["anchor"][candidate_idx])
    entries["settled"][candidate_idx] |= doc_ids > group_minimum(
        factorize(entries["wording"][candidate_idx]), doc_ids
    )
    # A representative covers other entries too, so propagate its flag even if it is itself ``settled``.
    entries["known"][candidate_idx] = (
        np.bincount(anchor_codes, entries["known"][candidate_idx])[anchor_codes] > 0
    )
    candidate_idx = candidate_idx[~entries["settled"][candidate_idx]]
    flags = flag_shared_keys(
        entries["anchor"][candidate_idx], entries["doc_id"][candidate_idx]
    )
    entries["known"][candidate_idx] |= flags["known"]
    skip_comparison = entries["settled"].copy()
    skip_comparison[candidate_idx] = flags["known"] & ~flags["announces"]
    return skip_comparison


def _bucket_entries(
    batches: Iterator[pa.RecordBatch], windows: WindowConfig, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket each batch's entries by anchor and pack them to reduce the number of shuffled rows."""
    for batch in iter_blocks(batches, size=_BATCH_BYTES):
        entries = np.concatenate(
            [
                _build_passage_entries(block, windows).view(np.uint8)
                for block in iter_blocks([batch])
            ]
        )
        entries = entries.view(_ENTRY_DTYPE)
        partition_keys = np.where(
            _mark_duplicate_entries(entries), entries["doc_id"], entries["anchor"]
        )
        bucket_ids = (
            mix64(partition_keys.view(np.uint64)) % np.uint64(buckets)
        ).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        run_starts, lengths = find_runs(bucket_ids[order])
        packed = [
            entries.take(order[start : start + length]).tobytes()
            for start, length in zip(run_starts, lengths)
        ]
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[run_starts]].astype(np.int32),
                "entries": pa.array(packed, pa.binary()),
            }
        )


def _filter_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the entries in one bucket that are exact duplicates or candidates for the shard search."""
    packed = bytearray()
    for batch in batches:
        for chunk in batch["entries"]:
            packed += chunk.as_py()
    entries = np.frombuffer(packed, _ENTRY_DTYPE)
    _mark_duplicate_entries(entries)
    flagged_idx = np.flatnonzero(entries["settled"] | entries["known"])
    yield pa.record_batch(
        {name: entries[name][flagged_idx] for name in _ENTRY_DTYPE.names}
    )


def _find_shared_passages(texts_df: DataFrame, windows: WindowConfig) -> DataFrame:
    """Find and materialize the entries of all exact-duplicate and candidate passages in a single shuffle."""
    spark = texts_df.sparkSession
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = task_count(
        spark,
        total_bytes / _BYTES_PER_WORD * 2 / (windows.choices + 1),
        *_BUCKET_PASSAGES,
    )
    assign_buckets = partial(_bucket_entries, windows=windows, buckets=buckets)
    bucketed_df = map_in_fixed_batches(
        texts_df, assign_buckets, "bucket int, entries binary"
    ).repartitionById(buckets, "bucket")
    with freeing_shuffle_files(spark):
        return materialize(bucketed_df.mapInArrow(_filter_bucket, _ENTRY_SCHEMA))


def _extract_passages(block: pa.RecordBatch, windows: WindowConfig) -> pa.RecordBatch:
    """Extract the candidate passages listed in each text's ``suspects``, with their shard key as ``route``."""
    words = Words(block["text"])
    candidates = block["suspects"].flatten()
    parent_idx = np.repeat(np.arange(len(block)), block["suspects"].value_lengths())
    passage_starts = words.offsets[parent_idx] + candidates.field("start").to_numpy()
    counts = candidates.field("windows").to_numpy()
    starts = concat_ranges(passage_starts, counts)
    shard_keys = np.zeros(len(words), np.int64)
    is_candidate = np.zeros(len(words), bool)
    shard_keys[starts], is_candidate[starts] = (
        np.repeat(candidates.field("anchor").to_numpy(), counts),
        True,
    )
    if (is_hot := candidates.field("crowded").to_numpy(zero_copy_only=False)).any():
        hot_starts = concat_ranges(passage_starts[is_hot], counts[is_hot])
        shard_keys[hot_starts] = words.pattern_hashes(range(windows.length)).view(
            np.int64
        )[hot_starts]

    starts = np.flatnonzero(is_candidate)
    run_starts, lengths = _passage_runs(words, starts, shard_keys[starts])
    starts, ends = starts[run_starts], starts[run_starts] + lengths + windows.length - 1
    text_idx = words.text_no[starts]
    text_bytes = words.data.tobytes()
    byte_ranges = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    return pa.record_batch(
        {
            "route": shard_keys[starts],
            "doc_id": block["doc_id"].to_numpy()[text_idx],
            "start": (starts - words.offsets[text_idx]).astype(np.int32),
            "end": (ends - words.offsets[text_idx]).astype(np.int32),
            "passage": pa.array(
                [text_bytes[start:end] for start, end in byte_ranges], pa.binary()
            ),
        }
    )


def _merge_document_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    unique_ids, doc_codes = np.unique(doc_ids, return_inverse=True)
    starts, ends = merge_spans(doc_codes << 32 | starts, doc_codes << 32 | ends)
    return {
        "doc_id": unique_ids[starts >> 32],
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
    }


def _deduplicate_passages(
    batches: list[pa.RecordBatch],
) -> tuple[pa.RecordBatch, dict[str, np.ndarray]]:
    """Return the passages not found in an earlier document in these batches, and the spans of the duplicates."""
    passages = pa.concat_batches(batches)
    doc_ids, starts, ends = (
        passages[name].to_numpy() for name in ("doc_id", "start", "end")
    )
    is_duplicate = doc_ids > group_minimum(factorize(passages["passage"]), doc_ids)
    return passages.filter(~is_duplicate), _merge_document_spans(
        doc_ids[is_duplicate], starts[is_duplicate], ends[is_duplicate]
    )


def _route_passages(
    batches: Iterator[pa.RecordBatch], windows: WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Yield passages with their shard keys. Resolved duplicate spans carry no text and can go to any shard."""

    def flush(pending: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deduplicated, spans = _deduplicate_passages(pending)
        yield deduplicated
        yield pa.record_batch(
            {
                "route": spans["doc_id"],
                **spans,
                "passage": pa.nulls(len(spans["end"]), pa.binary()),
            }
        )

    buffer = []
    for block in iter_blocks(batches):
        buffer.append(_extract_passages(block, windows))
        if sum(passages.nbytes for passages in buffer) >= _BATCH_BYTES:
            yield from flush(buffer)
            buffer = []
    if buffer:
        yield from flush(buffer)


def _search_shard(
    batches: Iterator[pa.RecordBatch], windows: WindowConfig, find: WindowFinder
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        yield batch.filter(batch["passage"].is_null()).select(
            ["doc_id", "start", "end"]
        )
        deduplicated, spans = _deduplicate_passages([*buffer, batch.drop_null()])
        buffer = [deduplicated]
        yield pa.record_batch(spans)
    if not buffer:
        return
    is_shared = flag_shared_keys(
        buffer[0]["route"].to_numpy(), buffer[0]["doc_id"].to_numpy()
    )["known"]
    if not len(passages := buffer[0].filter(is_shared)):
        return

    # Search each distinct passage once, even if it occurs several times in its earliest document.
    passage_codes = factorize(passages["passage"])
    doc_ids = passages["doc_id"].to_numpy()
    _, unique_idx = np.unique(passage_codes, return_index=True)
    words = Words(passages["passage"].take(unique_idx))
    matches = np.sort(find(words, doc_ids[unique_idx]))
    counts = words.per_text(matches)
    match_offsets = (matches - words.offsets[words.text_no[matches]])[
        concat_ranges(lengths_to_offsets(counts)[passage_codes], counts[passage_codes])
    ]
    starts = (
        np.repeat(passages["start"].to_numpy(), counts[passage_codes]) + match_offsets
    )
    yield pa.record_batch(
        _merge_document_spans(
            np.repeat(doc_ids, counts[passage_codes]), starts, starts + windows.length
        )
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the spans listed in ``repeats`` from each text, including their trailing whitespace."""
    for block in iter_blocks(batches):
        words, duplicate_spans = Words(block["text"]), block["repeats"].flatten()
        parent_idx = np.repeat(
            np.arange(len(block)), block["repeats"].value_lengths().fill_null(0)
        )
        text_idx, starts, ends = _merge_document_spans(
            parent_idx, *[field.to_numpy() for field in duplicate_spans.flatten()]
        ).values()

        text_ends = words.text_offsets[1:] - len(PADDING)
        word_starts = np.append(words.starts, len(words.data))
        byte_starts = word_starts[words.offsets[text_idx] + starts]
        byte_lengths = (
            np.minimum(word_starts[words.offsets[text_idx] + ends], text_ends[text_idx])
            - byte_starts
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[concat_ranges(byte_starts, byte_lengths)] = False
        keep_mask[text_ends[:, None] + np.arange(len(PADDING))] = False

        def sum_per_text(values: np.ndarray | None) -> np.ndarray:
            return np.bincount(text_idx, values, len(block)).astype(np.int64)

        offsets = lengths_to_offsets(
            text_ends - words.text_offsets[:-1] - sum_per_text(byte_lengths)
        ).astype(np.int32)
        buffers = [
            block["text"].is_valid().take(np.arange(len(block))).buffers()[1],
            offsets,
            words.data[keep_mask],
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "n_removed": sum_per_text(ends - starts),
                "spans": build_list_array(
                    pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                    sum_per_text(None),
                ),
                "text": pa.Array.from_buffers(
                    pa.string(), len(block), list(map(pa.py_buffer, buffers))
                ),
            }
        )


def remove_repeats(
    docs_df: DataFrame, windows: WindowConfig, find: WindowFinder
) -> DataFrame:
    """Remove from each document the duplicate windows that ``find`` detects in the shards.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (zero-based word offsets, end
    exclusive) and the remaining ``text``.
    """
    texts_df = select_document_texts(docs_df)
    shared_df = _find_shared_passages(texts_df, windows)
    end = F.col("start") + F.col("windows") + windows.length - 1
    duplicates_df = shared_df.filter("settled").select(
        "doc_id", "start", end.alias("end")
    )
    candidates_df = shared_df.filter("NOT settled")
    anchor_counts_df = (
        candidates_df.select("anchor", "wording").distinct().groupBy("anchor").count()
    )
    hot_anchors_df = anchor_counts_df.filter(F.col("count") > HOT_ANCHOR_THRESHOLD)
    candidates_df = size_aware_join(
        candidates_df, hot_anchors_df, ["anchor"], "left"
    ).withColumn("crowded", F.col("count").isNotNull())

    num_windows = F.col("windows").cast("bigint")
    num_words = F.when(F.col("crowded"), num_windows * windows.length).otherwise(
        num_windows + windows.length - 1
    )
    num_shards = task_count(
        docs_df.sparkSession,
        candidates_df.agg(F.sum(num_words)).first()[0] or 0,
        *SHARD_WORDS,
    )

    # Both joins with the texts are in the same query plan, so Spark shuffles the texts only once.
    candidate_list = F.collect_list(
        F.struct("anchor", "start", "windows", "crowded")
    ).alias("suspects")
    spans_df = (
        texts_df.join(candidates_df.groupBy("doc_id").agg(candidate_list), "doc_id")
        .transform(
            map_in_fixed_batches,
            partial(_route_passages, windows=windows),
            _PASSAGE_SCHEMA,
        )
        .repartition(num_shards, "route")
        .mapInArrow(
            partial(_search_shard, windows=windows, find=find),
            "doc_id bigint, start int, end int",
        )
        .unionByName(duplicates_df)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    )
    output_schema = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>, text string"
    return texts_df.join(spans_df, "doc_id", "left").mapInArrow(
        _remove_spans, output_schema
    )
