"""Store a corpus as a single stream of token ids in random-access binary files.

A store is a folder containing ``tokens/*.dac`` (see :mod:`podiumcast.llm.addressable_codes`) and the Parquet
table ``index``, which records the location of each document's ids. Only files referenced by the index belong
to the store, so orphan files from failed or retried tasks are harmless.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcast import filesystem
from podiumcast.llm.addressable_codes import AddressableCodes
from podiumcast.llm.arrays import (
    factorize,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from podiumcast.llm.subwords import broadcast_encoder, load_tokenizer_definition
from podiumcast.llm.words import iter_blocks, release_memory
from podiumcast.operators.joins import size_aware_join
from podiumcast.scratch import materialize
from podiumcast.sizing import limit_arrow_batch_size, input_bytes, task_count

TOKENS_PER_FILE = 1 << 24
_TASK_BYTES = (1 << 18, 1 << 26)
_TOKENS_PER_READ = 1 << 18
# A worker holds a file's codes in memory alongside its encoder cache, which takes 16 bytes per piece.
_CACHED_PIECES = 1 << 20
_LOCATION_SCHEMA = "doc_id bigint, n_tokens bigint, file string, offset bigint, part int, start_in_part bigint"


def open_token_file(uri: str) -> AddressableCodes:
    """Open a token file by URI or absolute path. Local files are memory-mapped rather than read."""
    storage, path = fs.FileSystem.from_uri(uri)
    with (
        pa.memory_map(path)
        if isinstance(storage, fs.LocalFileSystem)
        else storage.open_input_file(path)
    ) as file:
        return AddressableCodes.from_buffer(file.read_buffer())


def _write_token_file(folder: str, file_name: str, codes: AddressableCodes) -> None:
    storage, path = fs.FileSystem.from_uri(folder)
    storage.create_dir(path)
    with storage.open_output_stream(f"{path}/{file_name}") as file:
        for section in codes.sections():
            file.write(section)


class _SpooledIds:
    """Token id arrays that are spilled to a temporary file and can be iterated multiple times."""

    def __init__(self, file: BinaryIO):
        self._file, self._shapes, self.size = file, [], 0

    def append(self, ids: np.ndarray) -> None:
        self._file.write(ids.tobytes())
        self._shapes.append((ids.nbytes, ids.dtype))
        self.size += len(ids)

    def __iter__(self) -> Iterator[np.ndarray]:
        self._file.seek(0)
        return (
            np.frombuffer(self._file.read(n_bytes), dtype)
            for n_bytes, dtype in self._shapes
        )


def _spool_file_batches(
    blocks: Iterable[tuple], tokens_per_file: int
) -> Iterator[tuple[_SpooledIds, np.ndarray, list]]:
    """Group (ids, counts, document ids) blocks into one batch per output file, spilling the ids to local disk."""
    blocks = iter(blocks)
    for first_block in blocks:
        with tempfile.TemporaryFile() as file:
            ids, counts, doc_ids = _SpooledIds(file), [], []
            for block_ids, block_counts, block_doc_ids in chain([first_block], blocks):
                ids.append(block_ids)
                counts.append(block_counts)
                doc_ids += block_doc_ids
                if ids.size >= tokens_per_file:
                    break
            release_memory()
            yield ids, np.concatenate(counts), doc_ids


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer: str | None = None,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize all texts into a new store, in ascending ``doc_id`` order, and return the store's index.

    The index has ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` (including the
    trailing ``end_id``), ``file`` and the ``offset`` within that file.

    A null or empty text is stored as just ``end_id``, and a text is never truncated or split across files.
    Rows are not deduplicated, so a mixture can repeat documents: rows with the same id are stored
    consecutively, ordered by text, and null ids sort last. Empty input yields an empty store. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, f"{path}/index"):
        raise FileExistsError(f"There is a token store at {path} already.")
    limit_arrow_batch_size(spark)
    get_encoder = broadcast_encoder(
        spark, load_tokenizer_definition(tokenizer), _CACHED_PIECES
    )
    folder = filesystem.qualify_path(spark, f"{path}/tokens")

    def encode(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list]:
        ids, counts = get_encoder().encode(block["text"])
        ids = ids.astype(
            np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
        )
        return (
            np.insert(ids, np.cumsum(counts), end_id),
            counts + 1,
            block["doc_id"].to_pylist(),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        release_memory()
        for file_idx, (ids, counts, doc_ids) in enumerate(
            _spool_file_batches(map(encode, iter_blocks(batches)), tokens_per_file)
        ):
            file_name = f"{partition_id:06d}-{file_idx:04d}-{uuid.uuid4().hex[:12]}.dac"
            _write_token_file(folder, file_name, AddressableCodes.encode(ids))
            offsets = lengths_to_offsets(counts)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "n_tokens": counts,
                    "file": pa.repeat(file_name, len(counts)),
                    "offset": offsets[:-1],
                    "part": np.full(len(counts), partition_id, np.int32),
                    "start_in_part": tokens_written + offsets[:-1],
                }
            )
            tokens_written += offsets[-1]

    texts_df = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    size_bytes = input_bytes(texts_df)
    sort_key = F.asc_nulls_last("doc_id")
    partition_args = (
        [] if size_bytes is None else [task_count(spark, size_bytes, *_TASK_BYTES)]
    )
    sorted_df = texts_df.repartitionByRange(
        *partition_args, sort_key
    ).sortWithinPartitions(sort_key, "text")
    locations_df = materialize(sorted_df.mapInArrow(write_partition, _LOCATION_SCHEMA))

    # The unpartitioned window is cheap because the running total covers only one row per task.
    totals_df = locations_df.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offsets_df = totals_df.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"),
    )
    index_df = size_aware_join(locations_df, offsets_df, ["part"], "inner").select(
        "doc_id",
        (F.col("before") + F.col("start_in_part")).alias("start"),
        "n_tokens",
        "file",
        "offset",
    )
    index_df.write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's documents as ``doc_id``, ``start`` and ``ids`` (packed little-endian 32-bit integers)."""
    folder = filesystem.qualify_path(spark, f"{path}/tokens")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name, codes = None, None
        for batch in batches:
            chunk_ids = (
                lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1]
                // _TOKENS_PER_READ
            )
            for start, length in zip(*find_runs(factorize(batch["file"]), chunk_ids)):
                rows = batch.slice(start, length)
                if file_name != rows["file"][0].as_py():
                    file_name = rows["file"][0].as_py()
                    codes = open_token_file(f"{folder}/{file_name}")
                counts = rows["n_tokens"].to_numpy()
                ids = codes.take(concat_ranges(rows["offset"].to_numpy(), counts))
                packed_ids = [
                    token_ids.tobytes()
                    for token_ids in np.split(ids, np.cumsum(counts)[:-1])
                ]
                yield rows.select(["doc_id", "start"]).append_column(
                    "ids", pa.array(packed_ids, pa.binary())
                )

    n_partitions = task_count(
        spark, filesystem.size_in_bytes(spark, path), *_TASK_BYTES
    )
    index_df = (
        spark.read.parquet(f"{path}/index")
        .repartitionByRange(n_partitions, "start")
        .sortWithinPartitions("start")
    )
    return index_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )
