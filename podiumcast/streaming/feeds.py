"""Read input tables as streams and process all available data in micro-batches.

Each streaming job processes the files that have arrived since its last run and then returns; call
it again with the same output to resume from its checkpoint. Corrections can arrive years late and
must still be applied, so no job sets a watermark.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from podiumcast import filesystem
from podiumcast.scratch import scratch_scope
from podiumcast.sizing import task_count
from podiumcast.sources.sinks import write_parquet
from podiumcast.sources.tables import SCHEMAS, Source, read_table, table_path

DEFAULT_BATCHES = 3
MAX_BATCH_BYTES = 256 * 1024**3
_MIN_FILE_BYTES = 256 * 1024
_MAX_FILE_BYTES = 128 * 1024 * 1024


def _split_snapshot(
    spark: SparkSession, source: Source, name: str, folder: str, batches: int
) -> None:
    """Repartition a single-file table into ``folder`` on the first run. Raise if it later changes."""
    snapshot_path = table_path(spark, source, name)
    marker_path = f"{folder}/_copy_of.json"
    fingerprint = filesystem.compute_fingerprint(spark, snapshot_path)
    stored_fingerprint = filesystem.read_json(spark, marker_path)
    if stored_fingerprint is None:
        batch_bytes = filesystem.size_in_bytes(spark, snapshot_path) / batches
        files_per_batch = task_count(
            spark, batch_bytes, _MIN_FILE_BYTES, _MAX_FILE_BYTES
        )
        write_parquet(
            read_table(spark, source, name).repartition(batches * files_per_batch),
            folder,
        )
        filesystem.write_json(spark, marker_path, fingerprint)
    elif stored_fingerprint != fingerprint:
        raise ValueError(
            f"{snapshot_path} changed after the stream read it. Deliver new files to a folder."
        )


def read_feed(
    spark: SparkSession, source: Source, name: str, output: str, batches: int
) -> DataFrame:
    """Read an input table as a stream with its declared schema.

    A full backlog takes ``batches`` micro-batches, or more if needed to stay within ``MAX_BATCH_BYTES``.
    The table is normally a directory that receives new files. The file source cannot monitor a single
    file, so a single-file snapshot is first split into a directory under ``output``.
    """
    folder = table_path(spark, source, name)
    if not filesystem.is_directory(spark, folder):
        folder = f"{output}/inbox/{name}"
        _split_snapshot(spark, source, name, folder, batches)
    # File sizes vary slightly. Add 10% headroom so the last files do not need an extra batch.
    batch_bytes = ceil(1.1 * filesystem.size_in_bytes(spark, folder) / batches)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", min(batch_bytes, MAX_BATCH_BYTES) or 1
    )
    # By default the file source ignores files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def apply_batches(
    stream: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Run ``process_batch`` on each available batch, blocking until done. A restart may replay the last batch."""

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    writer = stream.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", checkpoint_path
    )
    writer.trigger(availableNow=True).start().awaitTermination()
