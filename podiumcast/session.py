"""Build a Spark session and run independent jobs on it concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Boosting checkpoints every few trees; clean those up once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default of 100 is too small for jobs with many steps and forces generated code to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode runs many short Spark jobs, so use a throughput garbage collector, small broadcast
# blocks, and a single class loader so that streaming queries reuse compiled code.
_LOCAL_TUNING = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions "
    "-XX:+UseTransparentHugePages",
    "spark.broadcast.blockSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    tuning = _LOCAL_TUNING if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("podiumcast").config(
        map={**_DEFAULTS, **tuning, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker to read it."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 4
) -> list:
    """Apply ``func`` to each item in a thread pool, so that the Spark jobs run concurrently.

    Results are returned in the order of ``items``. The threads inherit the caller's job group and
    tags, so cancelling the caller's jobs cancels theirs too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
