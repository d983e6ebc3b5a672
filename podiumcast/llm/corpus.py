"""Corpus table readers and Spark helpers shared by all corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcast.llm.arrays import group_minimum, factorize
from podiumcast.scratch import materialize
from podiumcast.sizing import limit_arrow_batch_size, use_all_cores

MAX_BROADCAST_IDS = 1_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{source_dir}/benchmark.parquet")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Among duplicates, the row whose text sorts last is kept. Rows with a null id are dropped, since
    no result could refer to them. Texts are shuffled only if there are duplicate ids.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    row = F.struct("*")
    selected_row = F.max_by(row, F.struct("text", F.xxhash64(F.to_json(row))))
    return materialize(
        docs.groupBy("doc_id").agg(selected_row.alias("chosen")).select("chosen.*")
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns cannot interfere, and apply :func:`deduplicate_by_doc_id`."""
    limit_arrow_batch_size(docs.sparkSession)
    return use_all_cores(
        deduplicate_by_doc_id(
            docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        )
    )


def select_documents(docs: DataFrame, selection: DataFrame, how: str) -> DataFrame:
    """Join deduplicated documents to ``selection`` (``inner`` or ``anti``), keeping only the document columns.

    An inner join returns a document once per matching row. Up to ``MAX_BROADCAST_IDS`` ids are broadcast
    to avoid shuffling the texts. Larger selections use a shuffle join on the unique id.
    """
    ids = materialize(selection.select("doc_id"))
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    join_condition = F.col("docs.doc_id") == F.col("ids.doc_id")
    return (
        deduplicate_by_doc_id(docs)
        .alias("docs")
        .join(ids.alias("ids"), join_condition, how)
        .select("docs.*")
    )


def map_in_fixed_batches(rows: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Run ``mapInArrow`` on deterministic batches, for functions whose output depends on batch membership.

    A task retried after executor loss must send each row to the same partition as the original attempt.
    """
    return rows.sortWithinPartitions("doc_id").mapInArrow(work, schema)


def flag_shared_keys(keys: np.ndarray, doc_ids: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the ``known`` and ``announces`` columns that :func:`filter_shared_keys` needs, for one batch."""
    group_ids = factorize(keys)
    positions = np.arange(len(keys))
    is_later_doc = doc_ids > group_minimum(group_ids, doc_ids)
    is_shared = np.bincount(group_ids, is_later_doc)[group_ids] > 0
    return {
        "known": is_shared,
        "announces": positions == group_minimum(group_ids, positions),
    }


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def filter_shared_keys(rows: DataFrame, key_col: str) -> DataFrame:
    """Keep rows whose key occurs in more than one document, using one shuffle, and materialize the result.

    Rows flagged ``known`` share their key within their own batch and need no cross-batch comparison. They
    are salted to avoid hot-key skew, except for the one ``announces`` row that other batches match against.
    """
    salt = F.when(F.col("known") & ~F.col("announces"), F.col("doc_id"))
    key_window = Window.partitionBy(key_col, salt)
    is_shared = F.col("known") | (
        F.min("doc_id").over(key_window) < F.max("doc_id").over(key_window)
    )
    with freeing_shuffle_files(rows.sparkSession):
        return materialize(
            rows.withColumn("known", is_shared)
            .filter("known")
            .drop("known", "announces")
        )
