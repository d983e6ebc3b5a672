"""Tests for per-task sort size during top-N shortlist selection, using synthetic players."""

import pytest
from pyspark.sql import functions as F

from podiumcast import sizing
from podiumcast.plans import inputs
from tests.helpers import assert_rows, sorted_rows, write_tables

MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


def test_sort_parallelism_scales_with_input_size(
    spark, tmp_path, monkeypatch, as_if_large
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    players = [{"league_id": i % 80, "player_id": i, "pts": i} for i in range(800)]
    source = write_tables(
        tmp_path, player_seasons=players, team_seasons=[], award_votes=[]
    )
    original_top_n = inputs.top_n_per_season
    partition_id = F.spark_partition_id()
    monkeypatch.setattr(
        inputs,
        "top_n_per_season",
        lambda df, n: original_top_n(df.withColumn("task", partition_id), n),
    )

    default_split_df = inputs.read_contenders(session, source, 5)
    monkeypatch.setattr(sizing, "SORTED_SPLIT_BYTES", 8192, raising=False)
    small_split_df = inputs.read_contenders(session, source, 5)
    assert (
        default_split_df.select("task").distinct().count()
        < small_split_df.select("task").distinct().count()
        == 16
    )
    assert_rows(small_split_df.drop("task"), sorted_rows(default_split_df.drop("task")))
    assert session.conf.get(MIN_PARTITION_NUM_KEY, None) is None


def test_higher_min_partition_num_is_respected_and_restored_on_failure(spark):
    session = spark.newSession()
    session.conf.set(MIN_PARTITION_NUM_KEY, 99)
    with pytest.raises(RuntimeError, match="99"), sizing.short_splits(session.range(1)):
        raise RuntimeError(session.conf.get(MIN_PARTITION_NUM_KEY))
    assert session.conf.get(MIN_PARTITION_NUM_KEY) == "99"
