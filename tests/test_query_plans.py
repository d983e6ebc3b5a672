"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from podiumcast import sizing
from podiumcast.columns import PLAYER_KEY, build_schema
from podiumcast.plans import ballots, boards, inputs, steps
from podiumcast.scratch import materialize
from podiumcast.sources.partitioned_table import PartitionedTable


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_board_rankings_apply_window_group_limit_before_shuffle(
    spark, small, plan_of, monkeypatch
):
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", -1)
    plan = plan_of(boards.contender_board(spark, small))
    assert (
        len(re.findall(r"WindowGroupLimit.*Partial", plan))
        == plan.count("Window [")
        == 3
    )
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_scan_pushes_down_season_filter_and_prunes_columns(spark, small, plan_of):
    plan = plan_of(
        steps.target_season_players(spark, small, season="2020-21").select("pts")
    )
    assert "EqualTo(season,2020-21)" in plan
    assert (
        "struct<player_id:bigint,league_id:bigint,season:string,pts:double,fetched_at:timestamp_ntz>"
        in plan
    )


def test_csv_text_is_split_once_without_python_udfs(spark, small, plan_of):
    plan = plan_of(inputs.read_player_records(spark, small))
    assert "Python" not in plan and plan.count("regexp_replace(csv_text") == 1


def test_pages_are_parsed_once(spark, small, plan_of, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        ballots,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    for job in (steps.ballot_counts, ballots.ballot_table_cells):
        assert (
            "".join(map(plan_of, [job(spark, small), *materialized_dfs])).count(
                "read_pages("
            )
            == 1
        )


def test_update_reads_only_affected_partitions(spark, tmp_path, plan_of):
    table = PartitionedTable(spark, str(tmp_path), build_schema(*PLAYER_KEY))
    df = spark.createDataFrame([(1, "2000-01", 1), (1, "2001-02", 1)], table.schema)
    table.overwrite(df)
    assert re.search(
        r"PartitionFilters: \[.*2001-02",
        plan_of(table.read_folders_of(df.filter("season > '2001'"))),
    )
