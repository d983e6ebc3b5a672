from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from podiumcast import filesystem
from podiumcast.columns import PLAYER_KEY, build_schema
from podiumcast.scratch import materialize, scratch_scope, shared_folder
from podiumcast.sources import partitioned_table
from podiumcast.sources.partitioned_table import PartitionedTable
from podiumcast.sources.resume import Stages
from podiumcast.sources.sinks import read_csv, read_stored, write_csv
from tests.brute_force import split_csv
from tests.helpers import assert_rows, data_files, sorted_rows

PLAYER_KEY_SCHEMA = build_schema(*PLAYER_KEY)


class SimulatedJobFailure(Exception):
    """Stands for the job being killed."""


def stop(*_, **__):
    raise SimulatedJobFailure


def test_csv_keeps_awkward_text_and_is_replaced_when_written_again(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        'say ""hi""',
        "\\",
        '\\"',
        " padded ",
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "null",
        "",
        None,
    ]
    rows = spark.createDataFrame(
        list(enumerate(texts)), "number bigint, text string"
    ).coalesce(1)
    write_csv(rows, str(tmp_path))
    assert sorted_rows(write_csv(rows, str(tmp_path))) == list(enumerate(texts))

    (file,) = data_files(tmp_path)
    header, *records = split_csv(file.read_bytes().decode())
    assert header == rows.columns and [text for _, text in records] == [
        text or "" for text in texts
    ]


def test_a_missing_csv_table_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_csv(spark, tmp_path / "nowhere", PLAYER_KEY_SCHEMA)


def test_stored_columns_are_matched_by_name(spark, tmp_path):
    file = tmp_path / "podium.csv"
    file.write_bytes(b"SEASON,Note,PLAYER_ID\r\n2000-01,x,7\r\n")
    assert read_stored(spark, file, PLAYER_KEY_SCHEMA).first().asDict() == {
        "season": "2000-01",
        "player_id": 7,
    }


def test_a_csv_table_without_line_breaks_is_read_by_several_tasks(spark, tmp_path):
    rows = spark.range(20_000, numPartitions=1).selectExpr("id", "'a, b' AS text")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    try:
        stored = write_csv(rows, str(tmp_path))
        assert stored.select(F.spark_partition_id()).distinct().count() > 1
        assert sorted_rows(stored) == sorted_rows(rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert write_csv(rows.limit(0), str(tmp_path)).isEmpty()


@pytest.mark.parametrize("moves_before_the_stop", [0, 1])
def test_an_update_that_was_stopped_is_finished_by_the_next_reader(
    spark, tmp_path, monkeypatch, moves_before_the_stop
):
    table = PartitionedTable(spark, str(tmp_path), PLAYER_KEY_SCHEMA)
    table.overwrite(
        spark.createDataFrame(
            [(1, "2000-01", 1), (2, "2000-01", 2), (1, "2001-02", 3)], PLAYER_KEY_SCHEMA
        )
    )
    new = spark.createDataFrame([(1, "2000-01", 9)], PLAYER_KEY_SCHEMA)
    # After one move is the worst moment: the old content is gone and the new one is not yet in place.
    moves = iter([filesystem.move] * moves_before_the_stop)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(
            filesystem, "move", lambda *arguments: next(moves, stop)(*arguments)
        )
        table.replace_races(new, races=new)
    assert_rows(table.read(), [(1, "2000-01", 9), (2, "2000-01", 2), (1, "2001-02", 3)])


def test_an_update_writes_each_row_once(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), PLAYER_KEY_SCHEMA)
    table.overwrite(
        spark.createDataFrame(
            [(1, "2000-01", 1), (2, "2000-01", 2), (1, "2001-02", 3)], PLAYER_KEY_SCHEMA
        )
    )
    new = spark.createDataFrame([(1, "2000-01", 9)], PLAYER_KEY_SCHEMA)
    table.replace_races(new, races=new)
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*"))
        == 3 + 2
    )


def test_a_table_that_has_grown_gets_buckets_and_then_rewrites_only_that_of_the_league(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(spark, str(tmp_path), PLAYER_KEY_SCHEMA)
    rows = [(league_id, "2000-01", 1) for league_id in range(40)]
    table.overwrite(spark.createDataFrame(rows, PLAYER_KEY_SCHEMA))
    size = sum(file.stat().st_size for file in data_files(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(partitioned_table, "BYTES_PER_BUCKET", size // 3)
        table.upsert(
            spark.createDataFrame([(0, "2001-02", 1)], PLAYER_KEY_SCHEMA),
            lambda both: both,
        )
    before = data_files(tmp_path)

    new = spark.createDataFrame([(0, "2000-01", 2)], PLAYER_KEY_SCHEMA)
    table.replace_races(new, races=new)
    assert len(before) == 5 and len(before & data_files(tmp_path)) == 4
    assert_rows(table.read(), [(0, "2000-01", 2), (0, "2001-02", 1), *rows[1:]])


def test_stages_restart_at_the_first_that_is_unfinished_or_out_of_date(spark, tmp_path):
    def run(inputs: str, stop_at: str | None = None) -> str:
        stages = Stages(spark, str(tmp_path), inputs)
        done = []
        for name in "abc":
            stages.run(
                name,
                stop if name == stop_at else lambda folder: done.append(folder[-1]),
            )
        return "".join(done)

    with pytest.raises(SimulatedJobFailure):
        run("first inputs", stop_at="b")
    assert run("first inputs") == "bc"
    assert run("first inputs") == ""
    with pytest.raises(SimulatedJobFailure):
        run("other inputs", stop_at="a")
    assert run("first inputs") == "abc"


def test_a_scope_removes_only_the_scratch_tables_made_in_it(spark):
    def folder_of(table) -> Path:
        return Path(urlparse(table.inputFiles()[0]).path).parent

    outside = folder_of(materialize(spark.range(3)))
    with scratch_scope(spark):
        inside = folder_of(materialize(spark.range(3)))
        assert inside.parent == Path(urlparse(shared_folder(spark)).path)
    assert outside.exists() and not inside.exists()
