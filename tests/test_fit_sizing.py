"""Test how partition count, fit concurrency and checkpoint interval scale with training set size."""

from podiumcast.model import classifier
from podiumcast.model.settings import BoostingSettings


def test_partition_count_grows_sublinearly_to_limit_histogram_shuffle():
    counts = [
        classifier.partition_count(n_train)
        for n_train in (100, 20_000, 1_000_000, 6_000_000)
    ]
    assert counts == [1, 1, 8, 18]
    assert classifier.partition_count(10**9) == 1000


def test_large_models_are_fitted_sequentially(spark):
    assert [
        classifier.max_concurrent_fits(spark.range(n_rows))
        for n_rows in (0, 100, 5_000_000)
    ] == [4, 4, 1]


def test_larger_tasks_are_checkpointed_less_often():
    intervals = [
        classifier.checkpoint_interval(n_train)
        for n_train in (1, 100_000, 3_000_000, 10**9)
    ]
    assert intervals == [4, 4, 8, 12]


def test_checkpoint_interval_does_not_change_trees(spark, monkeypatch):
    train_df = spark.range(600).selectExpr(
        "id % 7 AS league_id",
        "'a' AS season",
        "id AS player_id",
        "rand(1) AS noise",
        "int(rand(2) * 2) AS mvp_class",
    )
    settings = BoostingSettings(rounds=14, max_depth=2)
    (short_interval_model,) = classifier.PodiumModel.fit(
        train_df, ["noise"], settings
    ).stages
    monkeypatch.setattr(classifier, "_TASK_ROWS_PER_INTERVAL_ROUND", 10, raising=False)
    (long_interval_model,) = classifier.PodiumModel.fit(
        train_df, ["noise"], settings
    ).stages
    assert (
        short_interval_model.getCheckpointInterval(),
        long_interval_model.getCheckpointInterval(),
    ) == (4, 12)
    assert (
        short_interval_model.toDebugString.splitlines()[1:]
        == long_interval_model.toDebugString.splitlines()[1:]
    )
