import itertools
import math
import random
import statistics
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from podiumcast import sizing
from podiumcast.operators import joins, medians, names, neighbours
from podiumcast.operators.features import (
    add_default_votes,
    minmax_by_season,
    score_races,
)
from podiumcast.operators.labels import encode_class
from podiumcast.operators.names import name_candidates, near_names
from podiumcast.operators.point_in_time import clean_as_of_season
from podiumcast.operators.ranking import number_rows, top_n_per_season
from podiumcast.operators.scaling import Scaling
from podiumcast.scratch import materialize
from tests.brute_force import edit_distance
from tests.helpers import assert_rows, sorted_rows


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from lists of column values; scalars become constant columns."""

    def build_df(**columns):
        n_rows = max(
            len(values) for values in columns.values() if isinstance(values, list)
        )
        data = {
            name: values if isinstance(values, list) else [values] * n_rows
            for name, values in columns.items()
        }
        return spark.createDataFrame(pa.table(data))

    return build_df


def test_cleaning_uses_interpolated_median_and_population_stddev(frame):
    df = frame(a=[1.0, 2.0, 3.0, 4.0, None], constant=0.1).withColumn(
        "empty", F.lit(None).cast("double")
    )
    cleaned_df = Scaling.fit(df, df.columns).clean(df)
    assert_rows(
        cleaned_df, [(z_score, 0.0, None) for z_score in (-1.5, -0.5, 0.0, 0.5, 1.5)]
    )


def test_stddev_is_numerically_stable_with_large_offset(frame):
    scaling = Scaling.fit(frame(a=[1e12 + step for step in range(5)]), ["a"])
    assert scaling.deviations["a"] == pytest.approx(math.sqrt(2), rel=1e-12)


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(medians, "MAX_VALUES_PER_TASK", 30)
    monkeypatch.setattr(medians, "HISTOGRAM_BINS", 25)


def test_medians_are_exact_when_groups_exceed_task_limit(frame, tiny_tasks):
    rng = random.Random(2)
    groups = {
        "odd": [rng.gauss(0, 1) for _ in range(1001)],
        "even": [rng.expovariate(1) for _ in range(1000)],
        "two far clusters": [
            sign * 1e9 + rng.random() for sign in (-1, 1) for _ in range(200)
        ],
        "outliers": [-1.7e308, 1.7e308, *[rng.random() for _ in range(300)]],
        "mostly one value": [7.0] * 500 + [rng.uniform(0, 20) for _ in range(400)],
        "single": [3.0],
    }
    labels, values = zip(
        *[(name, value) for name, group in groups.items() for value in [*group, None]]
    )
    counts_df = materialize(
        medians.value_counts(frame(name=list(labels), x=list(values)), ["x"], ["name"])
    )
    actual = dict(sorted_rows(medians.exact_medians(counts_df, ["name"])))
    assert actual == {name: statistics.median(group) for name, group in groups.items()}


def test_scaling_is_exact_when_distinct_values_exceed_task_limit(frame, tiny_tasks):
    values = np.random.default_rng(3).normal(5, 2, 400)
    imputed = np.append(values, [np.median(values)] * 50)
    scaling = Scaling.fit(frame(a=[*values, *[None] * 50]), ["a"])
    actual = scaling.medians["a"], scaling.means["a"], scaling.deviations["a"]
    assert actual == pytest.approx(
        (np.median(values), imputed.mean(), imputed.std()), rel=1e-12
    )


def test_point_in_time_scaling_with_all_distinct_values(frame, tiny_tasks):
    rng = np.random.default_rng(4)
    seasons = {f"200{i}": [*rng.normal(i, 1, 100 * i), None] for i in range(4)}
    expected, history = [("2000", None)], [None]
    for season in list(seasons)[1:]:
        history += seasons[season]
        median = statistics.median(value for value in history if value is not None)
        imputed = np.array([median if value is None else value for value in history])
        expected += [
            (season, z_score)
            for z_score in ((imputed - imputed.mean()) / imputed.std())[len(expected) :]
        ]
    df = frame(
        season=[season for season, group in seasons.items() for _ in group], a=history
    )
    assert_rows(clean_as_of_season(df, ["a"]), expected)


def test_point_in_time_scaling_with_thousands_of_seasons(frame):
    values = np.random.default_rng(9).integers(0, 8, 5000).astype(float)
    seasons = [f"{i:04d}" for i in range(len(values))]
    z_scores = [
        (value - values[:i].mean()) / (values[:i].std() or 1)
        for i, value in enumerate(values, start=1)
    ]
    assert_rows(
        clean_as_of_season(frame(season=seasons, a=list(values)), ["a"]),
        zip(seasons, z_scores),
    )


def test_minmax_handles_varying_constant_and_all_null_races(frame):
    df = frame(
        league_id=1,
        season=list("aaabbbcc"),
        pts=[10.0, 20.0, None, 5.0, 5.0, None, None, None],
    )
    normalized_df = minmax_by_season(df, ["pts"]).select("season", "pts_norm")
    assert_rows(
        normalized_df, zip("aaabbbcc", [0.0, 1.0, None, 0.0, 0.0, 0.0, None, None])
    )


def test_composite_score_with_and_without_votes(frame):
    box_scores = {
        "league_id": 1,
        "season": "a",
        "pts": [30.0, 20.0, 10.0],
        "reb": [5.0, 10.0, 0.0],
        "ast": 4.0,
    }
    with_votes_df = frame(**box_scores, vote_points=[100, 50, 0], vote_first=[10, 0, 0])
    assert_rows(
        score_races(with_votes_df).select("composite_score"), [(0.7,), (0.4,), (0.0,)]
    )
    assert_rows(
        score_races(add_default_votes(frame(**box_scores))).select("composite_score"),
        [(0.3,), (0.3,), (0.0,)],
    )
    with pytest.raises(ValueError, match="None of the score's metrics"):
        score_races(with_votes_df.select("league_id", "season"))


def test_top_n_ignores_floating_point_error_and_ranks_nulls_last(frame):
    scores_df = frame(
        league_id=1,
        season="a",
        player_id=[1, 2, 3],
        composite_score=[None, 0.3, 0.1 + 0.2],
    )
    assert sorted_rows(top_n_per_season(scores_df, 5), "score_rank", "player_id") == [
        (1, 2),
        (2, 3),
        (3, 1),
    ]


def test_encoding_raises_on_unmapped_class(frame):
    with pytest.raises(SparkRuntimeException, match="no code for class 7"):
        frame(mvp_class=[0, 7]).select(encode_class({0: 3})).collect()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, as_if_large, how):
    keys = [1] * 300 + [None] * 100 + [9] * 50 + [2, 3, 4]
    df = frame(key=keys, number=list(range(len(keys))))
    lookup_df = frame(key=[1, 1, 2, None, 5], label=list("abcde"))
    assert sorted_rows(joins.lookup_join(df, lookup_df, ["key"], how)) == sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("unit", ["x" * 16, b"x" * 16, [1]])
@pytest.mark.parametrize("repeats, salted", [(10, False), (100, True)])
def test_large_values_prevent_lookup_broadcast(
    frame, monkeypatch, capsys, unit, repeats, salted
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    joins.size_aware_join(
        frame(key=[1, 2]),
        frame(key=[1, 2], value=[unit * repeats, None]),
        ["key"],
        "left",
    ).explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == salted


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("hot_key", [1, None])
def test_hot_key_is_spread_across_partitions(
    frame, as_if_large, fixed_partitions, hot_key
):
    skewed_df = frame(key=[hot_key] * 2000 + [2], number=list(range(2001)))
    joined_df = joins.lookup_join(skewed_df, frame(key=[1, 2], label="a"), ["key"])
    partition_sizes_df = (
        joined_df.select(F.spark_partition_id().alias("task"), "label")
        .groupBy("task", "label")
        .count()
    )
    assert max(sorted_rows(partition_sizes_df, "count")) < (1000,)


def test_row_numbers_are_consecutive_across_partitions_of_large_group(
    frame, fixed_partitions
):
    groups = ["big"] * 900 + ["a", "z", "z"]
    values = random.Random(5).sample(range(10_000), len(groups))
    numbered_df = number_rows(
        frame(group=groups, value=values), ["group"], [F.desc("value")], "place"
    )
    ordered_rows = sorted(zip(groups, values), reverse=True)
    expected = [
        (*row, row_number)
        for _, group in itertools.groupby(ordered_rows, lambda row: row[0])
        for row_number, row in enumerate(group, start=1)
    ]
    assert_rows(numbered_df, expected)


@pytest.mark.parametrize("names_per_signature", [1, 1000])
def test_fuzzy_name_matching_finds_all_pairs_within_edit_distance(
    frame, monkeypatch, names_per_signature
):
    monkeypatch.setattr(names, "NAMES_PER_SIGNATURE", names_per_signature)
    rng = random.Random(6)
    alphabet = "abö\N{GRINNING FACE}"
    full_names = sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(1, 16))) for _ in range(150)}
    )

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(name))
            name = (
                name[:position]
                + rng.choice(["", *alphabet])
                + name[position + rng.randint(0, 1) :]
            )
        return name

    printed_names = sorted({add_typos(name) for name in full_names * 2} - {""})
    matches_df = near_names(
        frame(league_id=1, printed_name=printed_names),
        frame(
            league_id=[1] * len(full_names) + [2],
            full_name=[*full_names, printed_names[0]],
            player_id=0,
        ),
    )
    distances = {
        pair: edit_distance(*pair)
        for pair in itertools.product(printed_names, full_names)
    }
    expected = [
        (*pair, distance) for pair, distance in distances.items() if distance <= 2
    ]
    assert_rows(matches_df.select("printed_name", "full_name", "distance"), expected)


def test_shared_first_name_does_not_cause_candidate_explosion(frame):
    rng = random.Random(8)
    full_names, printed_names = (
        [
            "Christopher " + "".join(rng.choices(string.ascii_lowercase, k=6))
            for _ in range(1000)
        ]
        for _ in range(2)
    )
    input_dfs = frame(league_id=1, printed_name=printed_names), frame(
        league_id=1, full_name=full_names, player_id=0
    )
    candidate_pairs = sorted_rows(
        name_candidates(*input_dfs), "printed_name", "full_name"
    )
    true_matches = {
        (printed_name, full_name)
        for printed_name, full_name in itertools.product(printed_names, full_names)
        if len(set(printed_name[12:]) ^ set(full_name[12:])) <= 4
        and edit_distance(printed_name[12:], full_name[12:]) <= 2
    }
    assert (
        true_matches
        and true_matches <= set(candidate_pairs)
        and len(candidate_pairs) < len(printed_names)
    )


@pytest.mark.parametrize("n_points", [3, 1200])
def test_nearest_neighbours_are_exact_with_duplicates_and_ties(frame, n_points):
    rng = np.random.default_rng(7)
    points = np.column_stack(
        [rng.normal(size=n_points), rng.integers(0, 2, n_points), np.zeros(n_points)]
    )
    points[: n_points // 3] = points[0]
    queries = np.vstack([rng.normal(size=(40, 3)), points[:2], [[50, 50, 50]]])
    neighbours_df = neighbours.nearest_neighbours(
        frame(probe=list(range(len(queries))), **dict(zip("xyz", queries.T.tolist()))),
        frame(point=list(range(n_points)), **dict(zip("xyz", points.T.tolist()))),
        list("xyz"),
        5,
    )
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    expected = [
        (query_id, rank, point_id, row[point_id])
        for query_id, row in enumerate(distances)
        for rank, point_id in enumerate(np.argsort(row, kind="stable")[:5], start=1)
    ]
    assert_rows(neighbours_df, expected)
