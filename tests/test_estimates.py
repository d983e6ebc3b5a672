"""Check approximate results against their error bounds and nearest-neighbour search against brute force."""

import numpy as np
import pytest

from podiumcast.columns import PLAYER_KEY, PLAYER_METRICS
from podiumcast.plans import boards, cleaning, estimates
from podiumcast.plans.inputs_sql import (
    CONTENDERS,
    METRIC_VALUES,
    PLAYERS,
    RANKED_PLAYERS,
    TARGET_SEASON,
)
from tests.helpers import assert_rows, sorted_rows, run_sql, write_tables
from tests.odd_rows import player


def test_approximate_medians_are_within_rank_error(spark, medium):
    imputed = (
        cleaning.approx_median_impute(spark, medium)
        .toPandas()
        .set_index(PLAYER_KEY)
        .sort_index()
    )
    raw = (
        run_sql(medium, PLAYERS)
        .to_pandas()
        .set_index(PLAYER_KEY)
        .sort_index()[PLAYER_METRICS]
    )
    assert imputed["n_imputed"].tolist() == raw.isna().sum(axis=1).tolist()
    for metric in PLAYER_METRICS:
        non_null = raw[metric].dropna()
        (fill_value,) = imputed[metric][raw[metric].isna()].unique()
        assert imputed[metric][non_null.index].equals(non_null)
        assert (non_null <= fill_value).mean() >= 0.499 and (
            non_null >= fill_value
        ).mean() >= 0.499


def test_season_quantiles_are_within_half_a_percent(spark, dirty):
    values = run_sql(dirty, METRIC_VALUES).to_pandas().dropna()
    groups = values[values["metric"].isin(estimates.BENCHMARK_METRICS)].groupby(
        ["season", "metric"]
    )["x"]
    actual = sorted_rows(estimates.approx_season_quantiles(spark, dirty))
    assert len(actual) == groups.ngroups * len(estimates.BENCHMARK_PERCENTILES)
    for season, metric, pct, n_values, estimate in actual:
        group = groups.get_group((season, metric))
        assert n_values == len(group) and estimate in group.values
        assert (
            100 * (group <= estimate).mean() >= pct - 0.5
            and 100 * (group < estimate).mean() <= pct + 0.5
        )


def test_distinct_player_counts_are_within_five_percent(spark, tmp_path):
    rosters = {
        "2000-01": [1, 1, 2],
        "2001-02": range(60_000),
        "2002-03": range(40_000, 90_000),
    }
    rows = [
        player(player_id, season=season)
        for season, roster in rosters.items()
        for player_id in roster
    ]
    actual = sorted_rows(
        estimates.approx_distinct_players(
            spark, write_tables(tmp_path, player_seasons=rows)
        )
    )
    assert [row[:2] for row in actual] == [
        ("2000-01", 3),
        ("2001-02", 60_000),
        ("2002-03", 50_000),
    ]
    exact_counts = np.array([(2, 2), (60_000, 60_000), (50_000, 90_000)])
    assert np.array([row[2:] for row in actual]) == pytest.approx(
        exact_counts, rel=0.05
    )


def test_score_percentiles_are_within_tolerance_and_monotonic(spark, dirty):
    result = estimates.approx_score_percentiles(spark, dirty).toArrow()
    columns = [*PLAYER_KEY, "composite_score"]
    assert_rows(
        result.select(columns), sorted_rows(run_sql(dirty, RANKED_PLAYERS), *columns)
    )

    scores = (
        result.to_pandas()
        .assign(score=lambda df: df["composite_score"].round(9))
        .sort_values("score")
    )
    percentiles = scores["score_percentile"]
    assert (
        percentiles - scores["score"].rank(method="max", pct=True)
    ).abs().max() <= 0.005
    assert (
        percentiles.is_monotonic_increasing
        and percentiles.groupby(scores["score"]).nunique().max() == 1
    )


def test_similar_contenders_match_exact_nearest_neighbours(spark, medium):
    contenders = run_sql(
        medium, f"SELECT *, {TARGET_SEASON} AS target FROM ({CONTENDERS})"
    ).to_pandas()
    history = contenders[contenders["season"] < contenders["target"]]
    expected = []
    for _, contender in contenders[
        contenders["season"] == contenders["target"]
    ].iterrows():
        deltas = history[boards.PLAYING_STYLE_METRICS] - contender[
            boards.PLAYING_STYLE_METRICS
        ].astype(float)
        nearest = history.assign(distance=np.linalg.norm(deltas, axis=1)).sort_values(
            ["distance", *PLAYER_KEY]
        )
        top_k = (
            nearest[[*PLAYER_KEY, "mvp_class", "distance"]]
            .head(5)
            .itertuples(index=False)
        )
        expected += [
            (contender["league_id"], contender["player_id"], rank, *row)
            for rank, row in enumerate(top_k, 1)
        ]
    assert_rows(boards.similar_past_contenders(spark, medium), expected)
