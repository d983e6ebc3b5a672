"""One small model per league, all fitted in parallel in a single Spark stage.

A league's training set is its shortlist size times its number of seasons, a few hundred rows
regardless of league size. The overhead of a distributed fit per league would far exceed the fit
itself, so each task runs gradient boosting in NumPy, using the same chain of binary stages as the
pooled model. A single league's arrays are so small that NumPy call overhead would dominate, so tree
building is vectorized across a task's leagues, with all nodes of the same size batched in one array.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from podiumcast.columns import PLAYER_KEY, PROBABILITY_COLUMNS, build_schema
from podiumcast.model.classifier import feature_values
from podiumcast.model.settings import BoostingSettings
from podiumcast.sizing import task_count

_MIN_GAIN = 1e-12
_ROWS_PER_TASK = (2_000, 50_000)


class _StageDataset(NamedTuple):
    """Training row indices, their binary labels, and the row indices to score for one stage of one league."""

    history: np.ndarray
    is_yes: np.ndarray
    asked: np.ndarray


def _best_splits(
    x: np.ndarray, ranks: np.ndarray, rows: np.ndarray, excess: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the nodes that gain from a split, their best features, and the values just below and above each split.

    Each row of ``rows`` holds one node's sample indices, and ``excess`` holds their targets minus the node mean.
    """
    n_nodes, size = rows.shape
    shift = size.bit_length()
    left_size = np.arange(1, size)
    keys = ranks.take(rows, axis=1) << shift | np.arange(size, dtype=ranks.dtype)
    keys.sort()
    order = (keys & (1 << shift) - 1) + size * np.arange(n_nodes)[:, None]
    keys >>= shift
    gains = np.square(excess.take(order[..., :-1]).cumsum(axis=2))
    gains /= (left_size * (size - left_size)).astype(float)
    gains *= keys[..., 1:] > keys[..., :-1]

    # Gains often tie on small training sets; prefer the widest relative gap as the most robust split.
    best_gain = gains.max(axis=0).max(axis=1)
    candidates = np.flatnonzero(
        gains
        >= np.where(best_gain > _MIN_GAIN, best_gain - 2 * _MIN_GAIN, np.inf)[:, None]
    )
    feature, node, pos = np.unravel_index(candidates, gains.shape)
    start = (feature * n_nodes + node) * size
    x_min, low, high, x_max = x[
        rows.take(order.take([start, start + pos, start + pos + 1, start + size - 1])),
        feature,
    ]
    score = gains.take(candidates) + _MIN_GAIN * (
        (high - low) / np.maximum(x_max - x_min, _MIN_GAIN)
    )
    ranked = np.lexsort((pos, -score, node))
    selected = ranked[np.diff(node[ranked], prepend=-1) > 0]
    selected = selected[gains.take(candidates[selected]) > _MIN_GAIN]
    return node[selected], feature[selected], low[selected], high[selected]


def _fit_predict_trees(
    x: np.ndarray,
    ranks: np.ndarray,
    target: np.ndarray,
    tree_ids: np.ndarray,
    sample_idx: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Fit least-squares regression trees and predict every row. ``sample_idx`` must be ordered by tree."""
    # Each node is a contiguous slice of ``node_rows``. Siblings are adjacent, and a leaf is its own left child.
    node_rows = sample_idx.copy()
    max_nodes = 2 * len(sample_idx)
    n_nodes = tree_ids[-1] + 1
    sizes = np.bincount(tree_ids[sample_idx], minlength=max_nodes)
    starts = np.cumsum(sizes) - sizes
    depths = np.zeros(max_nodes, int)
    left_children = np.arange(max_nodes)
    features = np.zeros(max_nodes, int)
    thresholds = np.full(max_nodes, np.inf)
    means = np.zeros(max_nodes)
    for size in range(sizes.max(), 0, -1):
        nodes = np.flatnonzero(sizes[:n_nodes] == size)
        rows = node_rows.take(starts[nodes, None] + np.arange(size))
        targets = target.take(rows)
        means[nodes] = targets.mean(axis=1)
        splittable = (depths[nodes] < max_depth) & (targets != targets[:, :1]).any(
            axis=1
        )
        if not splittable.any():
            continue
        nodes, rows = nodes[splittable], rows[splittable]
        split_idx, feature, low, high = _best_splits(
            x, ranks, rows, targets[splittable] - means[nodes, None]
        )
        nodes, rows = nodes[split_idx], rows[split_idx]
        goes_right = x[rows, feature[:, None]] > low[:, None]
        partition_order = goes_right.argsort(axis=1, kind="stable")
        node_rows[starts[nodes, None] + np.arange(size)] = np.take_along_axis(
            rows, partition_order, axis=1
        )
        left = n_nodes + 2 * np.arange(len(nodes))
        n_left = size - goes_right.sum(axis=1)
        features[nodes], thresholds[nodes], left_children[nodes] = (
            feature,
            (low + high) / 2,
            left,
        )
        starts[left], starts[left + 1] = starts[nodes], starts[nodes] + n_left
        sizes[left], sizes[left + 1] = n_left, size - n_left
        depths[left] = depths[left + 1] = depths[nodes] + 1
        n_nodes += 2 * len(nodes)

    node_ids = tree_ids
    for _ in range(depths.max()):
        node_ids = left_children[node_ids] + (
            x[np.arange(len(x)), features[node_ids]] > thresholds[node_ids]
        )
    return means[node_ids]


def _fit_predict_boosted(
    values: np.ndarray, datasets: list[_StageDataset], settings: BoostingSettings
) -> list[np.ndarray]:
    """Boost trees on logistic loss for each dataset and return positive-class probabilities for its ``asked`` rows."""
    if not datasets:
        return []
    x = values[
        np.concatenate(
            [
                rows
                for train_idx, _, predict_idx in datasets
                for rows in (train_idx, predict_idx)
            ]
        )
    ]
    sign = np.concatenate(
        [
            np.append(2.0 * y - 1, np.zeros(len(predict_idx)))
            for _, y, predict_idx in datasets
        ]
    )
    n_train, n_predict = np.array(
        [(len(train_idx), len(predict_idx)) for train_idx, _, predict_idx in datasets]
    ).T
    ends = np.cumsum(n_train + n_predict)
    tree_ids = np.repeat(np.arange(len(datasets)), n_train + n_predict)
    # The dtype must be wide enough to pack a rank together with the row's position in its node.
    key_type = np.promote_types(
        np.int32, np.min_scalar_type(-2 * len(x) * n_train.max())
    )
    ranks = np.array(
        [np.unique(column, return_inverse=True)[1] for column in x.T], key_type
    )

    # All datasets use the same seed, so training sets of equal size share their sample indices.
    rngs = {
        size: np.random.default_rng(settings.seed) for size in set(n_train.tolist())
    }
    offsets = np.repeat(
        ends - n_train - n_predict, np.ceil(settings.subsample * n_train).astype(int)
    )
    margin, target, weight = np.zeros(len(x)), sign, 1.0
    for _ in range(settings.rounds):
        samples = {
            size: rng.permutation(size)[: int(np.ceil(settings.subsample * size))]
            for size, rng in rngs.items()
        }
        sample_idx = offsets + np.concatenate(
            [samples[size] for size in n_train.tolist()]
        )
        margin += weight * _fit_predict_trees(
            x, ranks, target, tree_ids, sample_idx, settings.max_depth
        )
        target = 2 * (sign - np.tanh(margin))
        weight = settings.learning_rate
    return [
        (1 + np.tanh(margin[end - size : end])) / 2
        for end, size in zip(ends, n_predict)
    ]


def _predict_class_probabilities(
    rows: pd.DataFrame, settings: BoostingSettings
) -> np.ndarray:
    """Predict class probabilities for the ``is_target`` rows, training on the other rows of the same league."""
    classes = rows["mvp_class"].to_numpy()
    is_target = rows["is_target"].to_numpy()
    datasets = []
    positive_classes = []
    last_classes = np.zeros(len(rows), int)
    for league_rows in rows.groupby("league_id", dropna=False).indices.values():
        train_idx = league_rows[~is_target[league_rows]]
        predict_idx = league_rows[is_target[league_rows]]
        *stage_classes, last_classes[league_rows] = np.unique(classes[train_idx])[::-1]
        for mvp_class in stage_classes:
            stage_rows = train_idx[classes[train_idx] <= mvp_class]
            datasets.append(
                _StageDataset(stage_rows, classes[stage_rows] == mvp_class, predict_idx)
            )
        positive_classes += stage_classes

    probs = np.zeros((len(rows), len(PROBABILITY_COLUMNS)))
    remaining = np.ones(len(rows))
    stage_probs = _fit_predict_boosted(np.stack(rows["values"]), datasets, settings)
    for (_, _, idx), mvp_class, prob in zip(datasets, positive_classes, stage_probs):
        probs[idx, mvp_class], remaining[idx] = remaining[idx] * prob, remaining[
            idx
        ] * (1 - prob)
    probs[np.arange(len(rows)), last_classes] = remaining
    return probs[is_target]


def _forecast_leagues(
    rows: pd.DataFrame, settings: BoostingSettings
) -> Iterator[pd.DataFrame]:
    """Forecast a batch of complete leagues. On failure, bisect the batch recursively to isolate the failing leagues."""
    league_idx = rows.groupby("league_id", dropna=False).ngroup().to_numpy()
    is_target = rows["is_target"].to_numpy()
    n_train = np.bincount(league_idx, ~is_target).astype(int)[league_idx[is_target]]
    result = rows.loc[is_target, PLAYER_KEY].assign(n_train=n_train)
    try:
        probs, error = _predict_class_probabilities(rows, settings), None
    except Exception as exc:
        if league_idx.any():
            for _, half in rows.groupby(league_idx % 2):
                yield from _forecast_leagues(half, settings)
            return
        probs, error = np.nan, repr(exc)
    result[PROBABILITY_COLUMNS], result["error"] = probs, error
    yield result


def forecast_each_league(
    rows: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> DataFrame:
    """Fit one model per league on its non-target shortlist rows and score its ``is_target`` rows.

    A failed league's rows are returned with an ``error`` and no probabilities; other leagues are unaffected.
    """

    def forecast_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if pdfs := list(batches):
            yield from _forecast_leagues(
                pd.concat(pdfs).sort_values(PLAYER_KEY, ignore_index=True), settings
            )

    encoded = rows.select(
        *PLAYER_KEY, "mvp_class", "is_target", feature_values(features).alias("values")
    )
    leagues = encoded.repartition(
        task_count(rows.sparkSession, rows.count(), *_ROWS_PER_TASK), "league_id"
    )
    return leagues.mapInPandas(
        forecast_partition,
        build_schema(*PLAYER_KEY, "n_train", *PROBABILITY_COLUMNS, "error"),
    )
