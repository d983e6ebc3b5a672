"""Global feature importance and per-contender feature contributions for a saved model."""

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.columns import PLAYER_KEY, WINNER
from podiumcast.functions.numbers import total
from podiumcast.model.classifier import PodiumModel, stage_path
from podiumcast.operators.joins import lookup_join
from podiumcast.session import create_local_dataframe

_NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int, split: struct<featureIndex: int>>"""


def _read_tree_nodes(spark: SparkSession, model_path: str, stage_idx: int) -> DataFrame:
    """Read a stage's tree nodes as saved by MLlib. The root has id 0, and leaves have feature -1."""
    nodes = spark.read.schema(_NODE_SCHEMA).parquet(
        f"{stage_path(model_path, stage_idx)}/data"
    )
    return nodes.select("treeID", "nodeData.*").withColumn(
        "feature", F.col("split.featureIndex")
    )


def compute_split_gains(
    spark: SparkSession, model: PodiumModel, model_path: str
) -> DataFrame:
    """Return each feature's total split ``gain``, measured as the reduction in squared error."""
    exploded_features = F.posexplode(F.lit(model.features)).alias("position", "name")
    features = spark.range(1).select(exploded_features, F.lit(0.0).alias("gain"))
    splits = [
        _read_tree_nodes(spark, model_path, stage_idx)
        .filter(F.col("feature") >= 0)
        .select("feature", F.lit(None), F.col("gain") * F.col("rawCount"))
        for stage_idx in range(len(model.stages))
    ]
    return (
        reduce(lambda acc, df: acc.union(df), splits, features)
        .groupBy((F.col("position") + 1).alias("feature_no"))
        .agg(F.max("name").alias("feature"), F.sum("gain").alias("gain"))
    )


def _compute_leaf_contributions(
    spark: SparkSession, model: PodiumModel, model_path: str
) -> tuple[float, DataFrame]:
    """Return the winner stage's base log-odds and the feature contributions along each leaf's decision path.

    Collecting the nodes is safe because their count is bounded by the model's settings, regardless of
    data size. Leaves are indexed from left to right to match MLlib.
    """
    nodes = {
        (node.treeID, node.id): node
        for node in _read_tree_nodes(spark, model_path, 0).collect()
    }
    base_log_odds, leaves = 0.0, []
    for tree_id, weight in enumerate(model.stages[0].treeWeights):
        # MLlib's margin is half the log-odds.
        scale = 2 * weight
        base_log_odds += scale * nodes[tree_id, 0].prediction
        stack = [(nodes[tree_id, 0], [0.0] * len(model.features))]
        leaf_idx = 0
        while stack:
            node, contributions = stack.pop()
            if node.feature < 0:
                leaves.append((tree_id, leaf_idx, *contributions))
                leaf_idx += 1
                continue
            for child in (
                nodes[tree_id, node.rightChild],
                nodes[tree_id, node.leftChild],
            ):
                child_contributions = contributions.copy()
                child_contributions[node.feature] += scale * (
                    child.prediction - node.prediction
                )
                stack.append((child, child_contributions))
    columns = ", ".join(f"credit_{i} double" for i in range(len(model.features)))
    return base_log_odds, create_local_dataframe(
        spark, leaves, f"tree int, leaf int, {columns}"
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def compute_winner_contributions(
    model: PodiumModel, model_path: str, df: DataFrame
) -> DataFrame:
    """Return each feature's ``contribution`` to each row's win probability.

    At each split on a row's decision path, the change in prediction is attributed to the split
    feature. Contributions are summed in log-odds, then rescaled so that ``p_base`` plus a
    row's contributions equals its ``p_winner``.
    """
    if not model.stages or model.classes[0] != WINNER:
        raise ValueError(
            "The model has not seen both winners and others, so nothing explains it."
        )
    base_log_odds, leaf_contributions = _compute_leaf_contributions(
        df.sparkSession, model, model_path
    )
    contribution_cols = leaf_contributions.columns[2:]

    stage = model.stages[0]
    leaf_predictions = stage.transform(
        model.with_feature_vector(df), {stage.leafCol: "leaves"}
    )
    leaves = F.posexplode(vector_to_array("leaves").cast("array<int>")).alias(
        "tree", "leaf"
    )
    player_contributions = (
        lookup_join(
            leaf_predictions.select(*PLAYER_KEY, leaves),
            leaf_contributions,
            ["tree", "leaf"],
            "inner",
        )
        .groupBy(*PLAYER_KEY)
        .agg(
            *[
                F.sum(contribution_col).alias(contribution_col)
                for contribution_col in contribution_cols
            ]
        )
        .withColumn("shift", total(map(F.col, contribution_cols)))
        .withColumns(
            {
                "p_base": _sigmoid(F.lit(base_log_odds)),
                "p_winner": _sigmoid(base_log_odds + F.col("shift")),
            }
        )
    )
    p_base, shift = F.col("p_base"), F.col("shift")
    secant_slope = F.try_divide(F.col("p_winner") - p_base, shift)
    slope = F.when(F.abs(shift) > 1e-9, secant_slope).otherwise(p_base * (1 - p_base))
    feature_structs = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.col(feature).cast("double").alias("feature_value"),
            F.col(contribution_col).alias("log_odds"),
        )
        for feature, contribution_col in zip(model.features, contribution_cols)
    ]
    return (
        player_contributions.join(df.select(*PLAYER_KEY, *model.features), PLAYER_KEY)
        .select(
            *PLAYER_KEY,
            "p_base",
            "p_winner",
            "shift",
            F.inline(F.array(*feature_structs)),
        )
        .withColumn("contribution", F.col("log_odds") * slope)
        .drop("shift")
    )
