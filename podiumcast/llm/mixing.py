"""Mix sources to target weights by allocating a token budget hierarchically.

Each level of the hierarchy is a column, by default domain, language and source. A node splits its budget
among its children by weight. Budget exceeding a child's capacity is redistributed to its siblings, and to
the parent's siblings only once all the children are at capacity. Each leaf then samples its documents
epoch by epoch, with a separate seeded order per epoch, until its budget is exhausted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from podiumcast.llm.corpus import deduplicate_by_doc_id
from podiumcast.llm.words import Words, iter_blocks
from podiumcast.operators.joins import size_aware_join
from podiumcast.scratch import materialize
from podiumcast.sizing import limit_arrow_batch_size


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for a data mixture.

    ``weights`` has one entry per level, from the top down, mapping the level's column name to the relative
    weights of its values among their siblings. A key may also be a full path such as ``books/en``, which
    takes precedence. Unlisted values default to 1, and a weight of 0 excludes the branch.

    The budget is ``tokens`` if set, otherwise the corpus size times ``share``. No document is sampled
    more than ``max_epochs`` times, so the budget may not be fully used.
    """

    weights: Mapping[str, Mapping[str, float]]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        values = [self.share, self.tokens or 0]
        values += [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            not self.weights
            or self.max_epochs < 1
            or not all(0 <= value < np.inf for value in values)
        ):
            raise ValueError(
                "A mixture needs a level, an epoch, and finite weights and a budget of at least 0."
            )

    @property
    def path(self) -> list[str]:
        """Internal column names for the levels, which avoid collisions with user-supplied names."""
        return [f"level_{depth}" for depth in range(len(self.weights))]

    def weight(self, depth: int) -> Column:
        level_weights = list(self.weights.values())[depth]
        names = F.lit(list(level_weights)).cast("array<string>")
        weight_map = F.map_from_arrays(
            names,
            F.lit([float(value) for value in level_weights.values()]).cast(
                "array<double>"
            ),
        )
        lookup_keys = [
            F.concat_ws("/", *self.path[: depth + 1]),
            F.col(self.path[depth]),
        ]
        return F.coalesce(
            *[F.try_element_at(weight_map, key) for key in lookup_keys], F.lit(1.0)
        )


@F.arrow_udf(LongType())
def word_tokens(texts: pa.Array) -> pa.Array:
    """Return the word count of each text, plus one for the end-of-text token."""
    counts = [
        Words(block["text"]).counts
        for block in iter_blocks([pa.record_batch({"text": texts})])
    ]
    return pa.array(np.concatenate(counts) + 1 if counts else [], pa.int64())


def _allocate_child_budgets(
    children_df: DataFrame, parent_cols: Sequence[str], child_col: str
) -> DataFrame:
    """Split the parent's ``budget`` among its children in proportion to ``weight``, capped at ``capacity``.

    Uses water-filling: with children sorted by saturation point, the remaining budget per unit weight rises
    while children saturate, so its maximum is the water level. Rounding running totals preserves the sum.
    """
    sibling_window = Window.partitionBy(*parent_cols)
    saturation_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), child_col
    )

    def sum_preceding(column: str) -> Column:
        return F.coalesce(
            F.sum(column).over(
                saturation_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        )

    remaining_weight = F.greatest(
        F.sum("weight").over(sibling_window) - sum_preceding("weight"), F.col("weight")
    )
    levels_df = children_df.withColumn(
        "level", (F.col("budget") - sum_preceding("capacity")) / remaining_weight
    )
    exact_df = levels_df.withColumn(
        "exact",
        F.least(
            F.col("capacity"), F.max("level").over(sibling_window) * F.col("weight")
        ),
    )
    rounded_budget = F.round(sum_preceding("exact") + F.col("exact")) - F.round(
        sum_preceding("exact")
    )
    return exact_df.select(
        *parent_cols,
        child_col,
        F.least(rounded_budget.cast("bigint"), F.col("capacity")).alias("budget"),
    )


def compute_leaf_budgets(leaves_df: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute the ``budget`` of each non-excluded leaf from its ``mixture.path`` and ``tokens`` columns."""
    budget = mixture.tokens
    if budget is None:
        budget = round(mixture.share * (leaves_df.agg(F.sum("tokens")).first()[0] or 0))
    for depth in range(len(mixture.path)):
        leaves_df = leaves_df.filter(mixture.weight(depth) > 0)

    budgets_df = None
    for depth, child_col in enumerate(mixture.path):
        parent_cols = mixture.path[:depth]
        children_df = leaves_df.groupBy(*parent_cols, child_col).agg(
            (F.sum("tokens") * mixture.max_epochs).alias("capacity")
        )
        children_df = (
            children_df.join(budgets_df, parent_cols)
            if parent_cols
            else children_df.withColumn("budget", F.lit(budget))
        )
        budgets_df = _allocate_child_budgets(
            children_df.withColumn("weight", mixture.weight(depth)),
            parent_cols,
            child_col,
        )
    return budgets_df


def mix_sources(
    docs_df: DataFrame, mixture: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled occurrence: ``doc_id``, ``epoch``, ``n_tokens``, ``path`` and ``sort_key``.

    ``path`` holds the document's value at each level. Each leaf is sampled in order of ``epoch``,
    ``sort_key`` and ``doc_id``. A document is included in full if the preceding token total is below the
    leaf's budget, so a leaf overshoots by less than one document, however long. ``token_count`` gives the
    document size and defaults to :func:`word_tokens`; a size that is null or below 1 is treated as 1.

    Null level values become ``""``, and a null or empty text has one token. Rows are deduplicated by
    ``doc_id``, and null ids are dropped. Empty input returns no rows. Other columns
    are ignored. The result does not depend on partitioning.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    path_cols = mixture.path
    doc_tokens = F.greatest(
        (word_tokens("text") if token_count is None else token_count).cast("bigint"),
        F.lit(1),
    )
    level_values = [
        F.nvl(F.col(level).cast("string"), F.lit("")) for level in mixture.weights
    ]
    doc_sizes_df = deduplicate_by_doc_id(docs_df).select(
        F.col("doc_id").cast("bigint"), doc_tokens, *level_values
    )
    doc_sizes_df = materialize(doc_sizes_df.toDF("doc_id", "n_tokens", *path_cols))
    leaves_df = materialize(
        doc_sizes_df.groupBy(*path_cols).agg(
            F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents")
        )
    )
    sampling_plan_df = leaves_df.join(
        compute_leaf_budgets(leaves_df, mixture), path_cols
    ).select(
        *path_cols,
        F.expr("budget div tokens").alias("full_epochs"),
        (F.col("budget") % F.col("tokens")).alias("rest"),
        F.greatest(F.ceil(F.log2("documents") / 2), F.lit(1))
        .cast("int")
        .alias("slice_bits"),
    )

    def build_sort_key(epoch_col: str) -> Column:
        return F.xxhash64(
            F.lit(mixture.seed), F.col(epoch_col).cast("bigint"), "doc_id"
        )

    # Only the last epoch is partial. Slice it by the sort key's leading bits so that a leaf of n documents
    # has about sqrt(n) slices of sqrt(n) documents, which limits each running total to about sqrt(n) rows.
    last_epoch_df = size_aware_join(
        doc_sizes_df, sampling_plan_df, path_cols, "inner"
    ).withColumn("key", build_sort_key("full_epochs"))
    last_epoch_df = last_epoch_df.withColumn(
        "slice", F.expr("shiftright(key, 64 - slice_bits)")
    )
    slices_df = last_epoch_df.groupBy(*path_cols, "slice").agg(
        F.sum("n_tokens").alias("tokens")
    )
    slice_offset = F.sum("tokens").over(
        Window.partitionBy(*path_cols).orderBy("slice")
    ) - F.col("tokens")
    offsets_df = last_epoch_df.join(
        slices_df.select(*path_cols, "slice", slice_offset.alias("offset")),
        [*path_cols, "slice"],
    )
    offset_in_slice = F.sum("n_tokens").over(
        Window.partitionBy(*path_cols, "slice").orderBy("key", "doc_id")
    ) - F.col("n_tokens")
    num_epochs = F.col("full_epochs") + (
        F.col("offset") + offset_in_slice < F.col("rest")
    ).cast("int")

    sampled_df = offsets_df.withColumn("uses", num_epochs.cast("int")).filter(
        "uses > 0"
    )
    exploded_df = sampled_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("uses") - 1))
    )
    return exploded_df.select(
        "doc_id",
        "epoch",
        "n_tokens",
        F.array(*path_cols).alias("path"),
        build_sort_key("epoch").alias("sort_key"),
    )
