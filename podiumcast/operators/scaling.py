"""Median imputation and standardisation, fitted once and applied as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.operators.medians import value_counts, with_medians

STATISTICS = ["median_value", "mean_value", "sd_value"]


def statistics_from_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's median and post-imputation mean and standard deviation from value counts.

    Moments are taken about the median, so imputed values contribute nothing and a constant metric has a
    standard deviation of exactly 0. Since the mean lies within one standard deviation of the median,
    subtracting the two moments loses no precision. A row that summarises several values carries their
    sum of squared deviations in ``scatter``.
    """
    scatter = "scatter" if "scatter" in counts_df.columns else "0"
    first_moment = "sum(n * (value - median_value)) / sum(n)"
    second_moment = f"sum(n * pow(value - median_value, 2) + {scatter}) / sum(n)"
    aggs = [
        "sum(n) AS n_rows",
        "sum(CASE WHEN value IS NULL THEN n ELSE 0 END) AS n_missing",
        "max(median_value) AS median_value",
        f"max(median_value) + {first_moment} AS mean_value",
        f"sqrt({second_moment} - pow({first_moment}, 2)) AS sd_value",
    ]
    return with_medians(counts_df, keys).groupBy(*keys).agg(*map(F.expr, aggs))


def scaling_statistics(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return one row per metric with its exact median and post-imputation mean and population standard deviation."""
    return statistics_from_counts(value_counts(df, metrics), ["metric"])


def _double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{value!r}')"


def _imputation_expressions(
    fill_values: Mapping[str, float | None],
) -> dict[str, Column]:
    return {
        metric: F.expr(f"coalesce({metric}, {_double_literal(value)})")
        for metric, value in fill_values.items()
    }


def impute_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace each metric's nulls with its fill value, and count the imputed values per row in ``n_imputed``."""
    null_flags = [
        f"int({metric} IS NULL)"
        for metric, value in fill_values.items()
        if value is not None
    ]
    return df.withColumns(
        {
            **_imputation_expressions(fill_values),
            "n_imputed": F.expr(" + ".join(["0", *null_flags])),
        }
    )


def z_score(value: str, mean: str, stddev: str) -> Column:
    return F.expr(
        f"CASE WHEN {stddev} = 0 THEN 0 ELSE try_divide({value} - {mean}, {stddev}) END"
    )


@dataclass(frozen=True)
class Scaling:
    """Fitted statistics by metric. All three are None for a metric with no non-null values."""

    medians: Mapping[str, float | None]
    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, metrics: Sequence[str]) -> "Scaling":
        if not metrics:
            return cls({}, {}, {})
        return cls.from_statistics(scaling_statistics(df, metrics), metrics)

    @classmethod
    def from_statistics(cls, stats_df: DataFrame, metrics: Sequence[str]) -> "Scaling":
        """Load the output of :func:`scaling_statistics`, which has one row per metric."""
        stats_by_metric = {row["metric"]: row.asDict() for row in stats_df.collect()}
        return cls(
            *[
                {
                    metric: stats_by_metric.get(metric, {}).get(name)
                    for metric in metrics
                }
                for name in STATISTICS
            ]
        )

    def impute_median(self, df: DataFrame) -> DataFrame:
        return df.withColumns(_imputation_expressions(self.medians))

    def standardize(self, imputed_df: DataFrame) -> DataFrame:
        """Replace each metric with its z-score; a metric that was constant when fitted becomes 0."""
        return imputed_df.withColumns(
            {
                metric: z_score(
                    metric,
                    _double_literal(mean),
                    _double_literal(self.deviations[metric]),
                )
                for metric, mean in self.means.items()
            }
        )

    def clean(self, df: DataFrame) -> DataFrame:
        return self.standardize(self.impute_median(df))
