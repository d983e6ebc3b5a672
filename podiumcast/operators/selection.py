"""Select columns from inputs with schema drift, and filter rows by season or download time."""

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def present_columns(
    available: Sequence[str], required: Iterable[str], optional: Iterable[str]
) -> list[str]:
    """Return the available optional columns and warn about the rest. Raise if a required column is missing."""
    if missing_required := [name for name in required if name not in available]:
        raise ValueError(
            f"The input lacks required columns: {', '.join(missing_required)}."
        )
    if missing_optional := [name for name in optional if name not in available]:
        log.warning("The input lacks wanted columns: %s", ", ".join(missing_optional))
    return [name for name in optional if name in available]


def select_present(
    df: DataFrame, required: Sequence[str], optional: Sequence[str]
) -> DataFrame:
    """Select the required columns, followed by any optional columns that exist."""
    return df.select(*required, *present_columns(df.columns, required, optional))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_season(df: DataFrame, season: str | None) -> DataFrame:
    return df.filter(F.col("season") == season)


def filter_before_season(df: DataFrame, season: str | None) -> DataFrame:
    return df.filter(F.col("season") < season)


def fetched_before(cutoff: str, column: str = "fetched_at") -> Column:
    """Return a predicate matching rows downloaded before ``cutoff``, an ISO date or timestamp in UTC."""
    validated_cutoff = datetime.fromisoformat(cutoff).isoformat()
    return F.col(column) < F.lit(validated_cutoff).cast("timestamp_ntz")


def get_latest_season(df: DataFrame) -> str | None:
    return df.agg(F.max("season")).first()[0]
