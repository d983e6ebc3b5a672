"""Normalize names so that spellings differing only in case, accents or spacing compare equal."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _normalize_string(name: str) -> str | None:
    return (
        "".join(filter(str.isalnum, unicodedata.normalize("NFKD", name).lower()))
        or None
    )


def _normalize_series(names: pd.Series) -> pd.Series:
    return names.map(_normalize_string, na_action="ignore")


def normalize_name(name: Column) -> Column:
    """Apply NFKD normalization, lowercase and keep only alphanumerics. Return null if the result is empty.

    Uses a pandas UDF because Spark has no built-in Unicode normalization.
    """
    return F.pandas_udf(_normalize_series, "string")(name)
