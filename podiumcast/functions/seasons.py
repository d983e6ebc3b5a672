"""Helpers for season labels such as ``1999-00``. Labels are strings that sort in chronological order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_SUFFIX = ".csv"
# Extracts the season from the file name; null if the name does not end with CSV_SUFFIX.
SEASON_FROM_FILE_NAME_SQL = f"""CASE WHEN endswith(file_name, '{CSV_SUFFIX}')
    THEN left(file_name, length(file_name) - {len(CSV_SUFFIX)}) END"""

_IS_SEASON_LABEL_SQL = r"""{0} RLIKE r'^\d\d\d\d-\d\d\z'
    AND (try_cast(left({0}, 4) AS int) + 1) % 100 = try_cast(right({0}, 2) AS int)"""


def season_label(end_year: Column) -> Column:
    """Return the label of the season ending in ``end_year``: 2000 becomes ``1999-00``."""
    return F.format_string("%04d-%02d", end_year - 1, end_year % 100)


def is_season_label(season: str) -> Column:
    """Check that ``season`` consists of a year, a hyphen and the last two digits of the next year."""
    return F.expr(_IS_SEASON_LABEL_SQL.format(season))


def season_partition_value(season: str) -> Column:
    """Return the partition value. Malformed labels map to ``other`` to limit partition count and keep paths safe."""
    return F.expr(
        f"CASE WHEN {_IS_SEASON_LABEL_SQL.format(season)} THEN {season} ELSE 'other' END"
    )
