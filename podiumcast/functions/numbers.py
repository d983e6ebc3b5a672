"""Parse numbers from dirty text and format them for display."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts "inf", "12f" and hexadecimal floats.
_DECIMAL_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_INTEGER_PATTERN = r"^\s*+([+-]?+\d++)(?:\.0*+)?+\s*+\z"
_INTEGER_PART_PATTERN = r"^\s*+([+-]?+\d++)(?:\.\d*+)?+\s*+\z"


def finite(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``, or 0 if there are none."""
    return reduce(add, columns, F.lit(0))


def parse_double(text: str) -> Column:
    """Parse a finite double, allowing surrounding whitespace and scientific notation. Return null if invalid."""
    value = f"try_cast({text} AS double)"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({value}) < double('inf') THEN {value} END"
    )


def _parse_integer_sql(text: str, pattern: str) -> str:
    return f"try_cast(regexp_extract({text}, r'{pattern}', 1) AS bigint)"


def _parse_decimal_sql(text: str) -> str:
    """Build SQL that parses zero, or scientific notation roughly within the 64-bit integer range, as a decimal."""
    magnitude = f"abs(try_cast({text} AS double))"
    return f"""CASE WHEN NOT {text} RLIKE r'{_DECIMAL_PATTERN}' THEN NULL WHEN NOT {text} RLIKE '^[^eE]*[1-9]' THEN 0
        WHEN {text} RLIKE '[eE]' AND {magnitude} > 1e-18 AND {magnitude} < 1e19
        THEN try_cast({text} AS decimal(38, 18)) END"""


def parse_id(text: str) -> Column:
    """Parse a 64-bit integer such as ``12`` or ``12.0`` without losing precision. Return null if invalid."""
    decimal_sql = f"string({_parse_decimal_sql(text)})"
    return F.expr(
        f"coalesce({_parse_integer_sql(text, _INTEGER_PATTERN)}, {_parse_integer_sql(decimal_sql, _INTEGER_PATTERN)})"
    )


def int_or_zero(text: str) -> Column:
    """Parse a count, removing commas and truncating toward zero. Return 0 if invalid."""
    digits = f"replace({text}, ',')"
    return F.expr(
        f"coalesce({_parse_integer_sql(digits, _INTEGER_PART_PATTERN)}, try_cast({_parse_decimal_sql(digits)} AS bigint), 0)"
    )


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, rounded half to even to one decimal place: 0.4567 becomes ``45.7%``."""
    return F.when(
        fraction.isNotNull(), F.format_string("%.1f%%", F.bround(fraction * 100, 1))
    )
