"""Parse RFC 4180 CSV text stored in a column.

Spark's CSV reader binds columns by position, so it cannot read files whose headers differ, and it
does not number records. These expressions support both without leaving the JVM. Every quantifier is
possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
# Quoting is only recognized at the start of a field; a bare carriage return is treated as data.
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def split_csv_records(text: Column) -> Column:
    """Split file contents into records, dropping the byte-order mark, line terminators and empty lines."""
    body = F.regexp_replace(text, r"\A\x{FEFF}", "")
    return F.array_remove(F.regexp_extract_all(body, F.lit(_RECORD), 1), "")


def _unquote(field: Column) -> Column:
    quoted, unquoted = (
        F.regexp_extract(field, rf'(?s)\A(?:"({_QUOTED_TEXT})"?+)?+(.*)', group)
        for group in (1, 2)
    )
    return F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), unquoted)


def csv_fields(record: Column) -> Column:
    """Split a record into field values. Most records have no quotes and use a plain split as a fast path."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )
