"""Read and overwrite Parquet and CSV tables, and quarantine rows that need review."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from podiumcast import filesystem
from podiumcast.sizing import rebalance

log = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads an empty field as null regardless of nullValue. Setting it to Unicode noncharacters
# only prevents a quoted empty string from being read as null too.
_SENTINEL = chr(0xFFFE) + chr(0xFFFF)
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_CSV_METADATA_FILE = "_layout.json"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    line_end: str | None = None,
) -> DataFrame:
    """Read a CSV table with an explicit schema. A header that does not match it is an error.

    Line endings are detected per file unless ``line_end`` is set. Large files are splittable only if no
    field can contain a line break: there are no string columns, or :func:`write_csv` recorded no breaks.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"There is no CSV table at {path}.")
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    metadata = (
        filesystem.read_json(spark, f"{path}/{_CSV_METADATA_FILE}")
        if filesystem.is_directory(spark, path)
        else None
    )
    multiline = (
        metadata["line_breaks"]
        if metadata
        else StringType() in [field.dataType for field in parsed_schema]
    )
    reader = spark.read.schema(parsed_schema).options(**_CSV_DIALECT)
    return reader.csv(
        str(path),
        multiLine=multiline,
        enforceSchema=False,
        nullValue=_SENTINEL,
        lineSep=line_end,
    )


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` that exist in a stored CSV or Parquet table.

    Stored columns are matched by name, regardless of order or case. Extra columns are ignored.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}.")
    column_types = {field.name: field.dataType for field in schema}
    if filesystem.has_csv_files(spark, path):
        header = (
            spark.read.options(**_CSV_DIALECT).csv(str(path), multiLine=True).columns
        )
        fields = [
            StructField(name, column_types.get(name.lower(), StringType()))
            for name in header
        ]
        df = read_csv(spark, path, StructType(fields))
    else:
        df = spark.read.parquet(str(path))
    stored_names = {name.lower(): name for name in df.columns}
    return df.select(
        *[
            df[stored_names[name]].cast(dtype).alias(name)
            for name, dtype in column_types.items()
            if name in stored_names
        ]
    )


def write_csv(rows: DataFrame, path: str, compress: bool = False) -> DataFrame:
    """Overwrite a CSV table, with headers and nulls as empty fields, and read it back."""
    row_text = F.concat_ws(
        "",
        F.lit(""),
        *[rows[i] for i, (_, dtype) in enumerate(rows.dtypes) if dtype == "string"],
    )
    observation = Observation()
    observed_rows = rows.observe(
        observation,
        F.count_if(row_text.contains("\n") | row_text.contains("\r")).alias(
            "line_breaks"
        ),
    )
    writer = observed_rows.write.mode("overwrite").options(
        **_CSV_DIALECT, **(_FAST_GZIP_OPTIONS if compress else {})
    )
    writer.csv(path, lineSep="\n")
    filesystem.write_json(
        rows.sparkSession,
        f"{path}/{_CSV_METADATA_FILE}",
        {"line_breaks": observation.get["line_breaks"] > 0},
    )
    return read_csv(rows.sparkSession, path, rows.schema, line_end="\n")


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back with the same schema."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(
    rows: DataFrame, path: str, partition_columns: dict[str, Column]
) -> None:
    """Overwrite a Parquet table partitioned by ``partition_columns``."""
    writer = (
        rebalance(rows.withColumns(partition_columns), *partition_columns)
        .write.mode("overwrite")
        .partitionBy(*partition_columns)
    )
    writer.option("partitionOverwriteMode", "static").parquet(path)


def quarantine_rows(rows: DataFrame, path: str, description: str) -> int:
    """Write rows that need manual review, log a warning if there are any, and return the row count."""
    count = write_parquet(rows, path).count()
    if count:
        log.warning("%d %s; see %s", count, description, path)
    return count
