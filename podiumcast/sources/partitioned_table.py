"""A Parquet table that supports partition-level updates."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from podiumcast import filesystem
from podiumcast.columns import RACE_KEY
from podiumcast.functions.seasons import season_partition_value
from podiumcast.operators.joins import lookup_join
from podiumcast.sizing import input_bytes
from podiumcast.sources.sinks import write_partitioned

# Target bucket size. Each bucket is also partitioned by season, so individual partitions are much smaller.
BYTES_PER_BUCKET = 8 * 1024**3
_MAX_BUCKETS = 4096


def by_season() -> dict[str, Column]:
    return {"season_folder": season_partition_value("season")}


def _bucket_count(size: int | None) -> int:
    """Return a power-of-two bucket count, so a growing table is rebucketed only when it doubles in size."""
    return min(
        1 << (max((size or 0) - 1, 0) // BYTES_PER_BUCKET).bit_length(), _MAX_BUCKETS
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A stored table whose updates rewrite only the affected partitions.

    ``layout`` derives the partition columns, which must have low cardinality. The original columns
    are also stored, so season strings round-trip exactly. A large table is further partitioned
    into hash buckets by league, so that correcting one league does not rewrite a whole season. The
    bucket count grows with the table.

    An update stages its partitions under ``_update`` in a single write, then moves them into place.
    If the move is interrupted, the next access to the table completes it. Replaced partitions are
    kept under ``_replaced``, where they can be restored or expired. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    layout: Callable[[], dict[str, Column]] = by_season

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return self._buckets() is not None

    def read(self) -> DataFrame:
        return self._scan(self._buckets()).select(*self.schema.names)

    def read_folders_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        if (buckets := self._buckets()) is None:
            return self.read()
        partitions = df.select(
            *[expr.alias(name) for name, expr in self._folders(buckets).items()]
        ).distinct()
        # Prune on each partition column's few distinct values, then semi-join to match exact combinations.
        partition_values = partitions.agg(
            *map(F.collect_set, partitions.columns)
        ).first()
        stored = self._scan(buckets)
        for column, values in zip(partitions.columns, partition_values):
            stored = stored.filter(F.col(column).isin(values))
        if len(partitions.columns) > 1:
            stored = lookup_join(stored, partitions, partitions.columns, "left_semi")
        return stored.select(*self.schema.names)

    def read_races(self, races: DataFrame) -> DataFrame:
        """Read the stored rows for every race in ``races``."""
        return lookup_join(
            self.read_folders_of(races),
            races.select(*RACE_KEY).distinct(),
            RACE_KEY,
            "left_semi",
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        buckets = _bucket_count(input_bytes(df))
        write_partitioned(
            df.select(*self.schema.names), self.path, self._folders(buckets)
        )
        filesystem.write_json(
            self.spark, f"{self.path}/_table.json", {"league_buckets": buckets}
        )

    def merge(self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the partitions that ``df`` maps to by applying ``combine`` to their stored rows."""
        if (buckets := self._buckets()) is None:
            self.overwrite(combine(self.read()))
            return
        full_table = self.read()
        if (required_buckets := _bucket_count(input_bytes(full_table))) > buckets:
            stored = full_table
            buckets = required_buckets
            depth = 1
        else:
            stored = self.read_folders_of(df)
            depth = len(self._folders(buckets))
        update = {"name": uuid.uuid4().hex, "league_buckets": buckets, "depth": depth}
        merged = combine(stored).select(*self.schema.names)
        write_partitioned(
            merged, f"{self.path}/_update/{update['name']}", self._folders(buckets)
        )
        filesystem.write_json(self.spark, f"{self.path}/_update/pending.json", update)
        self._publish(update)

    def upsert(
        self, df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``df``, applying ``deduplicate`` to the union of stored and new rows."""
        self.merge(df, lambda stored: deduplicate(stored.unionByName(df)))

    def replace_races(self, df: DataFrame, races: DataFrame) -> None:
        """Replace the stored rows for every race in ``races`` with ``df``. No stored race may end up empty."""
        races = races.select(*RACE_KEY).distinct()
        new_rows = df.select(*self.schema.names)
        self.merge(
            races,
            lambda stored: lookup_join(
                stored, races, RACE_KEY, "left_anti"
            ).unionByName(new_rows),
        )

    def _buckets(self) -> int | None:
        """Publish any pending update, then return the league bucket count, or None before the initial load."""
        if update := filesystem.read_json(
            self.spark, f"{self.path}/_update/pending.json"
        ):
            self._publish(update)
        metadata = filesystem.read_json(self.spark, f"{self.path}/_table.json")
        return metadata and metadata["league_buckets"]

    def _folders(self, buckets: int) -> dict[str, Column]:
        if buckets == 1:
            return self.layout()
        return {
            **self.layout(),
            "league_bucket": F.expr(f"string(pmod(hash(league_id), {buckets}))"),
        }

    def _publish(self, update: dict) -> None:
        staging_path = f"{self.path}/_update/{update['name']}"
        for folder in filesystem.list_partition_dirs(
            self.spark, staging_path, update["depth"]
        ):
            if filesystem.exists(self.spark, f"{self.path}/{folder}"):
                filesystem.move(
                    self.spark,
                    f"{self.path}/{folder}",
                    f"{self.path}/_replaced/{update['name']}/{folder}",
                )
            filesystem.move(
                self.spark, f"{staging_path}/{folder}", f"{self.path}/{folder}"
            )
        filesystem.write_json(
            self.spark,
            f"{self.path}/_table.json",
            {"league_buckets": update["league_buckets"]},
        )
        filesystem.write_json(self.spark, f"{self.path}/_update/pending.json", None)

    def _scan(self, buckets: int | None) -> DataFrame:
        if buckets is None:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        partition_fields = [
            StructField(name, StringType()) for name in self._folders(buckets)
        ]
        return self.spark.read.schema(
            StructType([*self.schema, *partition_fields])
        ).parquet(self.path)


def write_by_season(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table partitioned by season and return a DataFrame that reads it back."""
    table = PartitionedTable(df.sparkSession, path, df.schema)
    table.overwrite(df)
    return table.read()
