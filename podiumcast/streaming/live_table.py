"""Tables maintained by streaming jobs, with per-batch appends and periodic compaction."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from podiumcast import filesystem
from podiumcast.columns import RACE_KEY
from podiumcast.operators.joins import lookup_join
from podiumcast.sources.partitioned_table import PartitionedTable, by_season
from podiumcast.sources.sinks import write_parquet

BATCHES_PER_MERGE = 16


class LiveTable:
    """A merge-on-read table with one partition per batch in ``recent`` and older batches in ``merged``.

    Every row is tagged with its ``batch_id``. ``keep`` reduces rows from any set of batches to the current
    records, and duplicate input rows must not change its result. Each batch therefore writes only its own
    rows, and a replayed batch overwrites them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keep: Callable[[DataFrame], DataFrame],
        layout: Callable[[], dict[str, Column]] = by_season,
    ):
        self._spark = spark
        self._path = path
        self._keep = keep
        self._columns = schema.names
        self._schema = StructType([*schema, StructField("batch_id", LongType())])
        self._merged = PartitionedTable(spark, f"{path}/merged", self._schema, layout)
        self._merged_before = 0

    def append(
        self, rows: DataFrame, batch_id: int, reduced: bool = False
    ) -> DataFrame:
        """Write a batch, applying ``keep`` unless it is already ``reduced``, and return the stored rows."""
        slot_path = f"{self._path}/recent/slot={self._free_slot(batch_id)}"
        rows = rows.select(
            *self._columns, F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        return write_parquet(rows if reduced else self._keep(rows), slot_path)

    def read(self) -> DataFrame:
        return self._keep(self._merged.read().unionByName(self._recent())).select(
            *self._columns
        )

    def read_races(self, races: DataFrame) -> DataFrame:
        """Read the current rows for every race in ``races``."""
        stored_rows = self._merged.read_folders_of(races).unionByName(self._recent())
        return self._keep(
            lookup_join(
                stored_rows, races.select(*RACE_KEY).distinct(), RACE_KEY, "left_semi"
            )
        ).select(*self._columns)

    def read_before(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Read earlier batches, covering at least the partitions of ``rows``, without applying ``keep``.

        The result remains readable while the current batch is appended.
        """
        slot = self._free_slot(batch_id)
        return self._merged.read_folders_of(rows).unionByName(
            self._recent(but_for=slot)
        )

    def _free_slot(self, batch_id: int) -> int:
        """Return the batch's slot in ``recent``, compacting into ``merged`` first when the slots wrap around."""
        slot = batch_id % BATCHES_PER_MERGE
        if slot == 0 and self._merged_before < batch_id:
            self._merged.upsert(
                self._recent().filter(F.col("batch_id") < batch_id), self._keep
            )
            self._merged_before = batch_id
        return slot

    def _recent(self, but_for: int = -1) -> DataFrame:
        if not filesystem.exists(self._spark, f"{self._path}/recent"):
            return self._merged.read().limit(0)
        schema_with_slot = StructType([*self._schema, StructField("slot", LongType())])
        recent_rows = self._spark.read.schema(schema_with_slot).parquet(
            f"{self._path}/recent"
        )
        return recent_rows.filter(F.col("slot") != but_for).drop("slot")
