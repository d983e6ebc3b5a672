"""Resume an interrupted job by skipping the stages it has already completed."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from podiumcast import filesystem
from podiumcast.sources.sinks import write_parquet

log = logging.getLogger(__name__)


class Stages:
    """Resumable stages that run in order, each writing to one directory under ``output``.

    A stage writes a completion marker only after it finishes. The marker records its lineage:
    ``made_from`` (the inputs and settings) for the first stage, and the previous stage's result ID
    for the others. A restart therefore resumes at the first incomplete or stale stage and reruns
    all downstream stages.
    """

    def __init__(self, spark: SparkSession, output: str, made_from: str):
        self.spark = spark
        self.output = output
        self._made_from = made_from

    def run(self, name: str, write_output: Callable[[str], object]) -> str:
        """Call ``write_output`` on the stage directory ``name`` unless it is up to date, and return its path."""
        stage_path = f"{self.output}/{name}"
        marker_path = f"{stage_path}/_finished.json"
        marker = filesystem.read_json(self.spark, marker_path)
        if marker and marker["made_from"] == self._made_from:
            log.info("Reusing %s", stage_path)
        else:
            if marker:
                filesystem.write_json(self.spark, marker_path, None)
            write_output(stage_path)
            marker = {"made_from": self._made_from, "result": uuid.uuid4().hex}
            filesystem.write_json(self.spark, marker_path, marker)
        self._made_from = marker["result"]
        return stage_path

    def table(
        self, name: str, schema: StructType, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Write the result of ``build`` unless the stage is up to date, and read it back with ``schema``."""
        stage_path = self.run(
            name, lambda path: write_parquet(build().to(schema), path)
        )
        return self.spark.read.schema(schema).parquet(stage_path)

    def depending_on(self, settings: object) -> "Stages":
        """Return stages that depend on those run so far and are also invalidated when ``settings`` change."""
        return Stages(self.spark, self.output, f"{self._made_from}; {settings}")
