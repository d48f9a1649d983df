"""Write a job's tables and run report to its output directory."""

import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from windrun.functions.names import quoted
from windrun.sources import files
from windrun.workspace import get_unique_scratch_path

log = logging.getLogger(__name__)

FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


class JobOutput:
    """Output writer for one job. Without a `folder`, it uses a unique path in the session's scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None, job: str) -> None:
        self.spark = spark
        self.job = job
        self.folder = folder or get_unique_scratch_path(spark, job)
        self._figures: dict[str, Any] = {}
        self._observations: list[Observation] = []

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the named table and return a DataFrame that reads it back."""
        options = {"format": file_format, **FORMAT_OPTIONS[file_format]}
        # Force static overwrite regardless of session config, so stale partitions from earlier runs are removed.
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.save(
            self.path(name), mode="overwrite", partitionBy=partition_by, **options
        )
        written = self.spark.read.load(self.path(name), schema=df.schema, **options)
        return written.select(*map(quoted, df.columns)) if partition_by else written

    def measure(self, df: DataFrame, **aggregates: str) -> DataFrame:
        """Register SQL aggregates as report metrics, computed by the next action on the returned DataFrame."""
        observation = Observation()
        self._observations.append(observation)
        metric_exprs = [
            F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
        ]
        return df.observe(observation, *metric_exprs)

    def stage(
        self, name: str, build: Callable[[], DataFrame], inputs: str
    ) -> DataFrame:
        """Checkpoint a stage of a long job, reusing the result of a completed run with the same `inputs`."""
        path = self.path(f"stages/{name}")
        metadata = files.read_json_metadata(self.spark, f"{path}/_stage.json")
        if metadata is None or metadata["inputs"] != inputs:
            df, observation = build(), Observation()
            df.observe(observation, F.expr("count(*) AS rows")).write.parquet(
                path, mode="overwrite"
            )
            metadata = {
                "inputs": inputs,
                "schema": df.schema.toDDL(),
                **observation.get,
            }
            files.write_note(self.spark, f"{path}/_stage.json", metadata)
        self._figures[f"{name}_rows"] = metadata["rows"]
        return self.spark.read.schema(metadata["schema"]).parquet(path)

    def report(self, **metrics: Any) -> dict[str, Any]:
        """Log and return these and all measured figures, and keep them as `<job>.report.json`."""
        for observation in self._observations:
            self._figures.update(observation.get)
        self._figures.update(metrics)
        log.info("%s: %s", self.job, self._figures)
        files.write_note(
            self.spark, self.path(f"{self.job}.report.json"), self._figures
        )
        return self._figures

    def last_report(self) -> dict[str, Any]:
        """Return the metrics from the job's most recent report in this directory."""
        return (
            files.read_json_metadata(self.spark, self.path(f"{self.job}.report.json"))
            or {}
        )
