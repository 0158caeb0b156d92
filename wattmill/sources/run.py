"""Manage the output directory and metrics of a single job run."""

import json
import logging
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wattmill.functions.columns import named
from wattmill.sources import filesystem
from wattmill.sources.workspace import new_shared_path

log = logging.getLogger(__name__)


class Run:
    """Writes tables to ``<folder>/<name>`` and metrics to ``<folder>/runs/<run id>/<name>.json``.

    A rerun overwrites the tables. Metrics from previous runs are retained for comparison.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        """Start a run of ``job``. ``folder`` defaults to a new directory in shared storage."""
        self.spark = spark
        self.folder = folder or new_shared_path(spark, job)
        self.run_id = str(uuid4())
        self.record("run", {"job": job, "run_id": self.run_id, "folder": self.folder})

    def path(self, *names: str) -> str:
        """Return a path under the output directory."""
        return filesystem.join(self.folder, *names)

    def record(self, name: str, metrics: Any) -> None:
        """Log metrics and save them as JSON."""
        log.info("Run %s, %s: %s", self.run_id, name, metrics)
        text = json.dumps(metrics, indent=2, ensure_ascii=False, default=str)
        filesystem.write_text(self.spark, self._record_path(name), text + "\n")

    def record_rows(self, name: str, summary_df: DataFrame) -> None:
        """Collect and record a summary with a bounded row count, such as one row per column or fold."""
        self.record(name, [row.asDict() for row in summary_df.collect()])

    def recorded(self, name: str) -> Any:
        """Load the metrics saved under ``name`` in this run."""
        return json.loads(filesystem.read_text(self.spark, self._record_path(name)))

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table, overwriting previous output, and return a DataFrame that reads it back."""
        path = self.path(name)
        filesystem.check_safe_to_overwrite(self.spark, path)
        if partition_by:
            # Rebalance to write few files per partition while still splitting large partitions across tasks.
            writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        else:
            writer = df.write
        writer.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite"
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(path)
            .select(*map(named, df.columns))
        )

    def _record_path(self, name: str) -> str:
        return self.path("runs", self.run_id, f"{name}.json")
