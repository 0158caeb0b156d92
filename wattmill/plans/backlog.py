"""Backfill predictions for a backlog of requests into a month-partitioned table, in resumable batches."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType

from wattmill.functions.calendar import is_in_dates, month_start
from wattmill.ml.store import ModelStore
from wattmill.plans.preparation import Dimensions
from wattmill.plans.scoring import predict_requests
from wattmill.schema import REQUESTS_SCHEMA, build_schema
from wattmill.session import run_concurrently
from wattmill.sources import filesystem
from wattmill.sources.tables import Inputs
from wattmill.sources.workspace import create_small_table

MONTHS_PER_BATCH = 6

_PREDICTIONS_SCHEMA = build_schema(
    *REQUESTS_SCHEMA, month_start=DateType(), predicted=DoubleType()
)
_UNDATED_PARTITION = "undated"

# The first day of a month, or None for requests with a null timestamp.
Month = date | None


@dataclass(frozen=True)
class BackfillStore:
    """Predictions in ``<folder>/predictions``, divided by month, and the progress made on them.

    A month is finished only when its marker in ``<folder>/progress`` says so, which is written after
    its files. Whatever a stopped run left of other months is never read and later replaced.
    """

    spark: SparkSession
    folder: str

    def score(
        self,
        inputs: Inputs,
        store: ModelStore,
        max_months: int | None = None,
        months_per_step: int = MONTHS_PER_BATCH,
    ) -> list[Month]:
        """Score pending months, oldest first, and return those that remain.

        The first run pins the model version for all later runs. Missing weather is imputed from the
        full weather table, and a building-hour never spans months, so the predictions match those
        of a single run. ``max_months`` limits how many months this run scores.
        """
        pending = self.pending_months(inputs.readings)
        months_to_score = pending[:max_months]
        if months_to_score:
            model, dimensions = run_concurrently(
                self.spark,
                lambda: store.load(self._pinned_version(store)),
                lambda: Dimensions.prepare(inputs.buildings, inputs.weather),
            )
            for offset in range(0, len(months_to_score), months_per_step):
                months = months_to_score[offset : offset + months_per_step]
                requests = _filter_to_months(inputs.readings, months)
                weather = _filter_to_months(dimensions.weather, months)
                self._commit(
                    predict_requests(
                        model, requests, replace(dimensions, weather=weather)
                    ),
                    months,
                )
        return pending[len(months_to_score) :]

    def pending_months(self, requests: DataFrame) -> list[Month]:
        """Return the months that have requests but no completion marker, oldest first."""
        requested_months = {
            month for (month,) in requests.select(month_start()).distinct().collect()
        }
        return sorted(
            requested_months - set(self.finished_months()),
            key=lambda month: month or date.max,
        )

    def finished_months(self) -> list[Month]:
        """Return the months whose predictions are complete."""
        marker_values = self._marked("month")
        return [
            None if value == _UNDATED_PARTITION else date.fromisoformat(value)
            for value in marker_values
        ]

    def read(self) -> DataFrame:
        """Read the predictions for completed months."""
        completed_months = self.finished_months()
        if not completed_months:
            return create_small_table(self.spark, [], _PREDICTIONS_SCHEMA)
        predictions = self.spark.read.schema(_PREDICTIONS_SCHEMA).parquet(self._table)
        return predictions.filter(is_in_dates("month_start", completed_months)).select(
            *_PREDICTIONS_SCHEMA.names
        )

    @property
    def _table(self) -> str:
        return filesystem.join(self.folder, "predictions")

    def _commit(self, predictions: DataFrame, months: list[Month]) -> None:
        output_df = predictions.withColumn("month_start", month_start()).select(
            *_PREDICTIONS_SCHEMA.names
        )
        writer = output_df.hint("rebalance", "month_start").write.partitionBy(
            "month_start"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._table, mode="overwrite"
        )
        for month in months:
            self._mark("month", month or _UNDATED_PARTITION)

    def _pinned_version(self, store: ModelStore) -> int:
        if not self._marked("model"):
            self._mark("model", store.require_version())
        return int(self._marked("model")[0])

    def _mark(self, kind: str, value: object) -> None:
        filesystem.write_text(
            self.spark, filesystem.join(self.folder, "progress", f"{kind}={value}")
        )

    def _marked(self, kind: str) -> list[str]:
        markers = filesystem.glob(
            self.spark, filesystem.join(self.folder, "progress", f"{kind}=*")
        )
        return [marker.rpartition("=")[2] for marker in markers]


def _filter_to_months(rows: DataFrame, months: list[Month]) -> DataFrame:
    if non_null_months := [month for month in months if month]:
        # This range filter is logically redundant, but it can be pushed down so the scan skips files.
        rows = rows.filter(
            f"timestamp IS NULL OR (timestamp >= TIMESTAMP_NTZ '{min(non_null_months)}'"
            f" AND timestamp < TIMESTAMP_NTZ '{max(non_null_months)}' + INTERVAL 1 MONTH)"
        )
    return (
        rows.withColumn("_month", month_start())
        .filter(is_in_dates("_month", months))
        .drop("_month")
    )
