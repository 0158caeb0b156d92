"""Shared infrastructure for streaming jobs.

Rows may arrive months late and must not be dropped, so no job uses a watermark. Spark's state store
therefore holds only daily aggregates; any state that grows with the row count is kept in a stored table.

A job's checkpoint is stored alongside its tables. On restart, Spark replays the unfinished batch with the
same batch ID, and a stored table commits each ID only once, so no rows are lost or duplicated.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattmill.errors import InputError
from wattmill.sources import filesystem
from wattmill.sources.stored_table import StoredTable
from wattmill.sources.workspace import scratch_scope


def create_job_table(
    template_df: DataFrame,
    folder: str,
    name: str,
    key: Sequence[str] = (),
    merge: Mapping[str, Column] | None = None,
) -> StoredTable:
    """Define the table ``name`` in a job's directory, with the schema of ``template_df``."""
    return StoredTable(
        template_df.sparkSession,
        filesystem.join(folder, name),
        template_df.schema,
        key,
        merge or {},
    )


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job and its primary output table."""

    writer: DataStreamWriter
    table: StoredTable
    checkpoint: str

    @classmethod
    def per_batch(
        cls,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        table: StoredTable,
        folder: str,
    ) -> "StreamJob":
        """Create a job that calls ``process_batch`` with each micro-batch and its batch ID."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            process_with_cleanup
        )
        return cls(writer, table, filesystem.join(folder, "checkpoint"))

    @classmethod
    def of_batches(
        cls,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        folder: str,
        name: str,
        key: Sequence[str] = (),
        merge: Mapping[str, Column] | None = None,
        sort_batches: bool = True,
    ) -> "StreamJob":
        """Create a job that transforms each micro-batch independently and upserts the result into the table ``name``."""
        table = replace(
            create_job_table(transform(stream_df), folder, name, key, merge),
            sort_batches=sort_batches,
        )
        return cls.per_batch(
            stream_df,
            lambda batch_df, batch_id: table.upsert(transform(batch_df), batch_id),
            table,
            folder,
        )

    @classmethod
    def of_aggregate(
        cls, aggregate_df: DataFrame, key: Sequence[str], folder: str, name: str
    ) -> "StreamJob":
        """Create a job that upserts the updated groups of a streaming aggregation into the table ``name``."""
        table = create_job_table(aggregate_df, folder, name, key)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.last_batch():
                table.upsert(batch_df, batch_id)
            else:
                # The batch is already committed, but it must be recomputed for the state store to advance.
                batch_df.write.format("noop").mode("append").save()

        return cls.per_batch(aggregate_df, upsert_batch, table, folder)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Run indefinitely with one micro-batch per ``interval``, or, if omitted, until all available data is processed."""
        if self.table.last_batch() >= 0 and not filesystem.exists(
            self.table.spark, self.checkpoint
        ):
            raise InputError(
                f"{self.table.path} has batches, but {self.checkpoint} is gone, so there is no telling "
                "which rows it holds. Start again in a new folder."
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return self.writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the table's current rows."""
        self.start().awaitTermination()
        return self.table.read()
