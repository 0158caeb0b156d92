"""Ingest meter CSV files as they arrive in a landing directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from wattmill.operators.joins import lookup_join
from wattmill.plans.ingestion import READINGS_SOURCE_SCHEMA
from wattmill.schema import READINGS_SCHEMA, build_schema
from wattmill.session import run_concurrently
from wattmill.sources import filesystem
from wattmill.sources.csv_lines import (
    ParsedFiles,
    read_empty_files,
    line_id,
    parse_files,
    read_lines,
)
from wattmill.sources.stored_table import StoredTable
from wattmill.sources.tables import batched_reader
from wattmill.streaming.job import StreamJob

LOADED_READINGS = build_schema(*READINGS_SCHEMA, file_id=LongType())
QUARANTINE = build_schema(
    file_id=LongType(),
    file_path=StringType(),
    line_no=LongType(),
    reason=StringType(),
    line=StringType(),
)
LOAD_LOG = build_schema(
    file_id=LongType(),
    loaded_rows=LongType(),
    quarantined_rows=LongType(),
    labelled_rows=LongType(),
    first_timestamp=TimestampNTZType(),
    last_timestamp=TimestampNTZType(),
)


def load_landing_files(spark: SparkSession, landing: str, folder: str) -> StreamJob:
    """Append each new file's lines to ``readings`` or ``quarantine``, and its load metrics to ``load_log``.

    Files whose ID is already in the log are skipped. The log is written last, so a replayed batch
    treats the same files as new. Zero-byte files are also logged.
    """
    readings = StoredTable(spark, filesystem.join(folder, "readings"), LOADED_READINGS)
    quarantine = StoredTable(spark, filesystem.join(folder, "quarantine"), QUARANTINE)
    load_log = StoredTable(spark, filesystem.join(folder, "load_log"), LOAD_LOG)

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        if batch_id <= load_log.last_batch():
            return
        parsed_files = parse_files(
            lines_df.union(read_empty_files(spark, landing)), READINGS_SOURCE_SCHEMA
        )
        new_lines_df = lookup_join(
            parsed_files.lines,
            load_log.read().select("file_id"),
            ["file_id"],
            "left_anti",
        )
        new_files = replace(
            parsed_files,
            lines=new_lines_df.withColumn(
                "row_id", line_id(col("file_id"), col("line_no"))
            ),
        )
        run_concurrently(
            spark,
            lambda: readings.upsert(new_files.accepted, batch_id),
            lambda: quarantine.upsert(new_files.quarantined, batch_id),
        )
        load_log.upsert(_build_load_log(new_files), batch_id)

    return StreamJob.per_batch(
        read_lines(batched_reader(spark), landing), process_batch, load_log, folder
    )


def _build_load_log(parsed_files: ParsedFiles) -> DataFrame:
    is_accepted = col("is_record") & isnull("reason")
    accepted_timestamp = when(is_accepted, col("timestamp"))
    return parsed_files.lines.groupBy("file_id").agg(
        count_if(is_accepted).alias("loaded_rows"),
        count_if(col("is_record") & ~is_accepted).alias("quarantined_rows"),
        count_if(is_accepted & isnotnull("meter_reading")).alias("labelled_rows"),
        F.min(accepted_timestamp).alias("first_timestamp"),
        F.max(accepted_timestamp).alias("last_timestamp"),
    )
