"""Score request CSV files, writing one predictions file with the same layout per input file."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    concat,
    lit,
    regexp_replace,
    row_number,
    substr,
    transform,
)

from wattmill.errors import InputError
from wattmill.functions.csv_fields import NULL_MARKERS, quote_field, split_fields
from wattmill.ml.store import ModelStore
from wattmill.operators.joins import lookup_join
from wattmill.plans.ingestion import READINGS_SOURCE_SCHEMA
from wattmill.plans.preparation import Dimensions
from wattmill.plans.scoring import predict_requests
from wattmill.session import run_concurrently
from wattmill.sources import filesystem
from wattmill.sources.csv_lines import read_empty_files, parse_files, read_records
from wattmill.sources.run import Run
from wattmill.sources.task_files import write_files


def score_files(
    store: ModelStore, folder: str, dimensions: Dimensions, run: Run
) -> DataFrame:
    """Score each CSV file in a folder and write it to the run's ``predictions`` with ``predicted`` appended.

    File names, columns and record order are preserved. Each file is scored as an independent batch, so no
    other file affects its predictions. Malformed records are written to the ``quarantine`` table. Returns the
    ``answers`` table, with the ``header``, ``fields`` and prediction for each ``file_id`` and ``record_no``.

    Each file is read by one task and written by one task. Use ``plans.scoring.score`` for multi-gigabyte files.
    """
    spark = run.spark
    if not filesystem.is_folder(spark, folder):
        raise InputError(f"{folder} is not a folder of request files.")
    records = read_records(spark, folder).union(read_empty_files(spark, folder))
    model, parsed_files = run_concurrently(
        spark,
        store.load,
        lambda: parse_files(
            records, READINGS_SOURCE_SCHEMA, missing=NULL_MARKERS, keep_lines=True
        ),
    )
    requests = parsed_files.accepted.withColumnRenamed("line_no", "row_id")
    headers = parsed_files.headers.withColumn(
        "header", array_append("header", "predicted")
    )
    predictions = predict_requests(
        model, requests, dimensions, carried=["line"], batch=["file_id"]
    )
    numbered = predictions.withColumn(
        "record_no", row_number().over(Window.partitionBy("file_id").orderBy("row_id"))
    )
    scored_records = lookup_join(numbered, headers, ["file_id"]).select(
        "file_id",
        col("record_no").cast("long"),
        "header",
        split_fields(col("line")).alias("fields"),
        "predicted",
    )
    scored_records, _ = run_concurrently(
        spark,
        lambda: run.write_table("answers", scored_records),
        lambda: run.write_table("quarantine", parsed_files.quarantined),
    )

    output_fields = array_append("fields", col("predicted").cast("string"))
    lines = scored_records.select(
        "file_id",
        col("record_no").alias("piece_no"),
        _format_csv_line(output_fields).alias("text"),
    )
    lines = lines.union(
        headers.select("file_id", lit(0), _format_csv_line(col("header")))
    )
    input_prefix = filesystem.join(filesystem.qualify_path(spark, folder), "")
    uncompressed_name = regexp_replace(
        substr("file_path", lit(len(input_prefix) + 1)), r"\.(gz|bz2|zst)$", ""
    )
    file_names = headers.select("file_id", uncompressed_name.alias("name"))
    write_files(lookup_join(lines, file_names, ["file_id"]), run.path("predictions"))
    return scored_records


def _format_csv_line(fields: Column) -> Column:
    return concat(array_join(transform(fields, quote_field), ","), lit("\n"))
