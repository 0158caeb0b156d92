"""Read standard CSV files with headers as job input, failing fast on malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnull,
    lit,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from wattmill.errors import InputError
from wattmill.functions.csv_fields import NULL_MARKERS, parse_leniently
from wattmill.sources import csv_lines, filesystem
from wattmill.sources.workspace import materialized

# Multiline CSV is not splittable, so each file is read by one task. That is acceptable up to this size.
UNSPLIT_BYTES = 128 * 2**20


def read_csv_input(
    spark: SparkSession, location: str, columns: StructType, keep_original: bool = False
) -> DataFrame:
    """Read the CSV files at a path or glob, matching ``columns`` by name and adding ``file_path`` and ``line_no``.

    Only ``row_id`` is optional. Spark's CSV reader parses the files once, and the result is materialized
    so that jobs can scan it repeatedly. If the headers differ or a record is malformed, this falls back to
    ``csv_lines``, which parses each file using its own header and can report the failing line number.

    ``keep_original`` adds an ``original`` struct with the raw source columns, if all files share a header.
    """
    has_breaks = _may_have_quoted_breaks(spark, location)
    records = _try_read_native_csv(spark, location, columns, has_breaks, keep_original)
    if records is not None:
        return records

    lines = (
        csv_lines.read_records(spark, location)
        if has_breaks
        else csv_lines.read_lines(spark.read, location)
    )
    required = [name for name in columns.names if name != "row_id"]
    parsed_files = csv_lines.parse_files(
        lines, columns, parse_leniently, required, NULL_MARKERS
    )
    if bad_record := parsed_files.quarantined.first():
        raise InputError(
            f"{bad_record.file_path}, line {bad_record.line_no}: {bad_record.reason}."
        )
    return parsed_files.accepted.select("file_path", "line_no", *columns.names)


def _may_have_quoted_breaks(spark: SparkSession, location: str) -> bool:
    """Return whether the files may contain quoted line breaks.

    Assume they do if all files are small. Otherwise scan for a line with an odd number of quotes, so
    that large files remain splittable where possible.
    """
    if all(
        file.size <= UNSPLIT_BYTES
        for file in filesystem.list_data_files(spark, location)
    ):
        return True
    quote_count = regexp_count("line", lit('"'))
    return (
        not csv_lines.read_lines(spark.read, location)
        .filter(quote_count % 2 == 1)
        .isEmpty()
    )


def _try_read_native_csv(
    spark: SparkSession,
    location: str,
    columns: StructType,
    has_breaks: bool,
    keep_original: bool,
) -> DataFrame | None:
    """Read with Spark's CSV reader, returning None unless all files share a header and all records are valid."""
    csv_options = {"escape": '"', "multiLine": has_breaks, "recursiveFileLookup": True}
    header = tuple(spark.read.options(**csv_options).csv(location).first() or ())
    if not set(columns.names) <= {*header, "row_id"}:
        return None
    raw_cols = [f"_c{index}" for index in range(len(header))]
    raw_schema = ", ".join(f"{name} string" for name in [*raw_cols, "_broken"])
    raw_df = spark.read.options(**csv_options, columnNameOfCorruptRecord="_broken").csv(
        location, raw_schema
    )
    raw_df = raw_df.select(
        "*",
        csv_lines.source_path().alias("file_path"),
        expr("_metadata.file_block_start AS block"),
    )

    null_string = lit(None).cast("string")
    raw_values = {
        name: col(raw_cols[header.index(name)]) if name in header else null_string
        for name in columns.names
    }
    typed_df = csv_lines.with_parsed_columns(
        csv_lines.with_line_order(raw_df),
        raw_values,
        columns,
        parse_leniently,
        NULL_MARKERS,
    )
    if keep_original:
        original_names = (
            spark.read.options(**csv_options).csv(location, header=True).columns
        )
        typed_df = typed_df.withColumn(
            "original",
            struct(
                *(
                    col(raw_col).alias(name)
                    for raw_col, name in zip(raw_cols, original_names)
                )
            ),
        )
    helper_cols = {
        "file_id": xxhash64("file_path"),
        "_has_text": lit(True),
        "is_header": array(*raw_cols) == lit(list(header)),
        "is_readable": isnull("reason") & isnull("_broken"),
    }
    lines = csv_lines.with_line_numbers(
        materialized(
            typed_df.withColumns(helper_cols).drop(*raw_cols, "_broken", "reason")
        )
    )
    if not lines.filter("NOT if(is_record, is_readable, is_header)").isEmpty():
        return None
    return lines.filter("is_record").drop("is_record", *helper_cols)
