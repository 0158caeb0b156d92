"""Parse CSV files line by line using each file's own header, tracking the status of every line.

Spark's CSV reader applies one column order to all files and cannot report the line number of a
malformed record. Delivered files have different column layouts, so they are read as text, which is
splittable regardless of file size, and then joined to their headers.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    shiftleft,
    size,
    struct,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wattmill.functions.csv_fields import parse_strictly, split_fields, split_records
from wattmill.operators.joins import lookup_join
from wattmill.sources import filesystem
from wattmill.sources.task_files import write_files
from wattmill.sources.workspace import materialized, create_small_table

FieldParser = Callable[[Column, str], Column]

LINE_BITS = 32


@dataclass(frozen=True)
class ParsedFiles:
    """The result of parsing CSV files: every line with its typed values or its parse error.

    ``lines`` has ``file_id``, ``file_path``, ``line_no``, ``is_record``, ``reason``, ``line`` and the
    typed columns. ``is_record`` is false for a file's header and for empty lines. ``headers`` has each
    file's ``file_id``, ``file_path`` and ``header``, an array of column names.
    """

    lines: DataFrame
    headers: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The records that were parsed successfully."""
        return self.lines.filter("is_record AND reason IS NULL")

    @property
    def quarantined(self) -> DataFrame:
        """The malformed records, with their file, line number, rejection reason and raw text."""
        rejected_df = self.lines.filter("is_record AND reason IS NOT NULL")
        return rejected_df.select("file_id", "file_path", "line_no", "reason", "line")


def land_deliveries(deliveries: DataFrame, folder: str) -> None:
    """Deduplicate deliveries by ``file_id`` and write each one's ``content`` to a file in ``folder``."""
    deduplicated_df = deliveries.groupBy("file_id").agg(
        any_value("content").alias("text")
    )
    write_files(
        deduplicated_df.selectExpr(
            "concat('file_id=', file_id, '.csv') AS name", "0 AS piece_no", "text"
        ),
        folder,
    )


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Recursively read the lines of all files at ``path``, in batch or streaming mode, for :func:`parse_files`.

    A file whose name starts with ``file_id=<n>.``, or whose parent directory is ``file_id=<n>``, is
    treated as a copy of the file with that ID. Any other file's ID is a hash of its path.
    """
    text_df = reader.options(lineSep="\n", recursiveFileLookup=True).text(path)
    line = expr(r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)")
    return _with_file_metadata(
        text_df, source_path(), col("_metadata.file_block_start"), line
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, but supports quoted line breaks, which requires reading each file whole."""
    text_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        "value", source_path().alias("path")
    )
    return _with_file_metadata(
        text_df, col("path"), lit(0), explode(split_records(col("value")))
    )


def read_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one empty line for each zero-byte file, since Spark's readers skip these files."""
    paths = [
        (file.path,)
        for file in filesystem.list_data_files(spark, path)
        if not file.size
    ]
    return _with_file_metadata(
        create_small_table(spark, paths, "path string"), col("path"), lit(0), lit("")
    )


def source_path() -> Column:
    """Return each row's source file path, normalized to match file system listings."""
    escaped_path = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
    return url_decode(replace(escaped_path, lit(":///"), lit(":/")))


def line_id(file_id: Column, line_no: Column) -> Column:
    """Build a row ID that increases with the line number and is independent of other files.

    File IDs from 0 to 2 ** 31 - 1 produce positive, collision-free row IDs ordered by file ID. Any other
    file ID is hashed to a negative starting offset.
    """
    is_in_range = file_id.between(0, 2 ** (63 - LINE_BITS) - 1)
    hashed_offset = xxhash64(file_id).bitwiseOR(-(2**63))
    return (
        when(is_in_range, shiftleft(file_id, LINE_BITS)).otherwise(hashed_offset)
        + line_no
    )


def parse_files(
    lines: DataFrame,
    schema: StructType,
    field_parser: FieldParser = parse_strictly,
    required: Collection[str] = (),
    missing: Collection[str] = (),
    keep_lines: bool = False,
) -> ParsedFiles:
    """Parse each line into the columns of ``schema``, using its file's first non-empty line as the header.

    Extra columns are ignored. Fields that are empty or listed in ``missing`` become null, as do absent
    columns unless they are ``required``. Only one copy of a duplicated file is parsed. The raw text of a
    valid line is dropped unless ``keep_lines`` is set.
    """
    lines = with_line_order(lines).withColumn("_copy", xxhash64("file_path"))
    headers = materialized(_get_file_headers(lines))
    position_cols = (
        array_position("header", name).cast("int").alias(f"_at_{name}")
        for name in schema.names
    )
    layouts_df = headers.select(
        "file_id", "_copy", size("header").alias("_width"), *position_cols
    )
    fields_df = lookup_join(
        lines, layouts_df, ["file_id", "_copy"], "inner"
    ).withColumn("_fields", split_fields(col("line")))

    field_count = size("_fields")
    layout_error = coalesce(
        when(
            field_count != col("_width"),
            format_string("%d fields, not %d", field_count, "_width"),
        ),
        *(when(col(f"_at_{name}") == 0, f"no column {name}") for name in required),
    )
    raw_values = {name: get("_fields", col(f"_at_{name}") - 1) for name in schema.names}
    typed_df = with_parsed_columns(
        fields_df, raw_values, schema, field_parser, missing
    ).withColumn("reason", coalesce(layout_error, "reason"))
    line = when(isnotnull("reason") | keep_lines, col("line")).alias("line")
    has_text = (col("line") != "").alias("_has_text")
    parsed_df = typed_df.select(
        "file_id",
        "file_path",
        "block",
        "_order",
        has_text,
        "reason",
        line,
        *schema.names,
    )
    return ParsedFiles(
        with_line_numbers(materialized(parsed_df)), headers.drop("_copy")
    )


def with_parsed_columns(
    rows: DataFrame,
    raw_values: dict[str, Column],
    schema: StructType,
    field_parser: FieldParser,
    missing: Collection[str],
) -> DataFrame:
    """Parse ``raw_values`` into the columns of ``schema`` and add a ``reason`` for the first parse error, if any."""
    text_cols = {
        f"_text_{name}": when(~text.isin("", *missing), text)
        for name, text in raw_values.items()
    }
    parsed_cols = {
        field.name: field_parser(
            col(f"_text_{field.name}"), field.dataType.simpleString()
        )
        for field in schema
    }
    parse_errors = (
        when(isnotnull(f"_text_{name}") & isnull(name), f"unreadable {name}")
        for name in schema.names
    )
    return (
        rows.withColumns(text_cols)
        .withColumns(parsed_cols)
        .withColumn("reason", coalesce(*parse_errors))
        .drop(*text_cols)
    )


def with_line_order(lines: DataFrame) -> DataFrame:
    """Add ``_order``, which is consecutive within each file block when applied directly after the read."""
    return lines.withColumn("_order", monotonically_increasing_id())


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert the materialized ``_order`` into a ``line_no`` that does not depend on how a file was split."""
    block_stats_df = lines.groupBy("file_id", "block").agg(
        count("*").alias("size"),
        F.max("_order").alias("last"),
        F.min(when(col("_has_text"), col("_order"))).alias("first_text"),
    )
    file_window = Window.partitionBy("file_id")
    line_offset = F.sum("size").over(file_window.orderBy("block")) - col("last")
    offsets_df = block_stats_df.withColumn("_shift", line_offset).select(
        "file_id",
        "block",
        "_shift",
        F.min(expr("first_text + _shift")).over(file_window).alias("_header"),
    )
    line_no = col("_order") + col("_shift")
    return (
        lookup_join(lines, materialized(offsets_df), ["file_id", "block"], "inner")
        .withColumns(
            {
                "line_no": line_no,
                "is_record": col("_has_text") & (line_no > col("_header")),
            }
        )
        .drop("block", "_order", "_has_text", "_shift", "_header")
    )


def _with_file_metadata(
    rows: DataFrame, path: Column, block: Column, line: Column
) -> DataFrame:
    id_from_path = regexp_extract(
        "file_path", r"/file_id=(-?[0-9]+)[./][^/]+$", 1
    ).try_cast("long")
    lines = rows.select(
        path.alias("file_path"), block.cast("long").alias("block"), line.alias("line")
    )
    return lines.select(
        coalesce(id_from_path, xxhash64("file_path")).alias("file_id"), "*"
    )


def _get_file_headers(lines: DataFrame) -> DataFrame:
    """Select one copy per ``file_id`` and return its path and header."""
    first_line = F.min(
        struct(
            "_copy",
            (col("line") == "").alias("_empty"),
            "block",
            "_order",
            "line",
            "file_path",
        )
    )
    header = when(col("_empty"), array()).otherwise(split_fields(col("line")))
    first_lines_df = (
        lines.groupBy("file_id")
        .agg(first_line.alias("first"))
        .select("file_id", "first.*")
    )
    return first_lines_df.select(
        "file_id", "_copy", "file_path", header.alias("header")
    )
