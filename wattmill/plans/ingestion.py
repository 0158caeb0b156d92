"""Load source CSV files into typed tables and quarantine invalid lines."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    get,
    isnotnull,
    isnull,
    posexplode,
    size,
    split,
    when,
)
from pyspark.sql.types import StructType

from wattmill import schema
from wattmill.functions.csv_fields import parse_strictly, split_fields
from wattmill.operators.joins import lookup_join
from wattmill.session import run_concurrently
from wattmill.sources.csv_lines import (
    ParsedFiles,
    land_deliveries,
    line_id,
    parse_files,
    read_lines,
)
from wattmill.sources.run import Run
from wattmill.sources.tables import DataFolder
from wattmill.sources.workspace import default_task_count


def get_source_schema(table_schema: StructType) -> StructType:
    """Return the schema of a table's source files: every column except ``row_id``."""
    return StructType([field for field in table_schema if field.name != "row_id"])


READINGS_SOURCE_SCHEMA = get_source_schema(schema.READINGS_SCHEMA)
WEATHER_SOURCE_SCHEMA = get_source_schema(schema.WEATHER_SCHEMA)

_LINES_PER_BLOCK = 1000


def stage_source_files(data_dir: str, kind: str, run: Run) -> str:
    """Stage the source files of one kind from ``data_dir`` in the run's landing folder and return its path."""
    source_files = DataFolder(run.spark, data_dir)["csv_files"].filter(
        col("kind") == kind
    )
    land_deliveries(source_files, run.path("landing"))
    return run.path("landing")


def load_readings(folder: str, run: Run) -> DataFrame:
    """Load the labelled or unlabelled meter files in a folder into the ``readings`` table.

    ``row_id`` is derived from the file id and line number, so it is unaffected by other files.
    """
    files = parse_files(read_lines(run.spark.read, folder), READINGS_SOURCE_SCHEMA)
    row_id = line_id(col("file_id"), col("line_no")).alias("row_id")
    return _write_table_and_quarantine(
        files, ["file_id", row_id, *READINGS_SOURCE_SCHEMA.names], "readings", run
    )


def load_weather(folder: str, run: Run) -> DataFrame:
    """Load the weather files in a folder into the ``weather`` table, without imputing or deduplicating."""
    files = parse_files(read_lines(run.spark.read, folder), WEATHER_SOURCE_SCHEMA)
    row_id = line_id(col("file_id"), col("line_no")).alias("row_id")
    return _write_table_and_quarantine(
        files, ["file_id", row_id, *WEATHER_SOURCE_SCHEMA.names], "weather", run
    )


def load_buildings(folder: str, run: Run) -> DataFrame:
    """Load the building metadata files in a folder into the ``buildings`` table.

    Lines without a building id are quarantined. So are all lines with a duplicate id, since there is
    no way to tell which is correct.
    """
    files = parse_files(
        read_lines(run.spark.read, folder), schema.BUILDINGS_SCHEMA, keep_lines=True
    )
    duplicate_ids = files.accepted.groupBy("building_id").count().filter("count > 1")
    reason = coalesce(
        "reason",
        when(isnull("building_id"), "no building_id"),
        when(isnotnull("count"), "repeated building_id"),
    )
    validated_lines = lookup_join(
        files.lines, duplicate_ids, ["building_id"]
    ).withColumn("reason", reason)
    return _write_table_and_quarantine(
        replace(files, lines=validated_lines),
        ["file_id", *schema.BUILDINGS_SCHEMA.names],
        "buildings",
        run,
    )


def infer_schemas(source_files: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the non-empty and empty fields, per source file and column.

    Lines whose field count differs from the header's are ignored. An integer column with an empty field
    is inferred as ``double``, and only a column named ``timestamp`` can be inferred as a timestamp.
    """
    text = col("text")
    in_header = col("in_header")
    parsable_counts = {
        f"{type_name}_count": F.count(when(~in_header, parse_strictly(text, type_name)))
        for type_name in ("timestamp_ntz", "bigint", "double")
    }
    by_column = _explode_source_fields(source_files).groupBy(
        "file_id", "column_no", "column_name"
    )
    column_stats = by_column.agg(
        count_if(~in_header & (text != "")).alias("value_count"),
        count_if(~in_header & (text == "")).alias("empty_count"),
        *(count.alias(name) for name, count in parsable_counts.items()),
    )
    inferred_type = expr("""CASE WHEN value_count + empty_count = 0 THEN 'string'
                WHEN column_name = 'timestamp' AND timestamp_ntz_count = value_count THEN 'timestamp'
                WHEN bigint_count = value_count AND empty_count = 0 THEN 'bigint'
                WHEN double_count = value_count THEN 'double'
                ELSE 'string' END""")
    return column_stats.withColumn("inferred_type", inferred_type).drop(
        *parsable_counts
    )


def _explode_source_fields(source_files: DataFrame) -> DataFrame:
    """Explode deduplicated files into one row per field, skipping lines that differ from the header in field count.

    Files are repartitioned in blocks of lines so that a very large file is spread across many tasks.
    """
    non_empty_lines = array_remove(split("content", r"\r?\n"), "")
    lines = (
        source_files.select("file_id", non_empty_lines.alias("lines"))
        .withColumn("header", get("lines", 0))
        .select("file_id", "header", posexplode("lines").alias("line_index", "line"))
        .withColumn("block", floor(col("line_index") / _LINES_PER_BLOCK))
        .repartition(default_task_count(source_files.sparkSession), "file_id", "block")
        .distinct()
        .withColumns(
            {"names": split_fields(col("header")), "fields": split_fields(col("line"))}
        )
    )
    valid_fields = when(size("fields") == size("names"), col("fields"))
    return lines.select("*", posexplode(valid_fields).alias("at", "text")).select(
        "file_id",
        (col("at") + 1).alias("column_no"),
        get("names", "at").alias("column_name"),
        (col("line_index") == 0).alias("in_header"),
        "text",
    )


def _write_table_and_quarantine(
    files: ParsedFiles, columns: Sequence[Column | str], table_name: str, run: Run
) -> DataFrame:
    """Write the table and its quarantine table. Both are fully overwritten, so reruns are idempotent."""
    counts = files.lines.filter("is_record").selectExpr(
        "count(*) AS records", "count(reason) AS quarantined"
    )
    table, *_ = run_concurrently(
        run.spark,
        lambda: run.write_table(table_name, files.accepted.select(*columns)),
        lambda: run.write_table(f"{table_name}_quarantine", files.quarantined),
        lambda: run.record("lines", counts.first().asDict()),
    )
    return table
