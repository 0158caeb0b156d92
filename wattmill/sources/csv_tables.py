"""Read and write tables as directories of CSV files that share the same header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from wattmill.functions.columns import named
from wattmill.sources.filesystem import check_safe_to_overwrite

# Escape quotes by doubling, preserve whitespace, use second-precision timestamps and write nulls as empty fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a directory of CSV files, overwriting previous output. Nested columns are serialized as JSON."""
    check_safe_to_overwrite(df.sparkSession, path)
    nested_columns = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    )
    df.withColumns(
        {name: to_json(named(name)) for name in nested_columns}
    ).write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files, selecting the columns of ``schema`` by name, or inferring the schema if none is given.

    Spark applies a schema by position, so a leftover index column would silently shift every value.
    Files with mismatched headers are rejected; use ``csv_lines`` to read those. ``multiline``
    allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, multiLine=multiline, mode="FAILFAST"
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    typed_columns = (
        named(field.name).cast(field.dataType).alias(field.name) for field in schema
    )
    return reader.csv(path).select(*typed_columns)
