"""Read input tables from Parquet, CSV with headers or the catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wattmill import schema
from wattmill.errors import InputError
from wattmill.operators.joins import lookup_join
from wattmill.operators.numbering import with_row_number
from wattmill.operators.reshaping import replace_nan_with_null
from wattmill.sources import filesystem
from wattmill.sources.csv_input import read_csv_input
from wattmill.sources.csv_lines import line_id
from wattmill.sources.workspace import materialized

CATALOG_PREFIX = "table:"

# Large enough to saturate a big cluster, but small enough to reprocess after a failure.
BYTES_PER_BATCH = 256 * 2**30

METER_TABLES = ("meter_readings", "scoring_requests")
WEATHER_TABLES = ("training_weather", "scoring_weather")
TABLE_SCHEMAS = {
    "buildings": schema.BUILDINGS_SCHEMA,
    "meter_readings": schema.READINGS_SCHEMA,
    "training_weather": schema.WEATHER_SCHEMA,
    "scoring_requests": schema.REQUESTS_SCHEMA,
    "scoring_weather": schema.WEATHER_SCHEMA,
    "csv_files": schema.DELIVERIES_SCHEMA,
}


@dataclass(frozen=True)
class Inputs:
    """The inputs for training or scoring: hourly meter rows, building metadata and weather.

    ``readings`` includes ``meter_reading`` for training and omits it for scoring.
    """

    readings: DataFrame
    buildings: DataFrame
    weather: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The session that the tables belong to."""
        return self.readings.sparkSession

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        readings_location: str,
        buildings_location: str,
        weather_location: str,
        labelled: bool = True,
    ) -> "Inputs":
        """Read the three inputs from locations supported by :func:`read_input`."""
        return cls(
            read_input(
                spark,
                readings_location,
                schema.READINGS_SCHEMA if labelled else schema.REQUESTS_SCHEMA,
            ),
            read_buildings(spark, buildings_location),
            read_input(spark, weather_location, schema.WEATHER_SCHEMA),
        )


def read_input(
    spark: SparkSession,
    location: str,
    table_schema: StructType,
    lasting_ids: bool = False,
    keep_original: bool = False,
) -> DataFrame:
    """Read the columns of ``table_schema`` by name from a Parquet or CSV path or glob, or ``table:<catalog name>``.

    NaN is replaced with null. A missing column or malformed line fails the job; ``plans.ingestion``
    quarantines bad lines instead. ``keep_original`` adds the source columns as the struct ``original``.

    CSV rows without a ``row_id`` are assigned one in file name and line order. These IDs are only valid
    within one job. ``lasting_ids`` derives stable IDs from the file name and content instead, so they
    can be persisted: the same file always gets the same IDs, and a different file gets different ones.
    """
    if location.startswith(CATALOG_PREFIX):
        df = spark.table(location.removeprefix(CATALOG_PREFIX)).withColumn(
            "original", struct("*")
        )
    elif _is_parquet(spark, location):
        df = spark.read.parquet(location).withColumn("original", struct("*"))
    else:
        df = _with_row_ids(
            read_csv_input(spark, location, table_schema, keep_original),
            table_schema,
            lasting_ids,
        )
    missing_columns = [name for name in table_schema.names if name not in df.columns]
    if missing_columns:
        raise InputError(f"{location} has no column {', '.join(missing_columns)}.")
    typed_columns = (col(field.name).cast(field.dataType) for field in table_schema)
    return replace_nan_with_null(
        df.select(*typed_columns, *(["original"] if keep_original else []))
    )


def read_buildings(spark: SparkSession, location: str) -> DataFrame:
    """Read building metadata, rejecting duplicate building IDs because they would duplicate readings in joins."""
    buildings_df = read_input(spark, location, schema.BUILDINGS_SCHEMA)
    counts_df = buildings_df.groupBy("building_id").count()
    duplicate = counts_df.filter("count > 1 AND building_id IS NOT NULL").first()
    if duplicate:
        raise InputError(
            f"{location} lists building {duplicate.building_id} more than once."
        )
    return buildings_df


def batched_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that limits each micro-batch by file count if given, otherwise by size in bytes."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def stream_input(
    spark: SparkSession,
    path: str,
    table_schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet file at ``path``, or the files that arrive in that directory."""
    if not filesystem.is_folder(spark, path):
        # File streams require a directory or glob. This glob matches a file, or a directory that does not exist yet.
        parent, separator, name = path.rstrip("/").rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    stream_df = (
        batched_reader(spark, files_per_batch).schema(table_schema).parquet(path)
    )
    return replace_nan_with_null(stream_df.select(*table_schema.names))


@dataclass(frozen=True)
class DataFolder:
    """A directory that contains each input table as ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        """Return the table's path."""
        return filesystem.join(self.path, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table with its declared schema, replacing NaN with null."""
        table_schema = TABLE_SCHEMAS[name]
        df = self.spark.read.schema(table_schema).parquet(self.location(name))
        return replace_nan_with_null(df.select(*table_schema.names))

    def as_stored(self, name: str) -> DataFrame:
        """Read the raw table without applying a schema or replacing NaN."""
        return self.spark.read.parquet(self.location(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table's files as a stream."""
        return stream_input(self.spark, self.location(name), TABLE_SCHEMAS[name])

    @property
    def training(self) -> Inputs:
        """The labelled historical readings, with building metadata and weather."""
        return Inputs(
            self["meter_readings"], self["buildings"], self["training_weather"]
        )

    @property
    def scoring(self) -> Inputs:
        """The scoring requests, with building metadata and weather."""
        return Inputs(
            self["scoring_requests"], self["buildings"], self["scoring_weather"]
        )


def _is_parquet(spark: SparkSession, location: str) -> bool:
    sample_file = filesystem.first_data_file(spark, location)
    if not sample_file:
        raise InputError(f"There are no data files at {location}.")
    return filesystem.read_bytes(spark, sample_file, 4) == b"PAR1"


def _with_row_ids(
    df: DataFrame, table_schema: StructType, lasting_ids: bool
) -> DataFrame:
    """Generate a ``row_id`` for CSV records that lack one. Generated IDs are excluded from ``original``."""
    needs_ids = (
        "row_id" in table_schema.names and not df.filter("row_id IS NULL").isEmpty()
    )
    if "original" not in df.columns:
        source_columns = [
            name for name in table_schema.names if not (needs_ids and name == "row_id")
        ]
        df = df.withColumn("original", struct(*source_columns))
    if not needs_ids:
        return df
    if lasting_ids:
        content_hash = bit_xor(xxhash64("line_no", *table_schema.names))
        file_hash = xxhash64(substring_index("file_path", "/", -1), content_hash)
        file_ids_df = df.groupBy("file_path").agg(file_hash.alias("file_id"))
    else:
        file_ids_df = with_row_number(
            df.select("file_path").distinct(), ["file_path"], "file_id"
        )
    generated_id = line_id(col("file_id"), col("line_no"))
    return lookup_join(df, materialized(file_ids_df), ["file_path"]).withColumn(
        "row_id", coalesce("row_id", generated_id)
    )
