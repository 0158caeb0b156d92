"""Ingestion of the source CSV files, stored in the ``csv_files`` table as one row per file delivery."""

from pyspark.sql import DataFrame, SparkSession

from wattmill.plans import ingestion
from wattmill.sources.run import Run
from wattmill.sources.tables import DataFolder
from wattmill.streaming.files import load_landing_files


def load_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed records from the meter files, with typed columns and stable row IDs."""
    run = Run(spark, "load_readings")
    return ingestion.load_readings(
        ingestion.stage_source_files(data_dir, "readings", run), run
    )


def load_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed records from the weather files, casting columns by name."""
    run = Run(spark, "load_weather")
    return ingestion.load_weather(
        ingestion.stage_source_files(data_dir, "weather", run), run
    ).drop("row_id")


def load_building_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the building files, excluding malformed records and buildings that appear more than once."""
    run = Run(spark, "load_buildings")
    return ingestion.load_buildings(
        ingestion.stage_source_files(data_dir, "buildings", run), run
    )


def stream_load_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each meter file exactly once with a streaming job and return the load log."""
    run = Run(spark, "stream_load_readings")
    job = load_landing_files(
        spark, ingestion.stage_source_files(data_dir, "readings", run), run.folder
    )
    return job.catch_up()


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each source file to detect schema drift before loading."""
    return ingestion.infer_schemas(DataFolder(spark, data_dir)["csv_files"])
