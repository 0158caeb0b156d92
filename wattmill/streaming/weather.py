"""Streaming jobs for weather observations, which may arrive late or be revised."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import DoubleType, LongType

from wattmill.functions.calendar import date_of
from wattmill.functions.columns import all_not_null
from wattmill.operators.imputation import impute_by_group
from wattmill.operators.joins import lookup_join, upsert_by_key
from wattmill.operators.reshaping import replace_nan_with_null
from wattmill.plans.preparation import current_weather, with_building_details
from wattmill.schema import (
    BUILDING_HOUR_KEY,
    REQUESTS_SCHEMA,
    SITE_HOUR_KEY,
    WEATHER_SCHEMA,
    WEATHER_MEASURES,
    build_schema,
)
from wattmill.sources import filesystem
from wattmill.sources.stored_table import StoredTable
from wattmill.sources.workspace import materialized
from wattmill.streaming.job import StreamJob

_MEASURE_TYPES = dict.fromkeys(WEATHER_MEASURES, DoubleType())
FILLED_WEATHER = build_schema(*WEATHER_SCHEMA, observed=build_schema(**_MEASURE_TYPES))
WEATHER_MATCHES = build_schema(
    *REQUESTS_SCHEMA, site_id=LongType(), weather_row_id=LongType(), **_MEASURE_TYPES
)


def fill_daily(weather: DataFrame, folder: str) -> StreamJob:
    """Upsert observations into ``filled_weather``, imputing missing values with the site's daily mean.

    A new observation changes the mean, so missing values in earlier rows for that day are imputed again.
    Each row stores its raw values in ``observed``, so imputed values never contribute to a later mean.
    """
    path = filesystem.join(folder, "filled_weather")
    table = StoredTable(
        weather.sparkSession, path, FILLED_WEATHER, ["row_id"], bucket_by="site_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = replace_nan_with_null(batch_df.select(*WEATHER_SCHEMA.names))
        existing_df = table.matching(new_df, ["site_id"])
        existing_raw_df = existing_df.select("row_id", *SITE_HOUR_KEY, "observed.*")
        merged_df = upsert_by_key(new_df, existing_raw_df).withColumns(
            {"date": date_of(), "observed": struct(*WEATHER_MEASURES)}
        )
        imputed_df = impute_by_group(
            merged_df, ["site_id", "date"], WEATHER_MEASURES, "mean"
        )
        table.upsert(imputed_df, batch_id, existing_df)

    return StreamJob.per_batch(weather, process_batch, table, folder)


def match_requests(
    requests: DataFrame, weather: DataFrame, buildings: DataFrame, folder: str
) -> StreamJob:
    """Join each request to the latest weather for its site and hour, and upsert it into ``matches``.

    Requests and weather may arrive in either order. A request is stored immediately, with null weather
    if none is available, and joined again whenever weather for its hour arrives. The latest observations
    are stored in the ``weather`` table.
    """
    spark = requests.sparkSession
    matches = StoredTable(
        spark,
        filesystem.join(folder, "matches"),
        WEATHER_MATCHES,
        ["row_id"],
        bucket_by="site_id",
    )
    latest_aggs = {
        name: max_by(name, "row_id") for name in ("row_id", *WEATHER_MEASURES)
    }
    observations = StoredTable(
        spark,
        filesystem.join(folder, "weather"),
        WEATHER_SCHEMA,
        SITE_HOUR_KEY,
        latest_aggs,
        bucket_by="site_id",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_weather_df = batch_df.filter("is_weather").select(*WEATHER_SCHEMA.names)
        new_requests_df = batch_df.filter("NOT is_weather").select(
            *REQUESTS_SCHEMA.names
        )
        observations.upsert(current_weather(new_weather_df), batch_id)

        requests_with_site_df = with_building_details(
            new_requests_df, buildings, "site_id"
        )
        existing_df = matches.matching(new_weather_df, SITE_HOUR_KEY)
        to_match_df = materialized(upsert_by_key(requests_with_site_df, existing_df))
        lookup_df = observations.matching(to_match_df, SITE_HOUR_KEY).withColumnRenamed(
            "row_id", "weather_row_id"
        )
        matches.upsert(
            lookup_join(to_match_df, lookup_df, SITE_HOUR_KEY), batch_id, existing_df
        )

    combined_stream = (
        requests.filter(all_not_null(BUILDING_HOUR_KEY))
        .withColumn("is_weather", lit(False))
        .unionByName(
            replace_nan_with_null(weather).withColumn("is_weather", lit(True)),
            allowMissingColumns=True,
        )
    )
    return StreamJob.per_batch(combined_stream, process_batch, matches, folder)
