"""Aggregate meter predictions into daily demand forecasts per site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, struct

from wattmill.functions.calendar import date_of, hour_start
from wattmill.functions.units import to_kwh
from wattmill.operators.joins import get_latest_per_key, lookup_join
from wattmill.plans.preparation import is_valid_meter_hour, with_building_details
from wattmill.schema import METER_HOUR_KEY
from wattmill.sources.workspace import materialized

SITE_DAY_KEY = ("site_id", "meter", "date")


def compute_site_demand(predictions: DataFrame, buildings: DataFrame) -> DataFrame:
    """Compute the predicted energy in kWh and the peak hour, per site, energy type and date.

    Requests are deduplicated to the latest per meter and hour. Unknown buildings and those without a site are
    grouped under a null site. Energy is summed as a decimal so equal hours tie exactly; ties go to the earliest.
    """
    requests = predictions.filter(is_valid_meter_hour()).select(
        "row_id", *METER_HOUR_KEY, "predicted"
    )
    latest_requests = get_latest_per_key(
        requests.withColumn("timestamp", hour_start()), METER_HOUR_KEY
    )
    energy = to_kwh(col("predicted")).cast("decimal(38, 15)")
    enriched = with_building_details(latest_requests, buildings, "site_id").withColumns(
        {"date": date_of(), "energy": energy}
    )
    enriched = materialized(enriched.drop("row_id", "predicted"))

    hourly_demand = enriched.groupBy(*SITE_DAY_KEY, "timestamp").agg(
        F.sum("energy").alias("energy")
    )
    daily_demand = hourly_demand.groupBy(*SITE_DAY_KEY).agg(
        count("*").alias("hour_count"),
        F.sum("energy").cast("double").alias("total_energy"),
        F.max("energy").cast("double").alias("peak_energy"),
        min_by(
            "timestamp", struct((-col("energy")).alias("shortfall"), "timestamp")
        ).alias("peak_hour"),
    )
    daily_counts = enriched.groupBy(*SITE_DAY_KEY).agg(
        count("*").alias("request_count"),
        count_distinct("building_id").alias("building_count"),
    )
    return lookup_join(daily_counts, daily_demand, SITE_DAY_KEY, match_nulls=True)
