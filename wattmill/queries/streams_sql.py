"""Independent DuckDB SQL reference queries for the final output tables of ``queries.streams``."""

from wattmill.queries.consumption_sql import METRIC_EXPRS
from wattmill.queries.preparation_sql import (
    ENRICHED_READINGS,
    PREPARED_READINGS,
    READINGS,
    SCORING_WEATHER,
    TRIMMED_READINGS,
    format_each,
    latest_weather_sql,
    build_weather_stage_queries,
)
from wattmill.schema import METER_COUNT_COLUMNS, WEATHER_MEASURES

ENRICHED_STREAM_READINGS = (
    f"SELECT * EXCLUDE ({', '.join(METER_COUNT_COLUMNS)}) FROM ({ENRICHED_READINGS})"
)

METERS_PER_BUILDING_HOUR = f"""
    SELECT DISTINCT building_id, timestamp, {", ".join(METER_COUNT_COLUMNS)} FROM ({PREPARED_READINGS})"""

LATEST_READINGS = f"""
    SELECT building_id, meter, timestamp, row_id, meter_reading,
           count(*) OVER versions AS version_count
    FROM ({READINGS})
    WHERE building_id IS NOT NULL AND timestamp IS NOT NULL AND meter BETWEEN 0 AND 3
    WINDOW versions AS (PARTITION BY building_id, meter, timestamp)
    QUALIFY row_id = max(row_id) OVER versions"""

FEED_QUALITY = f"""
    SELECT site_id, timestamp::DATE AS date, count(*) AS row_count,
           count(*) FILTER (meter_reading IS NULL) AS missing_count,
           count(*) FILTER (meter_reading = 0) AS zero_count,
           count(*) FILTER (meter_reading < 0) AS negative_count,
           avg((meter_reading IS NULL)::INT) AS missing_ratio
    FROM ({READINGS}) LEFT JOIN buildings USING (building_id)
    GROUP BY ALL"""

DAILY_PROFILE_ERROR = f"""
    WITH profile AS (
        SELECT building_id, meter, hour(timestamp) AS hour,
               greatest(avg(meter_reading), 0) AS predicted
        FROM ({TRIMMED_READINGS}) GROUP BY ALL)
    SELECT meter, timestamp::DATE AS date, {METRIC_EXPRS}
    FROM (SELECT *, meter_reading AS actual, hour(timestamp) AS hour FROM ({READINGS}))
    JOIN profile USING (building_id, meter, hour)
    WHERE actual IS NOT NULL
    GROUP BY ALL"""

WEATHER_FILLED_BY_DAY = f"""
    SELECT row_id, site_id, timestamp, {", ".join(WEATHER_MEASURES)}
    FROM ({build_weather_stage_queries(SCORING_WEATHER)["day_mean"]})"""

MATCHED_WEATHER = f"""
    SELECT r.*, b.site_id, w.row_id AS weather_row_id, {format_each("w.{0}", WEATHER_MEASURES)}
    FROM scoring_requests r
    LEFT JOIN buildings b ON b.building_id = r.building_id
    LEFT JOIN ({latest_weather_sql(SCORING_WEATHER)}) w
           ON w.site_id = b.site_id AND w.timestamp = r.timestamp
    WHERE r.building_id IS NOT NULL AND r.timestamp IS NOT NULL"""
