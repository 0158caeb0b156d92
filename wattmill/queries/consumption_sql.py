"""Independent DuckDB reference SQL for ``queries.consumption``."""

from wattmill.queries.preparation_sql import (
    TRAINING_WEATHER,
    TRIMMED_READINGS,
    VALID_READINGS,
    latest_weather_sql,
)

METRIC_EXPRS = """
    count(*) AS row_count,
    avg((actual - predicted) ** 2) AS mse,
    sqrt(avg((actual - predicted) ** 2)) AS rmse,
    avg(abs(actual - predicted)) AS mae,
    CASE WHEN count(DISTINCT actual) > 1
         THEN 1 - avg((actual - predicted) ** 2) / var_pop(actual) END AS r2,
    100 * sqrt(avg((actual - predicted) ** 2)) / nullif(max(actual) - min(actual), 0) AS nrmse"""

_KWH_EXPR = "meter_reading * IF(site_id = 0 AND meter = 0, 0.2931::DOUBLE, 1)"
_IS_LATEST = "row_id = max(row_id) OVER (PARTITION BY building_id, meter, timestamp)"

MONTHLY_INTENSITY = f"""
    SELECT building_id, meter, date_trunc('month', timestamp)::DATE AS month_start,
           count(*) AS reading_count, sum({_KWH_EXPR}) AS total_energy, max({_KWH_EXPR}) AS peak_energy,
           sum({_KWH_EXPR}) / max(square_feet) FILTER (square_feet > 0) AS energy_per_square_foot
    FROM (SELECT * FROM ({VALID_READINGS}) QUALIFY {_IS_LATEST})
    LEFT JOIN buildings USING (building_id)
    GROUP BY ALL"""

WEEKLY_PROFILE = f"""
    SELECT primary_use, meter, (isodow(timestamp) - 1)::INT AS dayofweek,
           hour(timestamp)::INT AS hour, count(*) AS reading_count,
           count(DISTINCT building_id) AS building_count,
           avg({_KWH_EXPR}) AS mean_reading, median({_KWH_EXPR}) AS median_reading
    FROM ({TRIMMED_READINGS}) LEFT JOIN buildings USING (building_id)
    GROUP BY ALL"""

METER_COMBINATIONS = """
    WITH hours AS (
        SELECT building_id, array_to_string(list_sort(list(DISTINCT meter)), '+') AS combination
        FROM meter_readings
        WHERE building_id IS NOT NULL AND timestamp IS NOT NULL AND meter BETWEEN 0 AND 3
        GROUP BY building_id, timestamp)
    SELECT primary_use, combination, count(*) AS building_hours,
           count(DISTINCT building_id) AS building_count,
           count(*) / sum(count(*)) OVER (PARTITION BY primary_use) AS hour_share
    FROM hours LEFT JOIN buildings USING (building_id)
    GROUP BY primary_use, combination"""

TEMPERATURE_FITS = f"""
    WITH pairs AS (
        SELECT r.building_id, r.meter, r.meter_reading AS y, w.air_temperature AS x
        FROM ({TRIMMED_READINGS}) r
        JOIN buildings b ON b.building_id = r.building_id
        JOIN ({latest_weather_sql(TRAINING_WEATHER)}) w
          ON w.site_id = b.site_id AND w.timestamp = r.timestamp
        WHERE w.air_temperature IS NOT NULL)
    SELECT building_id, meter, count(*) AS pair_count,
           IF(count(DISTINCT y) = 1, 0, regr_slope(y, x)) AS slope,
           IF(count(DISTINCT y) = 1, min(y), regr_intercept(y, x)) AS intercept,
           IF(count(DISTINCT y) = 1, NULL, corr(y, x)) AS correlation
    FROM pairs GROUP BY building_id, meter HAVING count(DISTINCT x) > 1"""

_FORECASTS = f"""
    WITH kept AS ({TRIMMED_READINGS})
    SELECT r.building_id, r.meter, r.meter_reading AS actual,
           greatest(earlier.meter_reading, 0) AS predicted
    FROM kept r JOIN (SELECT * FROM kept QUALIFY {_IS_LATEST}) earlier
      ON earlier.building_id = r.building_id AND earlier.meter = r.meter
     AND earlier.timestamp = r.timestamp - INTERVAL 24 HOURS"""

FORECAST_METRICS = f"SELECT {METRIC_EXPRS} FROM ({_FORECASTS})"

FORECAST_METRICS_BY_SITE = f"""
    SELECT site_id, meter, {METRIC_EXPRS}
    FROM ({_FORECASTS}) LEFT JOIN buildings USING (building_id)
    GROUP BY site_id, meter"""

TYPICAL_USE_PREDICTIONS = f"""
    WITH history AS (
        SELECT building_id, meter, hour(timestamp) AS hour, ln(1 + meter_reading) AS value
        FROM ({TRIMMED_READINGS}) WHERE meter_reading > -1),
    own AS (SELECT building_id, meter, hour, avg(value) AS mean FROM history GROUP BY ALL),
    pooled AS (SELECT meter, hour, avg(value) AS mean FROM history GROUP BY ALL)
    SELECT r.row_id, r.building_id, r.meter, date_trunc('second', r.timestamp) AS timestamp,
           CASE WHEN pooled.mean IS NOT NULL
                THEN greatest(exp(coalesce(own.mean, pooled.mean)) - 1, 0) END AS predicted
    FROM scoring_requests r
    LEFT JOIN own
           ON own.building_id = r.building_id AND own.meter = r.meter AND own.hour = hour(r.timestamp)
    LEFT JOIN pooled ON pooled.meter = r.meter AND pooled.hour = hour(r.timestamp)"""
