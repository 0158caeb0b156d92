"""Independent DuckDB reference SQL for ``queries.imputation``."""

from wattmill.queries.preparation_sql import (
    BUILDINGS,
    BUILDINGS_FILLED_BY_GROUP,
    PREPARED_BUILDINGS,
    READINGS,
    SCORING_WEATHER,
    TRAINING_WEATHER,
    format_each,
    build_weather_stage_queries,
)
from wattmill.schema import WEATHER_MEASURES


def _group_aggregate_sql(agg_expr: str, *keys: str) -> str:
    """Build a window aggregate partitioned by ``keys`` that is null when any key is null."""
    return f"""CASE WHEN {format_each("{0} IS NOT NULL", keys, " AND ")}
                    THEN {agg_expr} OVER (PARTITION BY {format_each("{0}", keys)}) END"""


def _impute_sql(source_sql: str, level: int, agg_func: str, *keys: str) -> str:
    return f"""
        SELECT row_id, building_id, meter, timestamp,
               coalesce(meter_reading, offer) AS meter_reading,
               coalesce(fill_level, CASE WHEN offer IS NOT NULL THEN {level} END) AS fill_level
        FROM (SELECT *, {_group_aggregate_sql(f"{agg_func}(meter_reading)", *keys)} AS offer FROM ({source_sql}))"""


_UNFILLED = f"SELECT *, CASE WHEN meter_reading IS NOT NULL THEN 0 END AS fill_level FROM ({READINGS})"
_WAS_FILLED_TEMPLATE = "SELECT * EXCLUDE (fill_level), coalesce(fill_level = 1, false) AS was_filled FROM ({})"

READINGS_FILLED_BY_MEDIAN = _WAS_FILLED_TEMPLATE.format(
    _impute_sql(_UNFILLED, 1, "median", "building_id", "meter")
)

READINGS_FILLED_BY_HOURLY_MEAN = _WAS_FILLED_TEMPLATE.format(
    _impute_sql(_UNFILLED, 1, "avg", "building_id", "meter", "hour(timestamp)")
)

_FILLED_BY_DAY = _impute_sql(
    _UNFILLED, 1, "avg", "building_id", "meter", "timestamp::DATE"
)
_FILLED_BY_MONTH = _impute_sql(
    _FILLED_BY_DAY, 2, "avg", "building_id", "meter", "month(timestamp)"
)
READINGS_FILLED_IN_CASCADE = _impute_sql(_FILLED_BY_MONTH, 3, "median", "meter")

_SITE_DAY_KEY = ("site_id", "timestamp::DATE")

WEATHER_FILLED_BY_MIN_MAX = f"""
    SELECT row_id, site_id, timestamp,
           coalesce(cloud_coverage, {_group_aggregate_sql("min(cloud_coverage)", *_SITE_DAY_KEY)}) AS cloud_low,
           coalesce(cloud_coverage, {_group_aggregate_sql("max(cloud_coverage)", *_SITE_DAY_KEY)}) AS cloud_high,
           coalesce(precip_depth_1_hr, {_group_aggregate_sql("min(precip_depth_1_hr)", *_SITE_DAY_KEY)}) AS precip_low,
           coalesce(precip_depth_1_hr, {_group_aggregate_sql("max(precip_depth_1_hr)", *_SITE_DAY_KEY)}) AS precip_high
    FROM ({SCORING_WEATHER})"""

WEATHER_FILLED_BY_MEDIAN = f"""
    SELECT * REPLACE ({format_each("coalesce({0}, median({0}) OVER ()) AS {0}", WEATHER_MEASURES)})
    FROM ({SCORING_WEATHER})"""


def _missing_by_stage_sql(
    table: str, stage_queries: dict[str, str], columns: tuple[str, ...]
) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, unnest([{format_each("'{0}'", columns)}]) AS column_name,
                   '{stage}' AS stage,
                   unnest([{format_each("count(*) - count({0})", columns)}]) AS missing_count,
                   unnest([{format_each("avg(({0} IS NULL)::INT)", columns)}]) AS missing_ratio
            FROM ({stage_sql})"""
        for stage, stage_sql in stage_queries.items()
    )


_BUILDING_STAGES = {
    "raw": BUILDINGS,
    "group_median": BUILDINGS_FILLED_BY_GROUP,
    "global_median": PREPARED_BUILDINGS,
}

MISSING_BY_STAGE = " UNION ALL ".join(
    [
        _missing_by_stage_sql("buildings", _BUILDING_STAGES, ("year_built",)),
        _missing_by_stage_sql(
            "training_weather",
            build_weather_stage_queries(TRAINING_WEATHER),
            WEATHER_MEASURES,
        ),
        _missing_by_stage_sql(
            "scoring_weather",
            build_weather_stage_queries(SCORING_WEATHER),
            WEATHER_MEASURES,
        ),
    ]
)

DAILY_FILL_ERROR = f"""
    WITH known AS (
        SELECT * FROM ({SCORING_WEATHER})
        UNPIVOT (value FOR measure IN ({format_each("{0}", WEATHER_MEASURES)}))
        WHERE site_id IS NOT NULL AND timestamp IS NOT NULL),
    trials AS (
        SELECT site_id, measure, value - avg(value) OVER (
                   PARTITION BY site_id, timestamp::DATE, measure
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
               ) AS miss
        FROM known)
    SELECT site_id, measure, count(*) AS trial_count, avg(abs(miss)) AS mae,
           sqrt(avg(miss * miss)) AS rmse
    FROM trials WHERE miss IS NOT NULL GROUP BY site_id, measure"""
