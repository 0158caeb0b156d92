"""Independent DuckDB SQL reference implementations of ``queries.quality``."""

from collections.abc import Sequence

from wattmill.queries.preparation_sql import (
    BUILDINGS,
    ENRICHED_REQUESTS,
    ENRICHED_TRIMMED_READINGS,
    READINGS,
    SCORING_WEATHER,
    TRAINING_WEATHER,
    TRIMMED_READINGS,
    VALID_READINGS,
    format_each,
    latest_weather_sql,
)
from wattmill.schema import (
    METER_HOUR_KEY,
    NUMERIC_FEATURES,
    SITE_HOUR_KEY,
    WEATHER_MEASURES,
)
from wattmill.sources.tables import TABLE_SCHEMAS

_TABLES = {
    "buildings": BUILDINGS,
    "meter_readings": READINGS,
    "training_weather": TRAINING_WEATHER,
    "scoring_requests": "SELECT * FROM scoring_requests",
    "scoring_weather": SCORING_WEATHER,
}


def _aggregate_per_column_sql(
    source_sql: str, columns: Sequence[str], **agg_templates: str
) -> str:
    agg_exprs = (
        f"unnest([{format_each(template, columns)}]) AS {name}"
        for name, template in agg_templates.items()
    )
    return f"""SELECT unnest([{format_each("'{0}'", columns)}]) AS column_name, {", ".join(agg_exprs)}
               FROM ({source_sql})"""


def _union_tables_sql(queries_by_table: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, * FROM ({query})"
        for table, query in queries_by_table.items()
    )


def _missing_values_sql(table: str) -> str:
    return _aggregate_per_column_sql(
        _TABLES[table],
        TABLE_SCHEMAS[table].names,
        row_count="count(*)",
        missing_count="count(*) - count({0})",
        missing_ratio="avg(({0} IS NULL)::INT)",
    )


def _dense_columns_sql(table: str) -> str:
    position_expr = f"""list_position([{format_each("'{0}'", TABLE_SCHEMAS[table].names)}], column_name)"""
    return f"""
        SELECT column_name, (row_number() OVER (ORDER BY {position_expr}))::INT AS column_no,
               missing_ratio, row_count
        FROM ({_missing_values_sql(table)}) WHERE missing_ratio IS NULL OR missing_ratio <= 0.75"""


def _column_statistics_sql(table: str, columns: Sequence[str]) -> str:
    return _aggregate_per_column_sql(
        _TABLES[table],
        columns,
        value_count="count({0})",
        mean_value="avg({0})",
        stddev_value="stddev_samp({0})",
        min_value="min({0})::DOUBLE",
        median_value="median({0}::DOUBLE)",
        max_value="max({0})::DOUBLE",
    )


def _failed_checks_sql(table: str, checks: dict[str, str]) -> str:
    flag_exprs = ", ".join(
        f"{failure_condition} AS {name}" for name, failure_condition in checks.items()
    )
    counts_sql = _aggregate_per_column_sql(
        f"SELECT {flag_exprs} FROM ({_TABLES[table]})",
        list(checks),
        failed_rows="count(*) FILTER ({0})",
        total_rows="count(*)",
    )
    return (
        f"SELECT column_name AS check_name, failed_rows, total_rows FROM ({counts_sql})"
    )


def _build_key_checks(key_columns: Sequence[str]) -> dict[str, str]:
    has_null_key = f"({format_each('{0} IS NULL', key_columns, ' OR ')})"
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY row_id)"
    )
    return {
        "null_key": has_null_key,
        "repeated_key": f"NOT {has_null_key} AND {row_number_expr} > 1",
        "off_hour": "timestamp <> date_trunc('hour', timestamp)",
    }


MISSING_VALUES = _union_tables_sql(
    {table: _missing_values_sql(table) for table in _TABLES}
)

DENSE_COLUMNS = _union_tables_sql(
    {table: _dense_columns_sql(table) for table in ("buildings", "scoring_weather")}
)

COLUMN_STATISTICS = _union_tables_sql(
    {
        "meter_readings": _column_statistics_sql("meter_readings", ["meter_reading"]),
        "buildings": _column_statistics_sql(
            "buildings", ["square_feet", "year_built", "floor_count"]
        ),
        "training_weather": _column_statistics_sql(
            "training_weather", WEATHER_MEASURES
        ),
        "scoring_weather": _column_statistics_sql("scoring_weather", WEATHER_MEASURES),
    }
)

_METER_CHECKS = _build_key_checks(METER_HOUR_KEY) | {
    "bad_meter": "meter NOT BETWEEN 0 AND 3",
    "unknown_building": "building_id IS NOT NULL"
    " AND building_id NOT IN (SELECT building_id FROM buildings)",
}
_VALUE_CHECKS = {
    "missing_value": "meter_reading IS NULL",
    "negative_value": "meter_reading < 0",
}
_BUILDING_CHECKS = {
    "null_site": "site_id IS NULL",
    "bad_area": "(square_feet > 0) IS NOT TRUE",
}

FAILED_CHECKS = _union_tables_sql(
    {
        "buildings": _failed_checks_sql("buildings", _BUILDING_CHECKS),
        "meter_readings": _failed_checks_sql(
            "meter_readings", _METER_CHECKS | _VALUE_CHECKS
        ),
        "scoring_requests": _failed_checks_sql("scoring_requests", _METER_CHECKS),
        "training_weather": _failed_checks_sql(
            "training_weather", _build_key_checks(SITE_HOUR_KEY)
        ),
        "scoring_weather": _failed_checks_sql(
            "scoring_weather", _build_key_checks(SITE_HOUR_KEY)
        ),
    }
)

METER_CLASS_COUNTS = """
    SELECT meter, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
           (row_number() OVER (ORDER BY count(*) DESC, meter))::INT AS size_rank
    FROM meter_readings WHERE meter IS NOT NULL GROUP BY meter"""

ROW_FUNNEL = f"""
    WITH valid AS ({VALID_READINGS}), kept AS ({TRIMMED_READINGS}),
    counted AS (
        SELECT code::INT AS meter,
               (SELECT count(*) FROM meter_readings r WHERE r.meter = code) AS raw_rows,
               (SELECT count(*) FROM valid r WHERE r.meter = code) AS valid_rows,
               (SELECT count(*) FROM kept r WHERE r.meter = code) AS kept_rows,
               (SELECT coalesce(sum(meter_reading), 0) FROM valid r WHERE r.meter = code)
                   AS valid_energy,
               (SELECT coalesce(sum(meter_reading), 0) FROM kept r WHERE r.meter = code)
                   AS kept_energy
        FROM range(4) codes(code))
    SELECT *, IF(kept_rows = 0, 0, min(nullif(kept_rows, 0)) OVER ()) AS undersampled_rows,
           IF(kept_rows = 0, 0, max(kept_rows) OVER ()) AS oversampled_rows
    FROM counted"""

_HOURLY_READINGS = f"""
    SELECT building_id, meter, date_trunc('hour', timestamp) AS hour_start,
           max_by(meter_reading, row_id) AS meter_reading
    FROM ({VALID_READINGS}) GROUP BY ALL"""

METER_OUTAGES = f"""
    WITH hourly AS ({_HOURLY_READINGS})
    SELECT earlier.building_id, earlier.meter, earlier.hour_start + INTERVAL 1 HOUR AS first_hour,
           later.hour_start - INTERVAL 1 HOUR AS last_hour,
           date_diff('hour', earlier.hour_start, later.hour_start) - 1 AS hours
    FROM hourly earlier ASOF JOIN hourly later
      ON earlier.building_id = later.building_id AND earlier.meter = later.meter
     AND earlier.hour_start < later.hour_start
    WHERE hours >= 6"""

STUCK_RUNS = f"""
    SELECT building_id, meter, meter_reading, min(hour_start) AS first_hour,
           max(hour_start) AS last_hour, count(*) AS hours
    FROM (SELECT *, hour_start - to_hours(row_number() OVER same_value) AS stretch FROM ({_HOURLY_READINGS})
          WINDOW same_value AS (PARTITION BY building_id, meter, meter_reading ORDER BY hour_start))
    GROUP BY building_id, meter, meter_reading, stretch HAVING count(*) >= 6"""

WEATHER_COVERAGE = f"""
    SELECT b.site_id, date_trunc('month', r.timestamp)::DATE AS month_start,
           count(*) AS reading_count,
           count(*) FILTER (w.row_id IS NULL) AS no_weather,
           count(w.row_id) FILTER ({format_each("{0} IS NULL", WEATHER_MEASURES, " OR ")}) AS partial_weather,
           count(*) FILTER ({format_each("{0} IS NOT NULL", WEATHER_MEASURES, " AND ")}) AS full_weather
    FROM meter_readings r
    LEFT JOIN buildings b ON b.building_id = r.building_id
    LEFT JOIN ({latest_weather_sql(TRAINING_WEATHER)}) w
           ON w.site_id = b.site_id AND w.timestamp = r.timestamp
    WHERE r.building_id IS NOT NULL AND r.timestamp IS NOT NULL
    GROUP BY ALL"""

_CATEGORIES = """
    SELECT building_id, unnest(['site_id', 'primary_use', 'meter']) AS column_name,
           unnest([site_id::VARCHAR, primary_use, meter::VARCHAR]) AS category
    FROM ({}) LEFT JOIN buildings USING (building_id)
    WHERE building_id IS NOT NULL AND timestamp IS NOT NULL"""

UNSEEN_CATEGORIES = f"""
    SELECT column_name, category, count(*) AS request_count,
           count(DISTINCT building_id) AS building_count
    FROM ({_CATEGORIES.format(_TABLES["scoring_requests"])}) requested
    ANTI JOIN ({_CATEGORIES.format(TRIMMED_READINGS)}) seen USING (column_name, category)
    WHERE category IS NOT NULL
    GROUP BY column_name, category"""

_TRAINING_STATS = _aggregate_per_column_sql(
    ENRICHED_TRIMMED_READINGS,
    NUMERIC_FEATURES,
    train_missing="avg(({0} IS NULL)::INT)",
    train_mean="avg({0})",
    train_stddev="stddev_samp({0})",
    distinct_values="count(DISTINCT {0})",
)
_SCORING_STATS = _aggregate_per_column_sql(
    ENRICHED_REQUESTS,
    NUMERIC_FEATURES,
    scoring_missing="avg(({0} IS NULL)::INT)",
    scoring_mean="avg({0})",
)

FEATURE_DRIFT = f"""
    SELECT column_name AS feature, train_missing, scoring_missing, train_mean, train_stddev,
           scoring_mean,
           IF(distinct_values > 1, (scoring_mean - train_mean) / train_stddev, NULL) AS mean_shift
    FROM ({_TRAINING_STATS}) JOIN ({_SCORING_STATS}) USING (column_name)"""
