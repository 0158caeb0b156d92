"""Independent DuckDB SQL reference implementations of ``queries.preparation``."""

from collections.abc import Iterable

from wattmill.schema import METER_CODES, NUMERIC_FEATURES, WEATHER_MEASURES


def format_each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in a SQL template and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


_NAN_TO_NULL_TEMPLATE = "IF(isnan({0}), NULL, {0}) AS {0}"

READINGS = f"SELECT * REPLACE ({_NAN_TO_NULL_TEMPLATE.format('meter_reading')}) FROM meter_readings"
BUILDINGS = f"SELECT * REPLACE ({format_each(_NAN_TO_NULL_TEMPLATE, ['year_built', 'floor_count'])}) FROM buildings"
TRAINING_WEATHER = f"SELECT * REPLACE ({format_each(_NAN_TO_NULL_TEMPLATE, WEATHER_MEASURES)}) FROM training_weather"
SCORING_WEATHER = f"SELECT * REPLACE ({format_each(_NAN_TO_NULL_TEMPLATE, WEATHER_MEASURES)}) FROM scoring_weather"

_CALENDAR_EXPRS = """
    timestamp::DATE AS date, strftime(timestamp, '%H:%M:%S') AS time,
    hour(timestamp)::INT AS hour, month(timestamp)::INT AS month,
    dayofyear(timestamp)::INT AS dayofyear, (isodow(timestamp) - 1)::INT AS dayofweek"""

CALENDAR_FEATURES = f"SELECT row_id, timestamp, {_CALENDAR_EXPRS} FROM meter_readings"

VALID_READINGS = f"""
    SELECT * FROM ({READINGS})
    WHERE building_id IS NOT NULL AND timestamp IS NOT NULL
      AND meter BETWEEN 0 AND 3 AND meter_reading IS NOT NULL"""

TRIMMED_READINGS = f"""
    WITH valid AS ({VALID_READINGS})
    SELECT * FROM valid
    WHERE abs(meter_reading - (SELECT avg(meter_reading) FROM valid))
          < (SELECT stddev_samp(meter_reading) FROM valid)
      AND (SELECT count(DISTINCT meter_reading) FROM valid) > 1"""

READINGS_IN_KWH = f"""
    SELECT row_id, building_id, meter, timestamp,
           meter_reading * IF(site_id = 0 AND meter = 0, 0.2931::DOUBLE, 1) AS meter_reading,
           site_id, coalesce(site_id = 0 AND meter = 0, false) AS was_scaled
    FROM ({READINGS}) LEFT JOIN buildings USING (building_id)"""

BUILDINGS_FILLED_BY_GROUP = f"""
    SELECT building_id, site_id, primary_use, square_feet,
           coalesce(year_built, CASE WHEN site_id IS NOT NULL AND primary_use IS NOT NULL
               THEN median(year_built) OVER (PARTITION BY site_id, primary_use) END) AS year_built
    FROM ({BUILDINGS})"""

PREPARED_BUILDINGS = f"""
    SELECT * REPLACE (coalesce(year_built, median(year_built) OVER ()) AS year_built)
    FROM ({BUILDINGS_FILLED_BY_GROUP})"""


def build_weather_stage_queries(weather_sql: str) -> dict[str, str]:
    """Build SQL for the weather with calendar columns, before and after each imputation stage."""
    mean_fills = format_each(
        "coalesce({0}, CASE WHEN site_id IS NOT NULL AND timestamp IS NOT NULL"
        " THEN avg({0}) OVER peers END) AS {0}",
        WEATHER_MEASURES,
    )
    median_fills = format_each(
        "coalesce({0}, median({0}) OVER ()) AS {0}",
        ["cloud_coverage", "precip_depth_1_hr", "sea_level_pressure"],
    )
    raw_sql = f"SELECT *, {_CALENDAR_EXPRS} FROM ({weather_sql})"
    mean_fill_template = (
        "SELECT * REPLACE ({}) FROM ({}) WINDOW peers AS (PARTITION BY site_id, {})"
    )
    day_mean_sql = mean_fill_template.format(mean_fills, raw_sql, "date")
    month_mean_sql = mean_fill_template.format(mean_fills, day_mean_sql, "month")
    global_median_sql = f"SELECT * REPLACE ({median_fills}) FROM ({month_mean_sql})"
    return {
        "raw": raw_sql,
        "day_mean": day_mean_sql,
        "month_mean": month_mean_sql,
        "global_median": global_median_sql,
    }


def latest_weather_sql(weather_sql: str) -> str:
    """Build SQL that deduplicates weather, keeping the highest ``row_id`` per site and timestamp."""
    return f"""
        SELECT * FROM ({weather_sql})
        QUALIFY row_id = max(row_id) OVER (PARTITION BY site_id, timestamp)"""


def _meter_counts_sql(source_sql: str) -> str:
    count_exprs = format_each(
        "count(*) FILTER (meter = {0}) OVER peers AS has_meter_{0}", METER_CODES
    )
    return f"""
        SELECT *, {count_exprs} FROM ({source_sql})
        WHERE building_id IS NOT NULL AND timestamp IS NOT NULL
        WINDOW peers AS (PARTITION BY building_id, timestamp)"""


def _enrich_sql(source_sql: str, weather_sql: str) -> str:
    return f"""
        SELECT r.*, b.* EXCLUDE (building_id), w.* EXCLUDE (row_id, site_id, timestamp, date, time)
        FROM ({_meter_counts_sql(source_sql)}) r
        LEFT JOIN ({PREPARED_BUILDINGS}) b ON b.building_id = r.building_id
        LEFT JOIN ({latest_weather_sql(build_weather_stage_queries(weather_sql)["global_median"])}) w
               ON w.site_id = b.site_id AND w.timestamp = r.timestamp"""


PREPARED_WEATHER = f"""
    SELECT 'training_weather' AS table_name, *
    FROM ({build_weather_stage_queries(TRAINING_WEATHER)["global_median"]})
    UNION ALL
    SELECT 'scoring_weather', * FROM ({build_weather_stage_queries(SCORING_WEATHER)["global_median"]})"""

PREPARED_READINGS = _meter_counts_sql(READINGS)
ENRICHED_READINGS = _enrich_sql(READINGS, TRAINING_WEATHER)
ENRICHED_REQUESTS = _enrich_sql("SELECT * FROM scoring_requests", SCORING_WEATHER)

ENRICHED_TRIMMED_READINGS = f"""
    SELECT * FROM ({ENRICHED_READINGS}) WHERE row_id IN (SELECT row_id FROM ({TRIMMED_READINGS}))"""

_INDICATOR_NAMES = """
    [name FOR name IN ['site_id_' || site_id, 'primary_use_' || primary_use,
                       CASE WHEN meter BETWEEN 0 AND 3 THEN 'meter_' || meter || '_ind' END]
     IF name IS NOT NULL]"""

SCORING_FEATURES = f"""
    SELECT row_id, {format_each("{0}", NUMERIC_FEATURES)}, {_INDICATOR_NAMES} AS indicator_names
    FROM ({ENRICHED_REQUESTS})"""

FEATURE_DEFAULTS = f"""
    WITH kept AS MATERIALIZED (
        SELECT *, {_INDICATOR_NAMES} AS names FROM ({ENRICHED_TRIMMED_READINGS})),
    lists AS (
        SELECT [{format_each("'{0}'", NUMERIC_FEATURES)}]
               || ['site_id_' || site FOR site IN list_sort(list_distinct(coalesce(list(site_id), [])))]
               || ['primary_use_' || used
                   FOR used IN list_sort(list_distinct(coalesce(list(primary_use), [])))]
               || [{format_each("'meter_{0}_ind'", METER_CODES)}] AS features,
               [{format_each("median({0}::DOUBLE)", NUMERIC_FEATURES)}] AS medians
        FROM kept),
    features AS (
        SELECT generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS feature,
               unnest(medians) AS numeric_median
        FROM lists)
    SELECT feature_no, feature,
           IF(feature_no <= {len(NUMERIC_FEATURES)}, numeric_median,
              (SELECT median(list_contains(names, feature)::DOUBLE) FROM kept)) AS default_value
    FROM features"""

_COALESCE_DEFAULT_TEMPLATE = "coalesce({0}, (SELECT default_value FROM saved WHERE feature = '{0}'))::DOUBLE AS {0}"

CONFORMED_SCORING_FEATURES = f"""
    WITH saved AS MATERIALIZED ({FEATURE_DEFAULTS})
    SELECT row_id, {format_each(_COALESCE_DEFAULT_TEMPLATE, NUMERIC_FEATURES)},
           [list_contains(indicator_names, name)::INT FOR name IN known] AS indicators
    FROM (SELECT *, (SELECT list(feature ORDER BY feature_no) FROM saved
                     WHERE feature_no > {len(NUMERIC_FEATURES)}) AS known
          FROM ({SCORING_FEATURES}))"""

ONE_HOT_BUILDINGS = """
    WITH levels AS (
        SELECT DISTINCT site_id, NULL AS primary_use FROM buildings WHERE site_id IS NOT NULL
        UNION ALL
        SELECT DISTINCT NULL, primary_use FROM buildings WHERE primary_use IS NOT NULL),
    numbered AS (
        SELECT *, (row_number() OVER (ORDER BY site_id NULLS LAST, primary_use))::INT AS place,
               coalesce('site_id_' || site_id, 'primary_use_' || primary_use) AS name
        FROM levels)
    SELECT b.building_id, b.site_id, b.primary_use,
           (SELECT count(*) FROM numbered)::INT AS indicator_count,
           [x FOR x IN [s.place, u.place] IF x IS NOT NULL] AS set_positions,
           [x FOR x IN [s.name, u.name] IF x IS NOT NULL] AS set_names
    FROM buildings b
    LEFT JOIN numbered s ON s.site_id = b.site_id
    LEFT JOIN numbered u ON u.primary_use = b.primary_use"""

SPIKE_TRIM_PASSES = f"""
    WITH RECURSIVE entering AS (
        SELECT meter, meter_reading AS value, 1 AS round_no FROM ({VALID_READINGS})
        UNION ALL
        SELECT meter, value, round_no + 1
        FROM (SELECT *, min(value) OVER peers < max(value) OVER peers
                        AND abs(value - avg(value) OVER peers) >= 5 * stddev_samp(value) OVER peers
                        AS is_spike
              FROM entering WHERE round_no <= 20 WINDOW peers AS (PARTITION BY meter))
        QUALIFY NOT is_spike AND bool_or(is_spike) OVER (PARTITION BY meter))
    SELECT meter, round_no, count(*) AS row_count, avg(value) AS mean_value,
           stddev_samp(value) AS stddev_value,
           coalesce(count(*) - lead(count(*)) OVER (PARTITION BY meter ORDER BY round_no), 0)
               AS removed_rows
    FROM entering GROUP BY meter, round_no QUALIFY round_no <= 20"""
