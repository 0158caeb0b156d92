"""Independent DuckDB reference SQL for ``queries.ingestion``."""

from wattmill.schema import WEATHER_MEASURES

_TYPE_PATTERNS = {
    "BIGINT": r"[+-]?\d+",
    "INT": r"[+-]?\d+",
    "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "TIMESTAMP": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "VARCHAR": r"(?s).+",
}

_FILES = r"""
    SELECT file_id, kind,
           [[IF(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
             FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
            FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS lines
    FROM (SELECT DISTINCT file_id, kind, content FROM csv_files)"""

_RECORDS = f"SELECT file_id, kind, lines[1] AS header, unnest(lines[2:]) AS fields FROM ({_FILES})"


def _value(expr: str, sql_type: str) -> str:
    return f"IF(regexp_full_match({expr}, '{_TYPE_PATTERNS[sql_type]}'), TRY_CAST({expr} AS {sql_type}), NULL)"


def _typed(kind: str, **columns: str) -> str:
    """Build a query that parses files of the given ``kind`` into typed columns and an ``is_readable`` flag."""
    select_exprs = []
    checks = ["len(fields) = len(header)"]
    for name, sql_type in columns.items():
        field_expr = f"coalesce(fields[list_position(header, '{name}')], '')"
        select_exprs.append(f"{_value(field_expr, sql_type)} AS {name}")
        checks.append(
            f"({field_expr} = '' OR {_value(field_expr, sql_type)} IS NOT NULL)"
        )
    return f"""
        SELECT file_id, {", ".join(select_exprs)}, {" AND ".join(checks)} AS is_readable
        FROM ({_RECORDS}) WHERE kind = '{kind}'"""


_READINGS = _typed(
    "readings",
    building_id="BIGINT",
    meter="INT",
    timestamp="TIMESTAMP",
    meter_reading="DOUBLE",
)
_WEATHER = _typed(
    "weather",
    site_id="BIGINT",
    timestamp="TIMESTAMP",
    **dict.fromkeys(WEATHER_MEASURES, "DOUBLE"),
)
_BUILDINGS = _typed(
    "buildings",
    building_id="BIGINT",
    site_id="BIGINT",
    primary_use="VARCHAR",
    square_feet="BIGINT",
    year_built="DOUBLE",
    floor_count="DOUBLE",
)

# Omits row_id because its values are an implementation detail of the loader.
LOADED_READINGS = f"SELECT * EXCLUDE (is_readable) FROM ({_READINGS}) WHERE is_readable"

LOADED_WEATHER = f"SELECT * EXCLUDE (is_readable) FROM ({_WEATHER}) WHERE is_readable"

LOADED_BUILDINGS = f"""
    SELECT * EXCLUDE (is_readable) FROM ({_BUILDINGS})
    WHERE is_readable AND building_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY building_id) = 1"""

LOAD_LOG = f"""
    SELECT file_id, count(*) FILTER (is_readable) AS loaded_rows,
           count(*) FILTER (NOT is_readable) AS quarantined_rows,
           count(meter_reading) FILTER (is_readable) AS labelled_rows,
           min(timestamp) FILTER (is_readable) AS first_timestamp,
           max(timestamp) FILTER (is_readable) AS last_timestamp
    FROM (SELECT DISTINCT file_id FROM csv_files WHERE kind = 'readings')
    LEFT JOIN ({_READINGS}) USING (file_id)
    GROUP BY file_id"""

INFERRED_SCHEMAS = f"""
    WITH headers AS (
        SELECT file_id, generate_subscripts(lines[1], 1)::INT AS column_no,
               unnest(lines[1]) AS column_name
        FROM ({_FILES})),
    cells AS (
        SELECT file_id, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS cell
        FROM ({_RECORDS}) WHERE len(fields) = len(header))
    SELECT file_id, column_no, column_name, count(*) FILTER (cell <> '') AS value_count,
           count(*) FILTER (cell = '') AS empty_count,
           CASE WHEN count(cell) = 0 THEN 'string'
                WHEN column_name = 'timestamp'
                 AND bool_and(cell = '' OR {_value("cell", "TIMESTAMP")} IS NOT NULL) THEN 'timestamp'
                WHEN bool_and({_value("cell", "BIGINT")} IS NOT NULL) THEN 'bigint'
                WHEN bool_and(cell = '' OR {_value("cell", "DOUBLE")} IS NOT NULL) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM headers LEFT JOIN cells USING (file_id, column_no)
    GROUP BY file_id, column_no, column_name"""
