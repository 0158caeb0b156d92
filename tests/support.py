"""Helpers to build small tables and to compare results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wattmill.sources.tables import TABLE_SCHEMAS
from wattmill.sources.workspace import create_small_table

NAN = float("nan")
START = datetime(2024, 1, 1)


def timestamp_at(hours):
    """Return the timestamp ``hours`` hours after the start of 2024."""
    return START + timedelta(hours=hours)


def table(spark, schema, records):
    """Create a DataFrame from the records; ``schema`` is a DDL string or a StructType."""
    return create_small_table(spark, records, schema)


def write_parquet(path, schema, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    pq.write_table(pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), path)


def write_tables(data_dir, **records_by_table):
    """Write every input table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            Path(data_dir, f"{name}.parquet"), schema, records_by_table.get(name, [])
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def assert_matches_sql(result_df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or record lists are equal, ignoring row order and floating-point rounding."""
    actual, expected = (
        sorted(_collect_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def r_squared(pairs):
    """Compute R-squared from (actual, predicted) pairs."""
    mean = sum(actual for actual, _ in pairs) / len(pairs)
    residual_sum_squares = sum((actual - predicted) ** 2 for actual, predicted in pairs)
    return 1 - residual_sum_squares / sum((actual - mean) ** 2 for actual, _ in pairs)


def get_executed_plan(df):
    """Execute the DataFrame and return the final physical plan from adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _collect_tuples(rows):
    return [
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    ]


def _sort_key(record):
    non_float_reprs = [repr(value) for value in record if not isinstance(value, float)]
    return non_float_reprs, [
        float(f"{value:.6g}") for value in record if isinstance(value, float)
    ]


def _is_close(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return type(ours) is type(theirs) and ours == theirs
