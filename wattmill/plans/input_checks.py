"""Validate the keys, codes and values that training and scoring implicitly depend on."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from wattmill.functions.columns import all_not_null
from wattmill.operators.joins import lookup_join
from wattmill.operators.reshaping import union_with_source
from wattmill.plans.preparation import has_reading_value, with_building_details
from wattmill.schema import METER_CODES, METER_HOUR_KEY, SITE_HOUR_KEY
from wattmill.session import run_concurrently
from wattmill.sources.run import Run
from wattmill.sources.workspace import create_small_table


@dataclass(frozen=True)
class TableChecks:
    """A source table, a copy annotated with helper columns, and the failure condition of each check."""

    table: DataFrame
    annotated: DataFrame
    failures: Mapping[str, Column]
    id_column: str = "row_id"

    def failing_rows(self) -> DataFrame:
        """Return one ``(check_name, id)`` row for each check that an input row fails."""
        failed_checks = array(
            *(when(condition, name) for name, condition in self.failures.items())
        )
        exploded = self.annotated.select(
            explode(failed_checks).alias("check_name"), col(self.id_column).alias("id")
        )
        return exploded.filter("check_name IS NOT NULL")


def define_building_checks(buildings: DataFrame) -> TableChecks:
    """Define checks that each building has a site (needed for the weather join) and a positive floor area."""
    failures = {
        "null_site": isnull("site_id"),
        "bad_area": zeroifnull("square_feet") <= 0,
    }
    return TableChecks(buildings, buildings, failures, "building_id")


def define_weather_checks(weather: DataFrame) -> TableChecks:
    """Define checks that weather rows are unique per site and timestamp, and aligned to the hour."""
    return _define_key_checks(weather, SITE_HOUR_KEY)


def define_meter_checks(df: DataFrame, buildings: DataFrame) -> TableChecks:
    """Define checks that readings or requests have one row per known building, meter type and whole hour."""
    key_checks = _define_key_checks(df, METER_HOUR_KEY)
    annotated = with_building_details(
        key_checks.annotated, buildings.withColumn("known", lit(True)), "known"
    )
    failures = {
        **key_checks.failures,
        "bad_meter": ~col("meter").isin(*METER_CODES),
        "unknown_building": isnotnull("building_id") & isnull("known"),
    }
    if "meter_reading" in df.columns:
        failures |= {
            "missing_value": ~has_reading_value(),
            "negative_value": col("meter_reading") < 0,
        }
    return TableChecks(df, annotated, failures)


def run_checks(checks: Mapping[str, TableChecks], run: Run) -> DataFrame:
    """Write the IDs of failing rows to ``failed_rows`` and return failure counts per table and check."""

    def count_failures() -> dict[tuple[str, str], int]:
        failed_rows = union_with_source(
            {name: table_checks.failing_rows() for name, table_checks in checks.items()}
        )
        counts = (
            run.write_table("failed_rows", failed_rows)
            .groupBy("table_name", "check_name")
            .count()
        )
        return {(table, check): count for table, check, count in counts.collect()}

    def count_rows() -> dict[str, int]:
        counts = {
            name: table_checks.table.groupBy().count()
            for name, table_checks in checks.items()
        }
        return dict(union_with_source(counts).collect())

    failure_counts, row_counts = run_concurrently(run.spark, count_failures, count_rows)
    return create_small_table(
        run.spark,
        [
            (table, check, failure_counts.get((table, check), 0), row_counts[table])
            for table, table_checks in checks.items()
            for check in table_checks.failures
        ],
        "table_name string, check_name string, failed_rows bigint, total_rows bigint",
    )


def _define_key_checks(df: DataFrame, key_columns: Sequence[str]) -> TableChecks:
    key_counts = df.groupBy(*key_columns).agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("count")
    )
    duplicate_keys = key_counts.filter("count > 1").drop("count")
    failures = {
        "null_key": ~all_not_null(key_columns),
        "repeated_key": col("row_id") > col("first_id"),
        "off_hour": expr(
            "minute(timestamp) != 0 OR extract(SECOND FROM timestamp) != 0"
        ),
    }
    return TableChecks(df, lookup_join(df, duplicate_keys, key_columns), failures)
