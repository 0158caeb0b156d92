"""Clean and join readings, buildings and weather. Shared by training, scoring and most reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, isnotnull

from wattmill.functions.calendar import calendar_columns
from wattmill.functions.columns import all_not_null
from wattmill.operators.cooccurrence import with_cooccurrence_counts
from wattmill.operators.imputation import RowSelector, FillLevel, Imputation
from wattmill.operators.joins import get_latest_per_key, lookup_join
from wattmill.operators.outliers import trim_by_stddev
from wattmill.operators.reshaping import replace_nan_with_null
from wattmill.schema import (
    BUILDING_HOUR_KEY,
    CALENDAR_FEATURES,
    METER_CODES,
    METER_COUNT_COLUMNS,
    SITE_HOUR_KEY,
    WEATHER_MEASURES,
)
from wattmill.session import run_concurrently
from wattmill.sources.run import Run
from wattmill.sources.tables import Inputs
from wattmill.sources.workspace import materialized

BUILDING_DETAILS = ("site_id", "primary_use", "square_feet", "year_built")
METER_CODE_BY_COUNT_COLUMN = dict(zip(METER_COUNT_COLUMNS, METER_CODES))

YEAR_BUILT_FILLS = (
    FillLevel("group_median", "median", ("site_id", "primary_use")),
    FillLevel("global_median", "median"),
)
# The date determines the month, but listing both makes the day keys a superset of the month keys, saving a join.
WEATHER_FILLS = (
    FillLevel("day_mean", "mean", ("site_id", "month", "date")),
    FillLevel("month_mean", "mean", ("site_id", "month")),
    FillLevel(
        "global_median",
        "median",
        columns=("cloud_coverage", "precip_depth_1_hr", "sea_level_pressure"),
        recurring=True,
    ),
)


def build_year_built_imputation(buildings: DataFrame) -> Imputation:
    """Build the imputation for ``year_built``. The floor count is dropped because it is mostly null."""
    building_details = buildings.select("building_id", *BUILDING_DETAILS)
    return Imputation(building_details, ["year_built"], YEAR_BUILT_FILLS)


def build_weather_imputation(weather: DataFrame) -> Imputation:
    """Build the imputation for missing weather values. Monthly means pool the same month across years."""
    return Imputation(
        weather.withColumns(calendar_columns()), WEATHER_MEASURES, WEATHER_FILLS
    )


def prepare_buildings(buildings: DataFrame, run: Run | None = None) -> DataFrame:
    """Impute ``year_built`` with the median per site and primary use, falling back to the global median."""
    return _apply_imputation(build_year_built_imputation(buildings), run, "buildings")


def prepare_weather(
    weather: DataFrame,
    run: Run | None = None,
    name: str = "weather",
    choose: RowSelector | None = None,
) -> DataFrame:
    """Add calendar columns and impute missing weather values from daily, monthly, then global statistics.

    ``choose`` selects the rows to keep for each site and day. Excluded rows still contribute to the statistics.
    """
    return _apply_imputation(build_weather_imputation(weather), run, name, choose)


def prepare_readings(
    readings: DataFrame,
    batch: Sequence[str] = (),
    tasks: int | None = None,
    few_kept: bool = False,
    row_bound: int | None = None,
) -> DataFrame:
    """Add to each reading or request the row count per meter type for its building and hour.

    Rows with a null building or timestamp are dropped. ``batch`` lists additional grouping columns.
    ``tasks`` sets the number of output partitions; by default Spark chooses it.
    ``few_kept`` is an optimization hint that a downstream filter will drop most rows.
    ``row_bound`` is an upper bound on the row count per building and hour, if known.
    """
    df = replace_nan_with_null(readings)
    group_keys = [*batch, *BUILDING_HOUR_KEY]
    return with_cooccurrence_counts(
        df,
        group_keys,
        "meter",
        METER_CODE_BY_COUNT_COLUMN,
        tasks=tasks,
        few_kept=few_kept,
        row_bound=row_bound,
    )


def is_valid_meter_hour() -> Column:
    """Return a predicate for rows with a non-null building and timestamp and one of the four meter types."""
    return all_not_null(BUILDING_HOUR_KEY) & col("meter").isin(*METER_CODES)


def has_reading_value() -> Column:
    """Return a predicate for rows whose ``meter_reading`` is neither null nor NaN."""
    return isnotnull("meter_reading") & ~isnan("meter_reading")


def valid_readings(readings: DataFrame) -> DataFrame:
    """Filter to readings with a valid key and a non-missing value."""
    return readings.filter(is_valid_meter_hour() & has_reading_value())


def trim_outliers(readings: DataFrame) -> DataFrame:
    """Keep valid readings within one standard deviation of the mean, computed across all meters."""
    return trim_by_stddev(valid_readings(readings), "meter_reading")


def with_building_details(
    rows: DataFrame, buildings: DataFrame, *columns: str
) -> DataFrame:
    """Left join the given building columns on ``building_id``; they are null for unknown buildings."""
    return lookup_join(rows, buildings.select("building_id", *columns), ["building_id"])


def current_weather(
    weather: DataFrame, partitioned_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest weather record for each site and hour, dropping rows with null keys."""
    return get_latest_per_key(
        weather.filter(all_not_null(SITE_HOUR_KEY)),
        SITE_HOUR_KEY,
        partitioned_by=partitioned_by,
    )


@dataclass(frozen=True)
class Dimensions:
    """The building and weather dimension tables, materialized once for reuse across joins.

    Missing values are imputed before the join, so buildings or hours with many readings do not bias
    the imputation statistics.
    """

    buildings: DataFrame
    weather: DataFrame

    @classmethod
    def prepare(
        cls,
        buildings: DataFrame,
        weather: DataFrame,
        run: Run | None = None,
        by_day: bool = False,
    ) -> "Dimensions":
        """Impute both tables concurrently, recording their missing-value counts in ``run`` if given.

        ``by_day`` shuffles all weather records once, by site and day, for both deduplication and imputation.
        Otherwise rows with missing values are shuffled for imputation, and then all rows for deduplication.
        """

        def prepare_hourly_weather() -> DataFrame:
            columns = (*SITE_HOUR_KEY, *WEATHER_MEASURES)
            calendar = calendar_columns()
            if by_day:
                latest = prepare_weather(weather, run, choose=current_weather)
            else:
                latest = current_weather(
                    prepare_weather(weather, run).select("row_id", *columns)
                )
            return latest.select(
                *columns, *(calendar[name].alias(name) for name in CALENDAR_FEATURES)
            )

        return cls(
            *run_concurrently(
                buildings.sparkSession,
                lambda: materialized(prepare_buildings(buildings, run)),
                lambda: materialized(prepare_hourly_weather()),
            )
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left join building details and hourly weather, preserving the row count.

        Calendar columns come from the weather table, so they are null for hours with no weather record.
        """
        return lookup_join(
            lookup_join(rows, self.buildings, ["building_id"]),
            self.weather,
            SITE_HOUR_KEY,
        )


def enrich(
    inputs: Inputs,
    choose: Callable[[DataFrame], DataFrame] = lambda readings: readings,
    run: Run | None = None,
    few_kept: bool = False,
    by_day: bool = False,
) -> DataFrame:
    """Enrich readings or requests with meter counts, building details and imputed weather.

    ``choose`` selects rows after the meter counts are computed and before the joins, so excluded rows
    are counted but never joined. ``few_kept`` is a hint that it filters out most rows.
    See :meth:`Dimensions.prepare` for ``by_day``.
    """
    selected_df, dimensions = run_concurrently(
        inputs.spark,
        lambda: choose(prepare_readings(inputs.readings, few_kept=few_kept)),
        lambda: Dimensions.prepare(inputs.buildings, inputs.weather, run, by_day),
    )
    return dimensions.attach(selected_df)


def _apply_imputation(
    imputation: Imputation,
    run: Run | None,
    name: str,
    choose: RowSelector | None = None,
) -> DataFrame:
    if run:
        run.record_rows(f"{name}_fills", imputation.missing_by_stage())
    return imputation.filled(choose=choose)
