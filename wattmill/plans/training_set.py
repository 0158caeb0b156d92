"""Build the training set from raw readings: trim outliers, transform the label and balance the classes."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p

from wattmill.functions.columns import named
from wattmill.functions.units import to_kwh
from wattmill.ml.features import (
    LEARNED_CATEGORIES,
    METER_CATEGORY,
    list_features,
    with_indicators,
)
from wattmill.ml.labels import LabelTransform
from wattmill.operators.encoding import CategoryIndex, learn_categories, one_hot_encode
from wattmill.operators.outliers import trim_by_stddev
from wattmill.operators.sampling import (
    count_rows_by_class,
    explode_copies,
    undersample,
    with_copy_counts,
)
from wattmill.plans.preparation import enrich, valid_readings, with_building_details
from wattmill.schema import KBTU_SITE, NUMERIC_FEATURES
from wattmill.sources.run import Run
from wattmill.sources.tables import Inputs
from wattmill.sources.workspace import materialized


class Balancing(StrEnum):
    """The resampling strategy used to balance the meter types."""

    UNDERSAMPLE = "undersample"
    OVERSAMPLE = "oversample"
    NONE = "none"


@dataclass(frozen=True)
class TrainingOptions:
    """Preprocessing options for building the training set."""

    log_label: bool = False
    fix_units: bool = False
    balancing: Balancing = Balancing.UNDERSAMPLE

    @property
    def scale(self) -> LabelTransform:
        """The label transform that must be inverted at scoring time."""
        return LabelTransform(self.log_label, self.fix_units)


def with_label(
    readings: DataFrame, energy_column: str = "meter_reading", log: bool = False
) -> DataFrame:
    """Add the ``label`` column. With ``log``, apply ``log1p`` and drop values <= -1, where it is undefined."""
    if log:
        return readings.filter(col(energy_column) > -1).withColumn(
            "label", log1p(energy_column)
        )
    return readings.withColumn("label", col(energy_column))


def balance_meters(
    df: DataFrame, strategy: Balancing, run: Run | None = None
) -> DataFrame:
    """Resample the meter classes to equal size. Oversampling adds a ``copies`` count to each row."""
    strategy = Balancing(strategy)
    class_counts = None
    if run:
        class_counts = count_rows_by_class(df, "meter")
        run.record("meter_class_counts", class_counts)
    if strategy is Balancing.OVERSAMPLE:
        return with_copy_counts(df, "meter", sizes=class_counts)
    if strategy is Balancing.UNDERSAMPLE:
        return undersample(df, "meter", sizes=class_counts)
    return df


def get_balanced_row_key(df: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a row after balancing."""
    return [name for name in ("row_id", "copy_no") if name in df.columns]


def build_training_rows(
    inputs: Inputs, options: TrainingOptions = TrainingOptions(), run: Run | None = None
) -> DataFrame:
    """Return the enriched, outlier-trimmed and balanced readings with a ``label`` column.

    ``meter_reading`` keeps its raw value regardless of the label transform.
    """

    def select_training_rows(readings: DataFrame) -> DataFrame:
        valid_df = valid_readings(readings).withColumn("energy", col("meter_reading"))
        if options.fix_units:
            kbtu_buildings = inputs.buildings.filter(col("site_id") == KBTU_SITE)
            readings_with_site = with_building_details(
                valid_df, kbtu_buildings, "site_id"
            )
            valid_df = materialized(
                readings_with_site.withColumn("energy", to_kwh(col("energy"))).drop(
                    "site_id"
                )
            )
        labeled_df = with_label(
            trim_by_stddev(valid_df, "energy"), "energy", options.log_label
        )
        return balance_meters(labeled_df.drop("energy"), options.balancing, run)

    # Unit conversion materializes all valid readings and their meter counts before sampling, so the hint won't help.
    drops_most_rows = (
        options.balancing == Balancing.UNDERSAMPLE and not options.fix_units
    )
    return enrich(inputs, select_training_rows, run, drops_most_rows)


def write_training_matrix(
    inputs: Inputs,
    run: Run,
    options: TrainingOptions = TrainingOptions(),
    wide: bool = False,
) -> DataFrame:
    """Write the numeric ``features`` table and a ``feature_names`` table that records the feature order.

    One-hot indicators are stored in a single array column, or in one named column each with ``wide``.
    Rows are joined once and written once; oversampled copies are only exploded at write time.
    """
    df = build_training_rows(inputs, options, run)
    # Only building_id is selected, so Spark can prune the meter counts and the weather join.
    buildings = inputs.buildings.join(
        df.select("building_id").distinct(), "building_id"
    )
    category_index = CategoryIndex.learn(buildings, LEARNED_CATEGORIES)
    run.write_table("feature_names", list_features(category_index).drop("row_count"))

    if wide:
        categories = [
            *learn_categories(category_index.table, LEARNED_CATEGORIES),
            METER_CATEGORY,
        ]
        df = one_hot_encode(df, categories)
        indicator_columns = [name for category in categories for name in category.names]
    else:
        df = with_indicators(df, category_index)
        indicator_columns = ["indicators"]
    if "copies" in df.columns:
        df = explode_copies(df, run.recorded("meter_class_counts"))
    label = col("label").alias("log_reading" if options.log_label else "meter_reading")
    matrix = df.select(
        *get_balanced_row_key(df),
        label,
        *NUMERIC_FEATURES,
        *map(named, indicator_columns)
    )
    return run.write_table("features", matrix)
