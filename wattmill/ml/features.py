"""Model features: 17 numeric features, then one-hot indicators for site, building use and energy type.

Sites and uses are encoded by joining a lookup table, so their cardinality is not limited.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    posexplode,
    repeat,
    signum,
    when,
    zeroifnull,
)

from wattmill.functions.csv_fields import quote_field, split_fields, split_records
from wattmill.operators.encoding import (
    Category,
    CategoryIndex,
    indicator_name,
    one_hot_encode,
)
from wattmill.operators.medians import compute_column_medians
from wattmill.operators.reshaping import conform_to_defaults
from wattmill.schema import (
    CALENDAR_FEATURES,
    METER_CODES,
    NUMERIC_FEATURES,
    WEATHER_MEASURES,
)
from wattmill.session import run_concurrently
from wattmill.sources import filesystem
from wattmill.sources.workspace import create_small_table

LEARNED_CATEGORIES = ("site_id", "primary_use")
METER_CATEGORY = Category("meter", METER_CODES, suffix="_ind")
# Features present in every model, regardless of the training data.
FIXED_FEATURES = (*NUMERIC_FEATURES, *METER_CATEGORY.names)
# Hourly features are constant per site and hour; the other fixed features are mostly constant per meter.
_HOURLY_FEATURES = (*WEATHER_MEASURES, *CALENDAR_FEATURES)
_REPEATED_FEATURE_GROUPS = _HOURLY_FEATURES, tuple(
    name for name in FIXED_FEATURES if name not in _HOURLY_FEATURES
)
# One expression per vector element is faster than concatenating arrays, but grows the query plan with each feature.
MAX_LISTED_FEATURES = 80
_FLOAT_FEATURE_EXPRS = tuple(f"float(zeroifnull({name}))" for name in NUMERIC_FEATURES)


def list_features(index: CategoryIndex) -> DataFrame:
    """Return each ``feature`` with its 1-based ``feature_no``, plus ``row_count`` for sites and uses."""
    num_numeric = len(NUMERIC_FEATURES)
    num_levels = sum(index.sizes.values())
    fixed_rows = chain(
        enumerate(NUMERIC_FEATURES, 1),
        enumerate(METER_CATEGORY.names, num_numeric + num_levels + 1),
    )
    learned_df = index.table.select(
        (col("position") + num_numeric).alias("feature_no"),
        coalesce(*map(indicator_name, LEARNED_CATEGORIES)).alias("feature"),
        "row_count",
    )
    fixed_df = create_small_table(
        learned_df.sparkSession, fixed_rows, "feature_no int, feature string"
    )
    return learned_df.unionByName(fixed_df.coalesce(1), allowMissingColumns=True)


def with_indicators(
    rows: DataFrame,
    index: CategoryIndex,
    numbered: bool = False,
    skippable: bool = False,
) -> DataFrame:
    """Add the one-hot ``indicators`` array in feature order. Unseen categories encode as all zeros."""
    encoded_df = index.encode_densely(rows, numbered, skippable)
    return encoded_df.withColumn(
        "indicators", concat("indicators", METER_CATEGORY.indicators())
    )


@dataclass(frozen=True)
class FeatureSpace:
    """Feature state fitted in training and reused for scoring: the site and use index and feature defaults."""

    index: CategoryIndex
    fixed_defaults: Mapping[str, float | None]
    row_count: int

    @classmethod
    def learn(cls, rows: DataFrame, row_count: int | None = None) -> "FeatureSpace":
        """Fit the category index on enriched rows and use each feature's exact median as its default.

        Rows are weighted by the ``copies`` column, if present.
        """
        weight_col = "copies" if "copies" in rows.columns else None
        row_count = count_weighted_rows(rows) if row_count is None else row_count
        encoded_df = one_hot_encode(rows, [METER_CATEGORY])
        index, defaults = run_concurrently(
            rows.sparkSession,
            lambda: CategoryIndex.learn(rows, LEARNED_CATEGORIES, weight_col),
            lambda: compute_column_medians(
                encoded_df,
                FIXED_FEATURES,
                row_count,
                weight_col,
                _REPEATED_FEATURE_GROUPS,
            ),
        )
        return cls(index, defaults, row_count)

    @property
    def size(self) -> int:
        """The number of features."""
        return len(FIXED_FEATURES) + sum(self.index.sizes.values())

    @property
    def defaults(self) -> DataFrame:
        """A DataFrame of each feature's ``feature_no``, name and ``default_value``."""
        fixed_default = create_map(
            *map(lit, chain.from_iterable(self.fixed_defaults.items()))
        )[col("feature")]
        indicator_median = (signum(2 * col("row_count") - self.row_count) + 1) / 2
        default = coalesce(indicator_median, fixed_default).alias("default_value")
        return list_features(self.index).select("feature_no", "feature", default)

    def conform(
        self,
        rows: DataFrame,
        keep: Sequence[str],
        numbered: bool = False,
        skippable: bool = False,
    ) -> DataFrame:
        """Return the ``keep`` columns, the numeric features imputed with their defaults, and ``indicators``.

        Categories unseen in training encode as all zeros. ``numbered`` adds ``level_numbers`` for site and use.
        ``skippable`` lets Spark prune the lookup joins; use it if the result is often read without indicators.
        """
        keep = [*keep, "level_numbers"] if numbered else keep
        numeric_defaults = {
            name: self.fixed_defaults[name] for name in NUMERIC_FEATURES
        }
        encoded_df = with_indicators(rows, self.index, numbered, skippable)
        conformed_df = conform_to_defaults(
            encoded_df, numeric_defaults, [*keep, "indicators"]
        )
        return conformed_df.select(*keep, *numeric_defaults, "indicators")

    def vectors(
        self, rows: DataFrame, keep: Sequence[str], compact: bool = False
    ) -> DataFrame:
        """Return the ``keep`` columns and all features assembled into a ``features`` vector.

        Values are rounded to single precision, because the low-order bits of an imputed mean depend on
        summation order and must not change which branch of a tree a row takes. A feature that was
        entirely null in training defaults to 0.

        ``compact`` adds an equivalent fixed-width ``compact`` array: the numeric features, then the level
        index of each categorical feature. Its ``levels`` metadata holds the cardinality of each.
        """
        numeric_sql = ", ".join(f"double({expr})" for expr in _FLOAT_FEATURE_EXPRS)
        inline_features = self.size <= MAX_LISTED_FEATURES
        if inline_features:
            values = array(*map(self._value_at, range(self.size)))
        else:
            values = F.expr(
                f"concat(array({numeric_sql}), cast(indicators AS array<double>))"
            )
        feature_cols = [array_to_vector(values).alias("features")]
        if compact:
            learned_levels = (
                col("level_numbers")[i] for i in range(len(self.index.sizes))
            )
            levels = (
                level.cast("float")
                for level in [*learned_levels, METER_CATEGORY.level_number()]
            )
            compact_array = array(*map(F.expr, _FLOAT_FEATURE_EXPRS), *levels)
            feature_cols.append(
                compact_array.alias(
                    "compact",
                    metadata={"levels": [*self.index.sizes.values(), len(METER_CODES)]},
                )
            )
        passthrough_cols = list(dict.fromkeys([*keep, METER_CATEGORY.column]))
        conformed_df = self.conform(
            rows,
            passthrough_cols,
            numbered=compact or inline_features,
            skippable=compact,
        )
        return conformed_df.select(*keep, *feature_cols)

    def columns(
        self, rows: DataFrame, keep: Sequence[str], feature_indices: Mapping[str, int]
    ) -> DataFrame:
        """Return the ``keep`` columns and one named column per 0-based index into the :meth:`vectors` output."""
        conformed_df = self.conform(
            rows, list(dict.fromkeys([*keep, METER_CATEGORY.column])), numbered=True
        )
        return conformed_df.select(
            *keep,
            *(self._value_at(idx).alias(name) for name, idx in feature_indices.items()),
        )

    def _value_at(self, feature_idx: int) -> Column:
        if feature_idx < len(NUMERIC_FEATURES):
            return F.expr(f"double({_FLOAT_FEATURE_EXPRS[feature_idx]})")
        feature_idx -= len(NUMERIC_FEATURES)
        for category_idx, size in enumerate(self.index.sizes.values()):
            if feature_idx < size:
                return F.expr(
                    f"double(level_numbers[{category_idx}] <=> {feature_idx + 1})"
                )
            feature_idx -= size
        return F.expr(f"double({METER_CATEGORY.column} <=> {METER_CODES[feature_idx]})")


def count_weighted_rows(rows: DataFrame) -> int:
    """Return the row count, weighted by the ``copies`` column if present."""
    return (
        rows.agg(zeroifnull(F.sum("copies"))).first()[0]
        if "copies" in rows.columns
        else rows.count()
    )


def write_defaults(defaults_df: DataFrame, path: str) -> None:
    """Write the defaults as a single-row CSV file whose header lists the features in order.

    Feature names may differ only in case, which Spark's CSV writer rejects, so the fields are streamed instead.
    """
    name_and_value = array("feature", col("default_value").cast("string"))
    fields_df = defaults_df.select(
        "feature_no", posexplode(name_and_value).alias("line", "text")
    ).orderBy("line", "feature_no")
    separator = when(col("feature_no") > 1, ",").otherwise(repeat(lit("\r\n"), "line"))
    chunks = fields_df.select(
        concat(separator, quote_field(col("text")))
    ).toLocalIterator()
    filesystem.write_chunks(
        defaults_df.sparkSession,
        path,
        chain((chunk.encode() for (chunk,) in chunks), [b"\r\n"]),
    )


def read_defaults(spark: SparkSession, path: str) -> DataFrame:
    """Read a defaults file written by :func:`write_defaults`."""
    lines_df = spark.read.text(path, wholetext=True).select(
        split_records(col("value")).alias("lines")
    )
    fields_df = lines_df.select(
        *(
            split_fields(col("lines")[i]).alias(name)
            for i, name in enumerate(["name", "value"])
        )
    )
    return fields_df.select(posexplode(arrays_zip("name", "value"))).selectExpr(
        "pos + 1 AS feature_no",
        "col.name AS feature",
        "double(nullif(col.value, '')) AS default_value",
    )
