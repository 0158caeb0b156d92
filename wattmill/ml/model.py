"""A fitted energy model: the tree ensemble plus the feature and label transforms needed for scoring."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, struct

from wattmill.errors import NoTrainingRowsError
from wattmill.ml.boosting import BoostingSettings, cached_examples, fit_trees
from wattmill.ml.features import FeatureSpace, count_weighted_rows
from wattmill.ml.formula import Formula
from wattmill.ml.labels import LabelTransform
from wattmill.operators.numbering import with_row_number
from wattmill.operators.sampling import ROW_KEY
from wattmill.sources.workspace import create_small_table

# Each example takes about 1 KB as a cached vector and during MLlib training. Larger datasets are trained in blocks.
MAX_VECTOR_EXAMPLES = 1_000_000
# Building a vector costs more than traversing a few trees. A SQL formula avoids that but adds every node to the plan.
MAX_FORMULA_NODES = 2000


@dataclass(frozen=True)
class EnergyModel:
    """Predicts hourly meter readings from building, weather and calendar features."""

    trees: GBTRegressionModel
    features: FeatureSpace
    scale: LabelTransform = LabelTransform()

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        settings: BoostingSettings,
        scale: LabelTransform = LabelTransform(),
    ) -> "EnergyModel":
        """Fit on enriched rows whose ``label`` is already transformed as described by ``scale``."""
        row_count = count_training_rows(rows)
        features = FeatureSpace.learn(rows, row_count)
        with prepare_training_examples(rows, features, row_count) as examples_df:
            return cls(fit_trees(examples_df, settings), features, scale)

    def predict(
        self, rows: DataFrame, keep: Sequence[str], with_leaves: bool = False
    ) -> DataFrame:
        """Score enriched rows, returning the ``keep`` columns, raw ``model_output`` and ``predicted`` reading.

        ``with_leaves`` adds ``leaves``, a vector with the row's leaf index in each tree.
        """
        # Pack the passthrough columns into a struct to avoid name collisions with feature columns.
        passthrough = struct(*dict.fromkeys([*keep, "site_id", "meter"]))
        predicted = self.scale.to_reading(col("model_output"))
        output_cols = ["leaves", "model_output"] if with_leaves else ["model_output"]
        return (
            self._apply_trees(
                rows.withColumn("_carried", passthrough), ["_carried"], with_leaves
            )
            .select("_carried.*", *output_cols)
            .select(*keep, *output_cols, predicted.alias("predicted"))
        )

    def importances(self) -> DataFrame:
        """Return each feature's importance, as a percentage of the total error reduction, and its rank."""
        features_df = self.features.defaults
        importance_vector = self.trees.featureImportances
        importance_rows = zip(
            (importance_vector.indices + 1).tolist(),
            (100 * importance_vector.values).tolist(),
        )
        importance_df = create_small_table(
            features_df.sparkSession,
            importance_rows,
            "feature_no int, importance double",
        )
        joined_df = (
            features_df.join(importance_df, "feature_no", "left")
            .select("feature", "importance")
            .fillna(0.0)
        )
        ranked_df = with_row_number(
            joined_df, [desc("importance"), "feature"], "importance_rank"
        )
        return ranked_df.withColumn(
            "importance_rank", col("importance_rank").cast("int")
        )

    def _apply_trees(
        self, rows: DataFrame, keep: Sequence[str], with_leaves: bool
    ) -> DataFrame:
        if with_leaves or self.trees.totalNumNodes > MAX_FORMULA_NODES:
            vectors_df = self.features.vectors(rows, keep)
            return self.trees.transform(
                vectors_df, {self.trees.leafCol: "leaves"} if with_leaves else None
            )
        formula = Formula.of(self.trees)
        return self.features.columns(rows, keep, formula.inputs).withColumn(
            "model_output", expr(formula.sql)
        )


def count_training_rows(rows: DataFrame, needed: int = 1) -> int:
    """Return the weighted row count, raising ``NoTrainingRowsError`` if it is below ``needed``."""
    row_count = count_weighted_rows(rows)
    if row_count < needed:
        raise NoTrainingRowsError(
            f"Nothing to train on: {row_count} readings are left after validation, trimming and "
            f"balancing, and at least {needed} are needed. Trimming keeps nothing if all readings "
            "are equal."
        )
    return row_count


def prepare_training_examples(
    rows: DataFrame, features: FeatureSpace, row_count: int
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields the rows as weighted training examples.

    An oversampled reading becomes a single example weighted by ``copies``. This reduces the training
    data and prevents duplicates of a training row from leaking into a later holdout set.

    Small datasets are cached as vectors. Large ones are neither shuffled nor cached here: each fit reads
    their compact representation from ``rows``, which should therefore be a materialized table.
    """
    weighted_df = rows.withColumn(
        "weight", col("copies") if "copies" in rows.columns else lit(1)
    )
    is_large = row_count > MAX_VECTOR_EXAMPLES and (
        "copies" not in rows.columns or rows.count() > MAX_VECTOR_EXAMPLES
    )
    vectors_df = features.vectors(
        weighted_df, [*ROW_KEY, "meter", "label", "weight"], compact=is_large
    )
    return (
        nullcontext(vectors_df)
        if is_large
        else cached_examples(vectors_df, ROW_KEY, row_count)
    )
