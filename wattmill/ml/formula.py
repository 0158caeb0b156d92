"""Compile boosted trees to a SQL expression that Spark can evaluate without a feature vector per row."""

import math
import re
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel

# Matches a split's feature and threshold, or a leaf's prediction. MLlib prints nodes in preorder at full precision.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Formula(NamedTuple):
    """A ``sql`` expression and its ``inputs``, which map column names to feature vector indices."""

    sql: str
    inputs: dict[str, int]

    @classmethod
    def of(cls, trees: GBTRegressionModel) -> "Formula":
        """Build the expression for the weighted sum of the trees. Only continuous splits are supported."""
        nodes = _NODE_PATTERN.finditer(trees.toDebugString)
        inputs = {}

        def compile_subtree() -> str:
            feature_idx, threshold, prediction = next(nodes).groups()
            if prediction:
                return _to_sql_double(float(prediction))
            col_name = f"feature_{feature_idx}"
            inputs[col_name] = int(feature_idx)
            return f"IF({col_name} <= {_to_sql_double(float(threshold))}, {compile_subtree()}, {compile_subtree()})"

        terms = ", ".join(
            f"{_to_sql_double(weight)} * {compile_subtree()}"
            for weight in trees.treeWeights
        )
        # Summing with + would make codegen emit one large method for all trees, which runs half as fast.
        return cls(
            f"aggregate(array({terms}), 0D, (total, term) -> total + term)", inputs
        )


def _to_sql_double(value: float) -> str:
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
