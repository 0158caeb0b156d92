"""Decompose predictions into per-feature contributions.

Each tree node stores the mean target of the training rows that reach it. Along the decision path from
the root to a leaf, each change in that mean is attributed to the split feature. The weighted sum of
the root values is the model's mean output over its training rows.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, posexplode

from wattmill.ml.features import LEARNED_CATEGORIES, METER_CATEGORY
from wattmill.ml.model import EnergyModel
from wattmill.ml.store import ModelStore
from wattmill.schema import NUMERIC_FEATURES
from wattmill.sources.workspace import create_small_table

# Feature names for the ``contributions`` array. All indicators of a categorical feature share one entry.
EXPLAINED_FEATURES = (*NUMERIC_FEATURES, *LEARNED_CATEGORIES, METER_CATEGORY.column)


@dataclass(frozen=True)
class Explainer:
    """A saved model and a lookup table of per-feature contributions (``amounts``) for each leaf."""

    model: EnergyModel
    base_value: float
    leaves: DataFrame

    @classmethod
    def load(cls, store: ModelStore) -> "Explainer":
        """Load the current model version. The leaf table scales with the model size, not the data size."""
        version = store.require_version()
        model = store.load(version)
        weights = model.trees.treeWeights
        end_offsets = list(
            accumulate(
                [*[1] * len(NUMERIC_FEATURES), *model.features.index.sizes.values()]
            )
        )
        nodes = sorted(
            store.nodes(version).collect(), key=lambda node: (node.treeID, node.id)
        )

        base_value, leaf_rows = 0.0, []
        for tree_id, (*tree,) in groupby(nodes, lambda node: node.treeID):
            base_value += weights[tree_id] * tree[0].prediction
            contribs = {0: [0.0] * len(EXPLAINED_FEATURES)}
            for node in (node for node in tree if node.leftChild >= 0):
                feature_idx = bisect_right(end_offsets, node.split.featureIndex)
                parent_contribs = contribs.pop(node.id)
                for child in (node.leftChild, node.rightChild):
                    contribs[child] = parent_contribs.copy()
                    contribs[child][feature_idx] += weights[tree_id] * (
                        tree[child].prediction - node.prediction
                    )
            leaf_rows += [
                (tree_id, leaf_idx, contribs[node_id])
                for leaf_idx, node_id in enumerate(sorted(contribs))
            ]
        return cls(
            model,
            base_value,
            create_small_table(
                store.spark, leaf_rows, "tree int, leaf int, amounts array<double>"
            ),
        )

    def explain(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Score enriched rows and add ``contributions`` that sum to the model output minus ``base_value``.

        ``key_cols`` must uniquely identify each row. Per-tree contributions are summed before the shuffle.
        """
        output_cols = ["model_output", "predicted"]
        exploded_df = self.model.predict(df, key_cols, with_leaves=True).select(
            *key_cols,
            *output_cols,
            posexplode(vector_to_array("leaves").cast("array<int>")).alias(
                "tree", "leaf"
            )
        )
        contrib_sums = array(
            *(F.sum(col("amounts")[i]) for i in range(len(EXPLAINED_FEATURES)))
        )
        return (
            exploded_df.join(broadcast(self.leaves), ["tree", "leaf"])
            .groupBy(*key_cols, *output_cols)
            .agg(contrib_sums.alias("contributions"))
            .select(
                *key_cols,
                lit(self.base_value).alias("base_value"),
                "contributions",
                *output_cols
            )
        )
