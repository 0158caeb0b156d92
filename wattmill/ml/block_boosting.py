"""Histogram-based gradient boosting for datasets too large for MLlib to hold in memory.

MLlib stores several objects per example, with four bytes per one-hot indicator, and once they no longer
fit in memory it deserializes all of them for every level of every tree. This module caches the examples
as binned :mod:`~wattmill.ml.blocks` and builds each tree level with one Spark histogram aggregation.
Splits are chosen by MLlib's rules, and the results are MLlib tree models.

The examples must have a ``row_id``, integer weights and the ``compact`` column from
:meth:`~wattmill.ml.features.FeatureSpace.vectors`.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import accumulate, chain, pairwise
from operator import add, attrgetter

import numpy as np
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wattmill.ml import blocks
from wattmill.operators.sampling import bernoulli_sample_condition
from wattmill.session import map_concurrently
from wattmill.sources.workspace import ship_package

_ROWS_PER_TASK = 1_000_000
# Starting a Python task takes as long as aggregating about two million examples.
_AGGREGATED_ROWS_PER_TASK = 2_500_000
_PARTIAL_SUMS_PER_TASK = 64
_ROUNDS_PER_CHECKPOINT = 25


@dataclass
class BoostingState:
    """Hyperparameters and training progress of one booster.

    ``rmse`` holds the RMSE on every dataset after each round, and ``is_done`` is the stopping criterion
    applied to that history. ``trees`` holds functions that build the MLlib trees lazily, because a fit
    that is run only for its metrics never needs them.
    """

    depth: int
    step: float
    leaf_rows: int
    is_done: Callable[[Sequence[Sequence[float]]], bool]
    trees: list[Callable[[], DecisionTreeRegressionModel]] = field(default_factory=list)
    rmse: list[list[float]] = field(default_factory=list)


def fit_boosters(
    datasets: Sequence[DataFrame], boosters: Sequence[BoostingState], max_bins: int
) -> None:
    """Train each booster in place on the first dataset until its stopping criterion is met.

    The boosters share the cached examples and every pass over them. As in MLlib, the first tree has
    weight 1, and later trees are fitted to twice the residual and weighted by ``step``.
    """
    spark = datasets[0].sparkSession
    ship_package(spark)
    agg_exprs = (
        count("*").alias("rows"),
        F.sum("weight").alias("weight"),
        F.max(F.abs("label")).alias("largest"),
    )
    dataset_stats = map_concurrently(
        spark, lambda df: df.agg(*agg_exprs).first(), datasets
    )
    binning = _Binning.learn(datasets[0], dataset_stats[0].rows, max_bins)
    # Squared error never increases between rounds, so no residual sum exceeds 2^52 of these fixed-point units.
    unit = 2 * math.ulp(dataset_stats[0].weight * dataset_stats[0].largest or 1.0)
    with ExitStack() as stack:
        caches = [
            stack.enter_context(
                closing(_ResidualCache(binning.blocks_of(df, stats.rows), stats.rows))
            )
            for df, stats in zip(datasets, dataset_stats)
        ]
        # Packing costs far more than aggregating, so materialize the blocks before any dataset is coalesced further.
        map_concurrently(spark, lambda cache: cache.blocks.count(), caches)
        # Every booster fits its first tree to residual row 0, which initially holds the labels.
        builders = [_TreeBuilder(booster, 0, binning) for booster in boosters]
        while builders:
            _grow_trees(caches[0].blocks, builders, unit)
            updates = [(builder.routes(), builder.outputs()) for builder in builders]
            squared_errors = map_concurrently(
                spark, partial(_ResidualCache.correct, trees=updates), caches
            )
            errors_by_tree = _split_stats_by_tree(
                np.array(squared_errors), [len(builder.nodes) for builder in builders]
            )
            for builder, tree_errors in zip(builders, errors_by_tree):
                builder.fit.trees.append(
                    partial(
                        _mllib_tree,
                        builder.nodes,
                        binning,
                        builder.scale,
                        builder.outputs(),
                        tree_errors[0],
                    )
                )
                builder.fit.rmse.append(
                    [
                        math.sqrt(leaf_errors.sum() / stats.weight)
                        for leaf_errors, stats in zip(tree_errors, dataset_stats)
                    ]
                )
            active_boosters = [
                (residual_row, builder.fit)
                for residual_row, builder in enumerate(builders)
                if not builder.fit.is_done(builder.fit.rmse)
            ]
            builders = [
                _TreeBuilder(booster, residual_row, binning)
                for residual_row, booster in active_boosters
            ]


@dataclass(frozen=True)
class _Binning:
    """Split candidates for each numeric feature and the number of one-hot indicators for each categorical one."""

    thresholds: Sequence[np.ndarray]
    levels: Sequence[int]

    @classmethod
    def learn(cls, examples: DataFrame, row_count: int, max_bins: int) -> "_Binning":
        """Compute split candidates using MLlib's sample size, but sampling by key instead of by position."""
        levels = examples.schema["compact"].metadata["levels"]
        sample_df = examples.filter(
            bernoulli_sample_condition(max_bins**2 / row_count, "split candidates")
        )
        sample_table = sample_df.select("weight", "compact").toArrow()
        weight = sample_table["weight"].to_numpy()
        columns = blocks.to_column_major(sample_table["compact"].combine_chunks())
        return cls(
            [
                _candidates(values, weight, max_bins)
                for values in columns[: -len(levels)]
            ],
            levels,
        )

    @cached_property
    def widths(self) -> list[int]:
        """The number of bins in each column."""
        return [
            split_count + 1
            for split_count in chain(map(len, self.thresholds), self.levels)
        ]

    @cached_property
    def edges(self) -> list[int]:
        """The offsets that delimit each column's bins in the concatenated histogram."""
        return list(accumulate(self.widths, initial=0))

    def is_numeric(self, column: int) -> bool:
        return column < len(self.thresholds)

    def feature_split(self, column: int, bin_index: int) -> tuple[int, float]:
        """Return the feature vector index and threshold that route this bin to the right child."""
        if self.is_numeric(column):
            return column, float(self.thresholds[column][bin_index - 1])
        numeric_count = len(self.thresholds)
        return (
            numeric_count + sum(self.levels[: column - numeric_count]) + bin_index - 1,
            0.5,
        )

    def blocks_of(self, examples: DataFrame, row_count: int) -> RDD:
        """Convert the examples to an RDD of binned blocks without a shuffle."""
        bin_type = np.min_scalar_type(max(self.widths))
        pack_partition = partial(
            blocks.packed, thresholds=self.thresholds, bin_type=bin_type
        )
        num_partitions = max(
            2 * examples.sparkSession.sparkContext.defaultParallelism,
            row_count // _ROWS_PER_TASK,
        )
        input_df = examples.selectExpr(
            "double(label)", "bigint(weight)", "compact"
        ).coalesce(num_partitions)
        packed_df = input_df.mapInArrow(
            pack_partition, "bins binary, label binary, weight binary"
        )
        return packed_df.rdd.map(partial(blocks.from_bytes, bin_type=bin_type))


class _ResidualCache:
    """A cached RDD of blocks whose residuals are updated after each boosting round."""

    def __init__(self, initial: RDD, row_count: int):
        self.blocks = initial.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._row_count, self._rounds = row_count, 0

    def correct(
        self, trees: Sequence[tuple[blocks.FlatTree, np.ndarray]]
    ) -> np.ndarray:
        """Subtract each tree's outputs from its residuals and return the remaining squared error per leaf."""
        previous_rdd, self._rounds = self.blocks, self._rounds + 1
        num_partitions = max(
            1, math.ceil(self._row_count * len(trees) / _AGGREGATED_ROWS_PER_TASK)
        )
        coalesced_rdd = (
            previous_rdd.coalesce(num_partitions)
            if 2 * num_partitions <= previous_rdd.getNumPartitions()
            else previous_rdd
        )
        updated_rdd = coalesced_rdd.map(partial(blocks.corrected, trees=trees))
        self.blocks = updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if self._rounds % _ROUNDS_PER_CHECKPOINT == 0:
            updated_rdd.checkpoint()
            # A new RDD wrapper drops the references to earlier rounds, so Spark can clean up their checkpoints.
            self.blocks = RDD(
                updated_rdd._jrdd, updated_rdd.context, updated_rdd._jrdd_deserializer
            )
        try:
            return _total(updated_rdd.map(attrgetter("squares")))
        finally:
            previous_rdd.unpersist()

    def close(self) -> None:
        self.blocks.unpersist()


@dataclass
class _Node:
    """A tree node. ``sums`` holds its row count, total weight and weighted residual sum; ``left`` is None for a leaf."""

    sums: np.ndarray
    level: int = 0
    left: int | None = None
    gain: float = 0.0
    column: int = 0
    bin_no: int = 0

    @property
    def mean(self) -> float:
        return float(self.sums[2] / self.sums[1])


class _TreeBuilder:
    """Builds a booster's next tree from one ``row`` of the residual matrix.

    Uses histogram subtraction: only the ``smaller`` child of each split is aggregated, and its sibling's
    histogram is derived from the parent's.
    """

    def __init__(self, booster: BoostingState, residual_row: int, binning: _Binning):
        self.fit = booster
        self.row = residual_row
        self.binning = binning
        self.scale, self._share = (2.0, booster.step) if booster.trees else (1.0, 1.0)
        self.nodes = [_Node(np.zeros(3))]
        self.smaller = [0]
        self._larger = {}

    def add_level(self, histograms: np.ndarray) -> None:
        """Split the nodes of the deepest level, given the histograms of the ``smaller`` nodes."""
        nodes, binning = self.nodes, self.binning
        node_histograms = dict(zip(self.smaller, histograms.swapaxes(0, 1)))
        node_histograms |= {
            node_id: parent_histogram - node_histograms[sibling_id]
            for node_id, (parent_histogram, sibling_id) in self._larger.items()
        }
        self.smaller, self._larger = [], {}
        for node_id, histogram in node_histograms.items():
            node = nodes[node_id]
            node.sums, child_level = (
                histogram[:, : binning.edges[1]].sum(axis=1),
                node.level + 1,
            )
            if child_level <= self.fit.depth and (
                split := _find_best_split(
                    histogram, node.sums, binning, self.fit.leaf_rows
                )
            ):
                node.gain, node.column, node.bin_no, right_sums = split
                node.left = len(nodes)
                nodes += [
                    _Node(node.sums - right_sums, child_level),
                    _Node(right_sums.copy(), child_level),
                ]
                if child_level < self.fit.depth:
                    smaller_id, larger_id = sorted(
                        [node.left, node.left + 1],
                        key=lambda child_id: nodes[child_id].sums[0],
                    )
                    self.smaller.append(smaller_id)
                    self._larger[larger_id] = histogram, smaller_id

    def routes(self) -> blocks.FlatTree:
        nodes, binning = self.nodes, self.binning
        left_children = np.arange(len(nodes))
        goes_right = np.zeros((len(nodes), max(binning.widths)), bool)
        for node_id, node in enumerate(nodes):
            if node.left is not None:
                left_children[node_id] = node.left
                goes_right[
                    node_id,
                    node.bin_no : (
                        None if binning.is_numeric(node.column) else node.bin_no + 1
                    ),
                ] = True
        return blocks.FlatTree(
            self.row,
            nodes[-1].level,
            np.array([node.column for node in nodes]),
            left_children,
            goes_right,
        )

    def outputs(self) -> np.ndarray:
        """Return the contribution that each node would make to a prediction."""
        return np.array([self.scale * self._share * node.mean for node in self.nodes])


def _candidates(values: np.ndarray, weight: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the midpoints between adjacent distinct values, reduced to weighted quantiles if there are too many."""
    distinct_values, inverse_indices = np.unique(
        values.astype(float), return_inverse=True
    )
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse_indices, weight).cumsum().tolist()
    thresholds = []
    stride = cumulative_weights[-1] / max_bins
    for midpoint, (current_weight, next_weight) in zip(
        midpoints, pairwise(cumulative_weights)
    ):
        target_weight = stride * (len(thresholds) + 1)
        if abs(current_weight - target_weight) < abs(next_weight - target_weight):
            thresholds.append(midpoint)
    return np.array(thresholds)


def _total(partial_sums: RDD) -> np.ndarray:
    """Sum arrays with a ``treeReduce`` deep enough to limit the fan-in on any one machine."""
    return partial_sums.treeReduce(
        add,
        max(
            1,
            math.ceil(
                math.log(partial_sums.getNumPartitions(), _PARTIAL_SUMS_PER_TASK)
            ),
        ),
    )


def _split_stats_by_tree(
    stats: np.ndarray, node_counts: Sequence[int]
) -> list[np.ndarray]:
    """Split statistics along the node axis (axis 1) into one array per tree."""
    return np.split(stats, list(accumulate(node_counts[:-1])), axis=1)


def _grow_trees(blocks_rdd: RDD, trees: Sequence[_TreeBuilder], unit: float) -> None:
    """Grow all trees level by level, sharing one pass over the examples per level."""
    while trees := [tree for tree in trees if tree.smaller]:
        histogram_requests = [(tree.routes(), tree.smaller) for tree in trees]
        compute_histograms = partial(
            blocks.histograms,
            trees=histogram_requests,
            edges=trees[0].binning.edges,
            unit=unit,
        )
        histograms_by_tree = _split_stats_by_tree(
            _total(blocks_rdd.mapPartitions(compute_histograms)),
            [len(tree.smaller) for tree in trees],
        )
        for tree, histograms in zip(trees, histograms_by_tree):
            tree.add_level(histograms)


def _find_best_split(
    histogram: np.ndarray, node_sums: np.ndarray, binning: _Binning, min_leaf_rows: int
) -> tuple[float, int, int, np.ndarray] | None:
    """Return the best split's gain, column, bin and right-child sums, or None if none reduces variance. Ties go to the first."""
    right_sums = histogram.copy()
    for start, end in pairwise(binning.edges[: len(binning.thresholds) + 1]):
        right_sums[:, start:end] += node_sums[:, None] - histogram[:, start:end].cumsum(
            axis=1
        )
    left_sums = node_sums[:, None] - right_sums
    is_valid = np.minimum(left_sums[0], right_sums[0]) >= min_leaf_rows
    is_valid[binning.edges[:-1]] = False
    valid_bins = np.flatnonzero(is_valid)
    left_sums = left_sums[:, is_valid]
    right_sums = right_sums[:, is_valid]
    gains = (
        left_sums[1]
        * right_sums[1]
        * ((left_sums[2] / left_sums[1] - right_sums[2] / right_sums[1]) / node_sums[1])
        ** 2
    )
    if not gains.any():
        return None
    best_index = gains.argmax()
    column = int(np.searchsorted(binning.edges, valid_bins[best_index], "right")) - 1
    return (
        float(gains[best_index]),
        column,
        int(valid_bins[best_index]) - binning.edges[column],
        right_sums[:, best_index],
    )


def _mllib_tree(
    nodes: Sequence[_Node],
    binning: _Binning,
    scale: float,
    outputs: np.ndarray,
    squares: np.ndarray,
) -> DecisionTreeRegressionModel:
    """Build the MLlib tree for ``scale`` times the residual. ``squares`` holds the squared errors after applying ``outputs``."""
    jvm = SparkContext.getOrCreate()._gateway.jvm
    class_names = "ml.tree.LeafNode", "ml.tree.InternalNode", "ml.tree.ContinuousSplit"
    leaf_node_class, internal_node_class, split_class = (
        getattr(jvm, f"org.apache.spark.{name}") for name in class_names
    )
    calculator_class = getattr(
        jvm, "org.apache.spark.mllib.tree.impurity.VarianceCalculator"
    )
    java_double = jvm.double

    def build_node(node_id: int) -> tuple[object, float]:
        node, output = nodes[node_id], outputs[node_id]
        row_count, weight, residual_sum = node.sums.tolist()
        if node.left is None:
            sum_squares = float(
                scale**2
                * (squares[node_id] + output * (2 * residual_sum - output * weight))
            )
        else:
            (left, left_sum_squares), (right, right_sum_squares) = build_node(
                node.left
            ), build_node(node.left + 1)
            sum_squares = left_sum_squares + right_sum_squares
        mean = scale * node.mean
        variance = max(sum_squares / weight - mean**2, 0.0)
        moments = DecisionTreeRegressionModel._new_java_array(
            [weight, scale * residual_sum, sum_squares], java_double
        )
        if node.left is None:
            return (
                leaf_node_class(
                    mean, variance, calculator_class(moments, int(row_count))
                ),
                sum_squares,
            )
        split = split_class(*binning.feature_split(node.column, node.bin_no))
        return (
            internal_node_class(
                mean,
                variance,
                scale**2 * node.gain,
                left,
                right,
                split,
                calculator_class(moments, int(row_count)),
            ),
            sum_squares,
        )

    model_class = getattr(
        jvm, "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
    )
    return DecisionTreeRegressionModel(
        model_class(build_node(0)[0], len(binning.thresholds) + sum(binning.levels))
    )
