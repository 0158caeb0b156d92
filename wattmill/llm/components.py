"""Distributed connected components for graphs that need not fit on one machine."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from wattmill.llm.buffers import as_list
from wattmill.operators.joins import lookup_join
from wattmill.sources.workspace import materialized, ship_package

EDGES_PER_TASK = 500_000


class UnionFind:
    """Disjoint sets over one task's edges. Each component is rooted at its minimum node ID."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        """Return the minimum node ID in the node's component."""
        parents = self._parents
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def link(self, node_a: int, node_b: int) -> None:
        """Merge the components of two nodes."""
        low, high = sorted((self.root(node_a), self.root(node_b)))
        if low != high:
            self._parents[high] = low

    def as_arrays(self) -> list[pa.Array]:
        """Return the non-root nodes and their roots as parallel arrays."""
        nodes = list(self._parents)
        return [
            pa.array(nodes, pa.int64()),
            pa.array(map(self.root, nodes), pa.int64()),
        ]


def connected_components(
    pairs: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in ``pairs`` to its ``component``, identified by the component's minimum node ID.

    The minimum node itself is omitted. Each iteration contracts the edges within each partition using
    union-find, then merges across partitions with the large-star and small-star steps of Kiveris et al.,
    until every component is a star. To handle skew, high-degree nodes are only processed by aggregations
    and by joins that Spark can split.
    """
    ship_package(pairs.sparkSession)
    edges = materialized(
        pairs.select(
            greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
        )
    )
    while True:
        num_tasks = edges.count() // links_per_task + 1
        partitioned_edges = (
            edges.repartition(num_tasks, "high", "low")
            if num_tasks > 1
            else edges.coalesce(1)
        )
        edges = materialized(
            partitioned_edges.mapInArrow(_contract_edges, "high bigint, low bigint")
        )
        if num_tasks > 1:
            edges = materialized(_small_star(materialized(_large_star(edges))))
        if num_tasks == 1 or _is_star_forest(edges):
            return edges.toDF("node", "component")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    union_find = UnionFind()
    for batch in batches:
        for high, low in zip(as_list(batch["high"]), as_list(batch["low"])):
            union_find.link(high, low)
    yield pa.record_batch(union_find.as_arrays(), ["high", "low"])


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )
    return lookup_join(edges, min_neighbours, [join_key])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, or to the node itself if it is smaller."""
    return _with_min_neighbour(edges, "low").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        _with_min_neighbour(edges, "high")
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("low", "high")).alias("hangs", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), count("*").alias("degree")
    )
    return degrees.filter("hangs = 1 AND degree > 1").isEmpty()
