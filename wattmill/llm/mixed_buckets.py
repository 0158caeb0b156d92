"""Find the remaining near-duplicate edges in LSH buckets that contain multiple clusters.

Pairwise comparison within a bucket is quadratic, so candidates are first pruned with exact bounds and
the rest are split into tiles that are distributed across tasks. Bucket sizes are never capped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wattmill.llm.buffers import (
    as_list,
    from_flat_buffer,
    to_flat_buffer,
    split_batches_by_bytes,
)
from wattmill.llm.components import UnionFind
from wattmill.llm.order_minhash import OrderMinHash
from wattmill.operators.joins import lookup_join
from wattmill.sources.workspace import materialized

BLOCK_DOCUMENTS = 128
# Texts longer than this count as multiple documents when sizing blocks, which bounds memory per tile.
LONG_TEXT_KMERS = 8192
KMERS_PER_SHARD = 1 << 19

_TILE_KEYS = ("group", "low", "high")


def find_cross_cluster_edges(
    members: DataFrame,
    parities: DataFrame,
    texts: DataFrame,
    method: OrderMinHash,
    block_documents: int,
) -> DataFrame:
    """Return edges between cluster ids that connect all similar documents sharing a bucket.

    ``members`` has the bucket ``key``, ``doc_id`` and current ``class_id`` of each bucket member. For
    those documents, ``parities`` provides ``size`` and ``parities``, and ``texts`` provides ``text``.
    """
    grouped = materialized(
        lookup_join(_group_mixed_buckets(members), parities, ["doc_id"], "inner")
    )
    unmatchable = _find_unmatchable_members(grouped, texts, method, block_documents)
    candidates = materialized(
        grouped.join(unmatchable, ["group", "doc_id"], "left_anti")
    )
    return _find_edges_in_tiles(_tiles(candidates, block_documents), texts, method)


def _group_mixed_buckets(members: DataFrame) -> DataFrame:
    """Assign the members of multi-cluster buckets to comparison groups.

    ``is_stray`` flags minority members, those outside their bucket's largest cluster. Near-duplicates
    collide in many buckets, so buckets with the same largest cluster are merged into one ``group``
    whenever that reduces the number of candidate pairs.
    """
    cluster_sizes = members.groupBy("key", "class_id").agg(
        count("*").cast("double").alias("members")
    )
    buckets = cluster_sizes.groupBy("key").agg(
        F.max(struct("members", "class_id"))["class_id"].alias("largest"),
        expr("(sum(members) - max(members)) * sum(members)").alias("pairs"),
    )
    buckets = materialized(buckets.filter("pairs > 0"))
    mixed = lookup_join(members, buckets, ["key"], "inner").withColumn(
        "is_stray", expr("class_id != largest")
    )
    merged_groups = (
        mixed.select("largest", "doc_id", "is_stray").distinct().groupBy("largest")
    )
    negated_pair_counts = merged_groups.agg(
        expr("-double(count_if(is_stray)) * count(*)").alias("pairs")
    )
    savings = (
        buckets.drop("key")
        .union(negated_pair_counts)
        .groupBy("largest")
        .agg(F.sum("pairs").alias("saving"))
    )
    group = (
        when(col("saving") >= 0, xxhash64("largest"))
        .otherwise(col("key"))
        .alias("group")
    )
    return (
        lookup_join(mixed, savings, ["largest"])
        .select(group, "doc_id", "class_id", "is_stray")
        .distinct()
    )


def _find_unmatchable_members(
    members: DataFrame, texts: DataFrame, method: OrderMinHash, block_documents: int
) -> DataFrame:
    """Return members of large groups with too many cluster-exclusive k-mers to reach the threshold.

    A k-mer found in no other cluster of the group cannot contribute to a match. This prunes texts that
    share only boilerplate in linear time.
    """

    def shard_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            doc_kmers = method.kmers(batch["text"])
            kmers = np.concatenate(doc_kmers)
            row = np.repeat(np.arange(len(batch)), list(map(len, doc_kmers)))
            shard = (kmers >> 16).view(np.int64) % batch["shards"].to_numpy()[row]
            order = np.lexsort((shard, row))
            starts = np.flatnonzero(
                np.diff(row, prepend=-1) | np.diff(shard[order], prepend=-1)
            )
            chunks = from_flat_buffer(
                kmers[order], np.append(starts, len(order)) * kmers.itemsize
            )
            chunk_keys = batch.select(["group", "doc_id", "class_id"]).take(row[starts])
            yield chunk_keys.append_column(
                "shard", pa.array(shard[order[starts]])
            ).append_column("kmers", chunks)

    def count_exclusive_kmers(shard: pa.Table) -> pa.Table:
        data, offsets = to_flat_buffer(shard["kmers"].combine_chunks())
        kmers = np.unique_all(data.view(np.uint64))
        row = np.repeat(np.arange(len(shard)), np.diff(offsets) // 8)
        cluster_ids = shard["class_id"].to_numpy()[row]
        cross_cluster_counts = np.bincount(
            kmers.inverse_indices,
            cluster_ids != cluster_ids[kmers.indices][kmers.inverse_indices],
        )
        exclusive_counts = np.bincount(
            row[cross_cluster_counts[kmers.inverse_indices] == 0], minlength=len(shard)
        )
        return shard.select(["group", "doc_id"]).append_column(
            "private", pa.array(exclusive_counts)
        )

    group_stats = members.groupBy("group").agg(
        count_if("is_stray").alias("strays"),
        F.min("size").alias("smallest"),
        ceil(F.sum("size") / KMERS_PER_SHARD).alias("shards"),
    )
    large_group_members = lookup_join(
        members, group_stats.filter(col("strays") > block_documents), ["group"], "inner"
    )
    sharded = lookup_join(
        large_group_members.select("group", "doc_id", "class_id", "shards"),
        texts,
        ["doc_id"],
        "inner",
    ).mapInArrow(
        shard_kmers,
        "group bigint, doc_id bigint, class_id bigint, shard bigint, kmers binary",
    )
    counts = sharded.groupBy("group", "shard").applyInArrow(
        count_exclusive_kmers, "group bigint, doc_id bigint, private bigint"
    )
    totals = counts.groupBy("group", "doc_id").agg(F.sum("private").alias("private"))
    max_matches = col("size") - col("private")
    max_similarity = max_matches / (col("private") + greatest("smallest", max_matches))
    return large_group_members.join(totals, ["group", "doc_id"]).filter(
        max_similarity < method.threshold - 1e-9
    )


def _tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Replicate each member to every tile it belongs to, so that large groups are spread across tasks.

    Minority members are hashed into a group's first blocks and majority members into the rest. A tile
    pairs a minority block, ``low``, with itself or with a later block, ``high``.
    """

    def count_blocks(condition: Column) -> Column:
        load = F.sum(when(condition, greatest("size", lit(LONG_TEXT_KMERS))))
        return least(
            ceil(load / (block_documents * LONG_TEXT_KMERS)), count_if(condition)
        )

    is_minority = col("is_stray")
    minority_blocks = col("stray_blocks")
    doc_hash = xxhash64("doc_id")
    groups = members.groupBy("group").agg(
        count_blocks(is_minority).alias("stray_blocks"),
        count_blocks(~is_minority).alias("others"),
    )
    block = when(is_minority, pmod(doc_hash, minority_blocks)).otherwise(
        minority_blocks + pmod(doc_hash, "others")
    )
    paired_blocks = sequence(
        lit(0),
        when(is_minority, minority_blocks + col("others")).otherwise(minority_blocks)
        - 1,
    )
    assigned = lookup_join(
        members, groups.filter(minority_blocks > 0), ["group"], "inner"
    )
    assigned = assigned.select(
        "*", block.alias("block"), explode(paired_blocks).alias("partner")
    )
    tile_coords = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    return assigned.select(
        "group", *tile_coords, "block", "doc_id", "class_id", "size", "parities"
    )


def _find_edges_in_tiles(
    tiles: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return a spanning forest of the clusters in each tile, without materializing candidate pairs as rows.

    A first pass keeps the members that may be similar to another, so that only their texts are joined.
    """

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in (
            pa.RecordBatch.from_struct_array(tile_rows.values)
            for batch in batches
            for tile_rows in batch["tile"]
        ):
            pairs = _cross_cluster_pairs(tile)
            if (
                is_candidate := method.may_be_similar(
                    tile["size"].to_numpy(), as_list(tile["parities"]), pairs
                )
            ).any():
                yield tile.drop_columns(["size", "parities"]).take(
                    np.unique(pairs[:, is_candidate])
                )

    def link_clusters(tile: pa.Table) -> pa.Table:
        kmers = method.kmers(tile["text"].combine_chunks())
        cluster_ids = tile["class_id"].to_pylist()
        sizes = np.fromiter(map(len, kmers), np.int64)
        parities = [method.sketch(doc_kmers)[1] for doc_kmers in kmers]
        pairs = _cross_cluster_pairs(tile)
        union_find = UnionFind()
        for i, j in pairs.T[method.may_be_similar(sizes, parities, pairs)].tolist():
            if union_find.root(cluster_ids[i]) != union_find.root(
                cluster_ids[j]
            ) and method.is_similar(kmers[i], kmers[j]):
                union_find.link(cluster_ids[i], cluster_ids[j])
        return pa.table(union_find.as_arrays(), ["class_id", "linked_to"])

    grouped_tiles = (
        tiles.groupBy(*_TILE_KEYS)
        .agg(collect_list(struct("*")).alias("tile"))
        .select("tile")
    )
    candidates = grouped_tiles.mapInArrow(
        filter_candidates, tiles.drop("size", "parities").schema.toNullable()
    )
    with_texts = lookup_join(candidates, texts, ["doc_id"], "inner")
    return with_texts.groupBy(*_TILE_KEYS).applyInArrow(
        link_clusters, "class_id bigint, linked_to bigint"
    )


def _cross_cluster_pairs(tile: pa.RecordBatch | pa.Table) -> np.ndarray:
    blocks, low, high, cluster_ids = (
        tile[name].to_numpy() for name in ("block", "low", "high", "class_id")
    )
    rows = np.flatnonzero(blocks == low)
    columns = np.flatnonzero(blocks == high)
    compare = np.less if low[0] == high[0] else np.not_equal
    row, column = np.nonzero(compare(cluster_ids[rows, None], cluster_ids[columns]))
    return np.stack([rows[row], columns[column]])
