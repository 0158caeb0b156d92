"""Cluster near-duplicate documents with Order MinHash, verifying each edge by sequence alignment."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, count, explode
from xxhash import xxh3_128_digest

from wattmill.llm.buffers import as_list, split_batches_by_bytes
from wattmill.llm.components import UnionFind, connected_components
from wattmill.llm.corpus import select_texts_with_id, valid_utf8_text, working_space
from wattmill.llm.mixed_buckets import BLOCK_DOCUMENTS, find_cross_cluster_edges
from wattmill.llm.order_minhash import OrderMinHash
from wattmill.operators.joins import lookup_join
from wattmill.sources.workspace import materialized

_SKETCH_SCHEMA = "doc_id bigint, fingerprint binary, size bigint, keys array<bigint>, parities binary"
_EDGE_SCHEMA = "doc_id bigint, leader bigint"


def group_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Assign each ``doc_id`` a ``class_id``: the smallest id in its connected component of similar texts.

    Texts with identical k-mers are deduplicated first. The rest are bucketed by sketch, and each is
    aligned with its bucket's leader (the smallest id), which takes linear time regardless of cluster size.
    Buckets that still contain multiple clusters are then resolved exactly, in tiles of ``block_documents``
    per side, so similar texts that share a sketch always share a cluster. The trade-off is a cheap
    prefilter whose cost is quadratic in the size of a group of texts that fall just below the threshold.

    Case, punctuation and whitespace are ignored, and each Chinese or Japanese character counts as a word.
    Texts shorter than one k-mer, including those with no words, match only identical texts; null and blank
    texts form one cluster. Duplicate ids are returned once, and rows with a null id are dropped. Empty
    input returns an empty DataFrame.
    """
    texts = select_texts_with_id(docs, valid_utf8_text())
    with working_space(docs.sparkSession) as persist_result:
        sketches = materialized(
            texts.mapInArrow(
                lambda batches: _compute_sketches(batches, method), _SKETCH_SCHEMA
            )
        )
        sketch_aggs = (
            any_value(name).alias(name) for name in ("size", "keys", "parities")
        )
        unique_sketches = materialized(
            sketches.groupBy("fingerprint").agg(
                F.min("doc_id").alias("doc_id"), *sketch_aggs
            )
        )
        members = materialized(_find_shared_buckets(unique_sketches))
        candidate_ids = materialized(members.select("doc_id").distinct())
        parities = materialized(
            unique_sketches.select("doc_id", "size", "parities").join(
                candidate_ids, "doc_id"
            )
        )
        texts = materialized(
            texts.join(candidate_ids, "doc_id")
            .groupBy("doc_id")
            .agg(F.max("text").alias("text"))
        )

        clusters = connected_components(
            _find_edges_to_leaders(members, parities, texts, method)
        )
        clustered_members = materialized(
            _with_class_id(members.drop("leader"), clusters)
        )
        cross_cluster_edges = find_cross_cluster_edges(
            clustered_members, parities, texts, method, block_documents
        )
        clusters = connected_components(clusters.union(cross_cluster_edges))

        labels = _with_class_id(
            unique_sketches.select("fingerprint", "doc_id"), clusters
        ).drop("doc_id")
        labelled = lookup_join(
            sketches.select("doc_id", "fingerprint"), labels, ["fingerprint"], "inner"
        )
        return persist_result(
            labelled.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
        )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], method: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        doc_kmers = method.kmers(batch["text"])
        keys, parities = zip(*map(method.sketch, doc_kmers))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": [
                    xxh3_128_digest(kmers.tobytes()) for kmers in doc_kmers
                ],
                "size": list(map(len, doc_kmers)),
                "keys": list(keys),
                "parities": list(parities),
            }
        )


def _find_shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return the ``key``, ``doc_id`` and ``leader`` of each member of a bucket with more than one member."""
    members = unique_sketches.select(explode("keys").alias("key"), "doc_id")
    buckets = members.groupBy("key").agg(
        F.min("doc_id").alias("leader"), count("*").alias("members")
    )
    return members.join(
        materialized(buckets.filter("members > 1").drop("members")), "key"
    )


def _with_class_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = lookup_join(df, clusters.toDF("doc_id", "class_id"), ["doc_id"])
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _join_docs_and_leaders(pairs: DataFrame, doc_attributes: DataFrame) -> DataFrame:
    """Join ``doc_attributes`` on both ids. Leaders are joined last to avoid shuffling their replicated data."""
    leaders = doc_attributes.toDF(
        *(
            "leader" if name == "doc_id" else f"leader_{name}"
            for name in doc_attributes.columns
        )
    )
    return lookup_join(
        pairs.join(doc_attributes, "doc_id"), leaders, ["leader"], "inner"
    )


def _find_edges_to_leaders(
    members: DataFrame, parities: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return an edge from each document to each of its bucket leaders that it is similar to."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.append(batch["size"], batch["leader_size"])
            pairs = np.arange(2 * len(batch)).reshape(2, -1)
            all_parities = as_list(batch["parities"]) + as_list(
                batch["leader_parities"]
            )
            yield batch.select(["doc_id", "leader"]).filter(
                method.may_be_similar(sizes, all_parities, pairs)
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            is_match = map(
                method.is_similar,
                method.kmers(batch["text"]),
                method.kmers(batch["leader_text"]),
            )
            yield batch.select(["doc_id", "leader"]).filter(
                pa.array(is_match, pa.bool_())
            )

    pairs = members.filter("doc_id != leader").select("doc_id", "leader").distinct()
    candidates = _join_docs_and_leaders(pairs, parities).mapInArrow(
        filter_candidates, _EDGE_SCHEMA
    )
    return _join_docs_and_leaders(candidates, texts).mapInArrow(
        verify_candidates, _EDGE_SCHEMA
    )
