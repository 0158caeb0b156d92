import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, collect_by_doc_id
from tests.support import assert_same_rows, table
from wattmill.llm import exact_dedup
from wattmill.llm.corpus import lower_ascii
from wattmill.llm.exact_dedup import group_exact_duplicates, compute_salt


@pytest.mark.parametrize("digests_collide", [False, True])
def test_groups_are_exact_across_partitions_and_salts(
    spark, monkeypatch, digests_collide
):
    if digests_collide:
        monkeypatch.setattr(exact_dedup, "_digest", lambda text: length(text) % 2)
    distinct_texts = [
        *EDGE_CASE_TEXTS,
        "Ärger",
        "ärger",
        "äRGER",
        "long" * 100_000,
        "LONG" * 100_000,
    ]
    texts = [
        *distinct_texts,
        *random.Random(1).choices([*EDGE_CASE_TEXTS, *["Hot", "hOT"] * 5], k=300),
    ]
    keys = [(text or "").encode().lower() for text in texts]
    keep_id_by_key = {key: doc_id for doc_id, key in enumerate(keys)}
    groups_df = group_exact_duplicates(
        create_documents_df(spark, texts, 7),
        lower_ascii(col("text")),
        partitions_per_salt=2,
    )
    expected = [
        (keep_id_by_key[key], keys.count(key), keep_id_by_key[key] == doc_id)
        for doc_id, key in enumerate(keys)
    ]
    assert collect_by_doc_id(groups_df, "keep_id", "group_size", "kept") == expected


def test_salting_spreads_short_duplicates_from_a_single_partition(spark):
    docs = spark.range(6400, numPartitions=1).selectExpr(
        "id AS doc_id", "if(id < 50, repeat('x', 5000), '') AS text"
    )
    salt_counts = docs.groupBy("text", compute_salt(16)).count().collect()
    assert [count for text, _, count in salt_counts if text] == [50]
    assert max(count for _, _, count in salt_counts) < 150
    groups_df = (
        group_exact_duplicates(docs)
        .groupBy("keep_id", "group_size")
        .agg(F.count("*"), count_if("kept"))
    )
    assert_same_rows(groups_df, [(49, 50, 50, 1), (6399, 6350, 6350, 1)])


@pytest.mark.parametrize("partitions", [1, 4])
def test_handles_edge_case_rows(spark, partitions):
    records = [
        (1, "a", 0, None),
        (2, "a", 0, None),
        (2, "a", 0, None),
        (None, "a", None, "x"),
    ]
    docs = table(
        spark, "doc_id bigint, text string, salt int, digest string", records
    ).repartition(partitions)
    groups_df = group_exact_duplicates(docs, partitions_per_salt=1).drop("digest")
    assert_same_rows(groups_df, [(1, 2, 3, False), (2, 2, 3, False), (2, 2, 3, True)])
    assert group_exact_duplicates(docs.limit(0)).count() == 0
