"""Find exact duplicate documents with a three-stage salted aggregation that avoids skew from hot keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from wattmill.llm.corpus import select_texts_with_id, text_or_empty, working_space
from wattmill.operators.joins import lookup_join

PARTITIONS_PER_SALT = 16
# Texts below this size get extra salts: a partition can hold far more copies, and they are cheap to reshuffle.
SHORT_TEXT_BYTES = 4096
MAX_SHORT_TEXT_SALTS = 64


def group_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    partitions_per_salt: int = PARTITIONS_PER_SALT,
) -> DataFrame:
    """Group documents with identical ``content`` (``text`` by default), keeping the largest ID in each group.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    1. Each input partition combines its own duplicates in a map-side partial aggregation.
    2. Partial results are merged by digest and salt. Each salt covers ``partitions_per_salt`` input
       partitions and, for short texts, only a subset of their IDs. This bounds each group's member
       list regardless of the number of duplicates.
    3. Only one representative per salted group shuffles its content for the global comparison.

    Every stage also groups by the full content, so hash collisions cannot produce false duplicates.

    Null text is treated as empty, and rows with a null ``doc_id`` are dropped. Repeated rows are all
    counted and returned, with exactly one row per group marked ``kept``. Empty input gives empty output.
    """
    texts = select_texts_with_id(
        docs, text_or_empty() if content is None else coalesce(content, lit(""))
    )
    salted_groups = (
        texts.withColumns(
            {"digest": _digest(col("text")), "salt": compute_salt(partitions_per_salt)}
        )
        .groupBy("digest", "salt", "text")
        .agg(sort_array(collect_list("doc_id"), asc=False).alias("members"))
        .withColumns({"winner": col("members")[0], "copies": size("members")})
    )
    # Duplicates stay in the data without their text, each in its own window partition, so one pass yields all rows.
    members = salted_groups.select(
        "*", posexplode("members").alias("place", "doc_id")
    ).select(
        "doc_id",
        "digest",
        "salt",
        "winner",
        "copies",
        when(col("place") == 0, col("text")).alias("text"),
        when(col("place") > 0, col("doc_id")).alias("loser"),
    )
    rank_window = Window.partitionBy("digest", "loser", "text").orderBy(
        desc("doc_id"), "salt"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result_columns = {
        "keep_id": F.max("doc_id").over(group_window),
        "group_size": F.sum("copies").over(group_window),
        "kept": col("loser").isNull() & (row_number().over(rank_window) == 1),
    }
    with working_space(docs.sparkSession) as persist_result:
        combined = persist_result(
            members.withColumns(result_columns).drop("text", "copies")
        )

    join_keys = ["digest", "salt", "winner"]
    representatives = combined.filter("loser IS NULL")
    duplicates = combined.filter("loser IS NOT NULL").drop("keep_id", "group_size")
    resolved = lookup_join(
        duplicates,
        representatives.filter("group_size > 1").select(
            *join_keys, "keep_id", "group_size"
        ),
        join_keys,
        "inner",
    )
    return representatives.unionByName(resolved).select(
        "doc_id", "keep_id", "group_size", "kept", "digest"
    )


def compute_salt(partitions_per_salt: int) -> Column:
    """Compute a salt from the partition ID, ``doc_id`` and ``text`` size, independent of row order in the partition."""
    num_buckets = ceil(
        SHORT_TEXT_BYTES
        / (octet_length("text") + SHORT_TEXT_BYTES // MAX_SHORT_TEXT_SALTS)
    )
    partition_group = floor(spark_partition_id() / partitions_per_salt)
    return partition_group * MAX_SHORT_TEXT_SALTS + pmod(
        xxhash64("doc_id"), num_buckets
    )


def _digest(text: Column) -> Column:
    return sha2(text, 256)
