"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    translate,
    when,
)

from wattmill.sources.workspace import scratch_scope, ship_package

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the raw bytes of the text column, treating null as empty."""
    return text_or_empty(column).cast("binary")


def valid_utf8_text(column: str = "text") -> Column:
    """Return text that Python can decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def select_texts_with_id(docs: DataFrame, text: Column) -> DataFrame:
    """Select ``doc_id`` and the ``text`` expression, dropping rows with a null ID."""
    return docs.select(col("doc_id").cast("bigint"), text.alias("text")).filter(
        "doc_id IS NOT NULL"
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name.

    The struct is wrapped in ``explode`` so that filter pushdown cannot cause it to be evaluated twice.
    """
    temp_col = _unused_column_name(df)
    struct_df = df.withColumn(temp_col, explode(array(struct)))
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def join_lookup_column(
    docs: DataFrame, lookup_df: DataFrame, value_col: str
) -> tuple[DataFrame, str]:
    """Left join one lookup column on ``doc_id``, returning the result and the column's temporary name.

    The lookup table is never broadcast: it grows with the corpus, and its arrays use roughly ten times
    the memory that Spark would estimate from the file size.
    """
    temp_col = _unused_column_name(docs)
    return (
        docs.join(
            lookup_df.select("doc_id", col(value_col).alias(temp_col)).hint("merge"),
            "doc_id",
            "left",
        ),
        temp_col,
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value and ship the package code that Python tasks need to use it."""
    ship_package(spark)
    return spark.sparkContext.broadcast(value)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope in which Spark also deletes each query's shuffle files as soon as it finishes.

    Steps in the block write their results to shared storage, so the shuffle files are never read again.
    """
    ship_package(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope() as persist_result:
            yield persist_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def _unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare_{suffix}") not in existing_names
    )
