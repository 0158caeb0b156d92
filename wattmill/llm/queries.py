"""Predefined queries that apply each corpus operator to a full table in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, sha2, size, when

from wattmill.llm import bpe
from wattmill.llm.corpus import lower_ascii, text_bytes, text_or_empty
from wattmill.llm.exact_dedup import group_exact_duplicates
from wattmill.llm.html_extraction import (
    NodeModel,
    extract_main_text,
    build_training_examples,
)
from wattmill.llm.language_id import identify_languages, train_language_model
from wattmill.llm.line_dedup import drop_repeated_lines
from wattmill.llm.near_dedup import group_near_duplicates
from wattmill.llm.packing import CONTEXT_WINDOW, tokenize_and_chunk, pack_tightly
from wattmill.llm.pivot_search import PivotIndex, quantize
from wattmill.llm.suffix_dedup import remove_repeated_substrings
from wattmill.llm.words import TOKEN_ID_DTYPE, get_vocabulary_path
from wattmill.sources.tables import DataFolder

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token training sequences and return each chunk's position."""
    chunks_df = tokenize_and_chunk(
        _read_documents(spark, data_dir), get_vocabulary_path(PACKING_TOKENIZER)
    )
    # Full-length chunks are never split again, so this report only needs the checksum of their token ids.
    chunks_df = chunks_df.withColumn(
        "ids", when(col("length") < CONTEXT_WINDOW, col("ids"))
    )
    return pack_tightly(chunks_df).select(*PIECE_COLUMNS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(get_vocabulary_path(MULTILINGUAL_RANKS))
    return bpe.round_trip(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        _sha256("ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate such as menus, ads and comments."""
    pages_df = DataFolder(spark, data_dir).as_stored("pages")
    extracted_df = extract_main_text(
        pages_df, NodeModel.fit(build_training_examples(pages_df))
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one kept from each cluster."""
    return group_near_duplicates(_read_documents(spark, data_dir)).withColumn(
        "kept", expr("doc_id = class_id")
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and flag the latest document in each group as kept."""
    groups_df = group_exact_duplicates(
        _read_documents(spark, data_dir), lower_ascii(text_or_empty())
    )
    return groups_df.withColumnRenamed("digest", "text_sha256")


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line deduplication per document. Long lines in five or more documents are kept only in the latest."""
    deduped_df = drop_repeated_lines(_read_documents(spark, data_dir), keep_last=True)
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report substring deduplication per document. Repeats of 100+ bytes are kept only at their first occurrence."""
    num_bytes = length(text_bytes()).cast("bigint")
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbors of every 20th embedding, ranked by quantized inner product."""
    embeddings_df = DataFolder(spark, data_dir).as_stored("embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return PivotIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), k=20
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs_df = _read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = train_language_model(docs_df.filter("NOT held_out"))
    return identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).as_stored("documents")


def _sha256(col_name: str) -> Column:
    return sha2(col_name, 256)
