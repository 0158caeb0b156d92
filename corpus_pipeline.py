"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input columns, updating ``n_chars`` for rows whose text changed. Null text is
treated as empty, other nulls and extra columns pass through, and empty input produces empty output.

    spark-submit corpus_pipeline.py <data folder> <output folder>
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from wattmill.llm.corpus import working_space
from wattmill.llm.language_id import identify_languages, train_language_model
from wattmill.llm.line_dedup import drop_repeated_lines
from wattmill.llm.near_dedup import group_near_duplicates
from wattmill.llm.packing import assemble_sequences, tokenize_and_chunk, pack_tightly
from wattmill.llm.queries import PACKING_TOKENIZER, PIECE_COLUMNS
from wattmill.llm.suffix_dedup import remove_repeated_substrings
from wattmill.llm.words import get_vocabulary_path
from wattmill.session import build_session
from wattmill.sources.run import Run
from wattmill.sources.tables import DataFolder

MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or in which no language covers at least half the words.

    If no document has a ``lang`` label to train on, only the first rule applies.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(_wrap_rows(docs), model).filter(
        col("score") >= MIN_LANGUAGE_SHARE
    )
    return _unwrap_rows(identified_df, col("text"), changed=lit(False))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them only in the latest one.

    Documents that become blank are dropped.
    """
    deduped_df = drop_repeated_lines(_wrap_rows(docs), keep_last=True)
    return _unwrap_rows(deduped_df, col("text"), changed=col("n_dropped") > 0)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row for the earliest document in each near-duplicate cluster. Rows with a null ID are dropped."""
    canonical_df = group_near_duplicates(docs).filter("doc_id = class_id")
    return docs.join(
        canonical_df, docs["doc_id"] == canonical_df["class_id"], "left_semi"
    ).dropDuplicates(["doc_id"])


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes, keeping the first occurrence.

    Documents that become blank are dropped.
    """
    deduped_df = remove_repeated_substrings(_wrap_rows(docs), whole_characters=True)
    return _unwrap_rows(
        deduped_df, col("kept").cast("string"), changed=size("spans") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each chunk and its token ``ids`` a position in a sequence."""
    chunks_df = tokenize_and_chunk(docs, get_vocabulary_path(PACKING_TOKENIZER))
    return pack_tightly(chunks_df).select(*PIECE_COLUMNS, "ids")


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on a data folder's ``documents`` table.

    Each stage's output is materialized in the shared folder and cleaned up once the next stage completes.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return DataFolder(spark, sf_dir).as_stored("documents")
        _, stage = PIPELINE_STAGES[num_stages - 1]
        with working_space(spark) as materialize:
            return materialize(stage(spark, run_stages(num_stages - 1), sf_dir))

    return run_stages(len(PIPELINE_STAGES))


def main(arguments: list[str] | None = None) -> None:
    """Write the training ``sequences`` of a data folder's documents, and which ``pieces`` they hold."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder to write to")
    args = parser.parse_args(arguments)
    spark = build_session("corpus-pipeline")
    chunks_df = run(spark, args.data)
    output = Run(spark, "corpus_pipeline", args.output)
    output.write_table("pieces", chunks_df.drop("ids"))
    output.write_table("sequences", assemble_sequences(chunks_df))


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the rest in a ``row`` struct so operators cannot overwrite it."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unwrap_rows(wrapped_df: DataFrame, text: Column, changed: Column) -> DataFrame:
    row = col("row").withField("text", text)
    if "n_chars" in wrapped_df.schema["row"].dataType.names:
        row = row.withField(
            "n_chars", when(changed, length(text)).otherwise(col("row.n_chars"))
        )
    return (
        wrapped_df.filter(~changed | text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


if __name__ == "__main__":
    main()
