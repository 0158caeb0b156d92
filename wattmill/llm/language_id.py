"""Identify the languages of words and documents with a conditional random field."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from wattmill.llm.buffers import split_arrays_by_bytes
from wattmill.llm.corpus import broadcast_with_code, valid_utf8_text, with_struct_fields
from wattmill.llm.crf import LanguageModel, split_words_with_letters
from wattmill.operators.joins import lookup_join
from wattmill.sources.workspace import materialized, scratch_scope

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 8000
EXCERPT_CHARS = 1000
# Divided by the number of languages to get the bytes of text per inference batch.
INFERENCE_BATCH_BYTES = 16 << 20


def train_language_model(
    docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    excerpt_chars: int = EXCERPT_CHARS,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``sample_documents`` documents.

    The sample is balanced across languages as far as the data allows, and each document contributes one
    excerpt of at most ``excerpt_chars`` characters. Documents and excerpts are selected by a hash of the
    text. Rows with a null ``lang`` or no letters are ignored; if none remain, the model has no languages.
    """
    labelled = docs.select("lang", valid_utf8_text().alias("text")).filter(
        "lang IS NOT NULL"
    )
    with scratch_scope():
        with_counts = lookup_join(
            labelled, materialized(labelled.groupBy("lang").count()), ["lang"], "inner"
        )
        hash_bucket = pmod(xxhash64("text"), "count")
        start = (
            pmod(F.hash("text"), greatest(length("text") - excerpt_chars + 1, lit(1)))
            + 1
        )
        excerpts = with_counts.filter(hash_bucket < sample_documents).select(
            hash_bucket.alias("turn"),
            "lang",
            substring("text", start, excerpt_chars).alias("excerpt"),
        )
        excerpts = excerpts.filter(col("excerpt").rlike(r"\p{L}")).distinct()
        sample = excerpts.orderBy(*excerpts.columns).limit(sample_documents).toArrow()
    return LanguageModel.fit(
        sample["excerpt"].combine_chunks(), sample["lang"].to_pylist()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the dominant language of ``text``, and ``score``, its expected fraction of the words.

    The prediction uses every word of the text and no other column. Null texts and texts without letters
    get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the language that
    sorts first. Rows are labelled independently, so duplicates and nulls in other columns pass through.
    """
    return with_struct_fields(
        docs,
        _apply_model(
            docs, model, _identify_batch, "struct<lang_pred: string, score: double>"
        ),
    )


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``words`` array with the ``word``, ``lang`` and ``score`` of each word in ``text`` that contains a letter.

    The array is empty where :func:`identify_languages` returns ``und``.
    """
    return_type = "array<struct<word: string, lang: string, score: double>>"
    return docs.withColumn(
        "words", _apply_model(docs, model, _label_words_batch, return_type)
    )


def _apply_model(
    docs: DataFrame,
    model: LanguageModel,
    predict_batch: Callable[[LanguageModel, pa.Array], pa.Array],
    return_type: str,
) -> Column:
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    max_bytes = INFERENCE_BATCH_BYTES // max(len(model.languages), 8)

    @arrow_udf(return_type)
    def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            predict_batch(broadcast_model.value, texts)
            for texts in split_arrays_by_bytes(arrays, max_bytes)
        )

    return predict(valid_utf8_text() if model.languages else lit(""))


def _identify_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    vocabulary, word_ids, offsets = split_words_with_letters(texts)
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if len(word_ids):
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        totals = np.add.reduceat(
            model.marginals(vocabulary, word_ids, offsets),
            offsets[nonempty_rows],
            axis=1,
            dtype=float,
        )
        languages[nonempty_rows] = np.array(model.languages, object)[
            totals.argmax(axis=0)
        ]
        scores[nonempty_rows] = totals.max(axis=0) / totals.sum(axis=0)
    return pa.StructArray.from_arrays(
        [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
    )


def _label_words_batch(model: LanguageModel, texts: pa.Array) -> pa.ListArray:
    vocabulary, word_ids, offsets = split_words_with_letters(texts)
    marginals = (
        model.marginals(vocabulary, word_ids, offsets)
        if len(word_ids)
        else np.zeros((1, 0))
    )
    languages = pa.array(model.languages, pa.string()).take(marginals.argmax(axis=0))
    fields = [vocabulary.take(word_ids), languages, marginals.max(axis=0).astype(float)]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["word", "lang", "score"])
    )
