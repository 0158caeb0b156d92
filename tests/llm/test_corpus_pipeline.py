import random

from pyspark.sql.types import StructType

from corpus_pipeline import PIPELINE_STAGES, main, run
from tests.llm.support import random_text
from tests.support import table, write_parquet

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, row int"


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [
        random_text(rng, 120, "aeioustr" if i % 2 else "äöüßnmkz") for i in range(20)
    ]
    clean_texts[19] = random_text(rng, 60_000, "aeioustr")
    boilerplate = random_text(rng, 10)
    passage = random_text(rng, 60)
    texts = dict(enumerate(clean_texts)) | {
        20: None,
        21: "123 456",
        22: clean_texts[1] + " more",
        23: clean_texts[3].upper(),
    }
    texts |= {
        doc_id: f"{random_text(rng, 50)}\n{boilerplate}" for doc_id in range(30, 35)
    }
    texts |= {
        40: f"{random_text(rng, 80)}<{passage}",
        41: f"{random_text(rng, 80)}>{passage}",
    }
    records = [
        (
            doc_id,
            text,
            "de" if "ä" in (text or "") else "en",
            None,
            len(text or ""),
            "x",
            doc_id,
        )
        for doc_id, text in texts.items()
    ]
    docs = table(
        spark, DOCUMENT_SCHEMA, [*records, records[0], (None, *records[2][1:])]
    )
    results = []
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())

    *filtered, chunks = results
    identified, line_deduped, near_deduped, suffix_deduped = (
        {row.doc_id: row.text for row in rows} for rows in filtered
    )
    assert texts.keys() - identified.keys() == {20, 21}
    assert line_deduped == identified | {
        doc_id: texts[doc_id].split("\n")[0] for doc_id in range(30, 34)
    }
    assert line_deduped.keys() - near_deduped.keys() == {22, 23, None} and len(
        filtered[2]
    ) == len(near_deduped)
    assert suffix_deduped == near_deduped | {41: texts[41].removesuffix(passage)}
    assert [suffix_deduped[doc_id] for doc_id in range(20)] == clean_texts
    assert all(
        row[3:] == (None, len(row.text), "x", row.doc_id) for row in filtered[-1]
    )
    assert {chunk.doc_id for chunk in chunks} == suffix_deduped.keys()


def test_cli_writes_packed_sequences(spark, sample_dir, tmp_path):
    main([sample_dir, str(tmp_path)])
    chunks, sequences = (
        spark.read.parquet(str(tmp_path / name)).collect()
        for name in ("pieces", "sequences")
    )
    assert {len(row.ids) for row in sequences} == {4 * 1024}
    assert (
        sum(sum(row.lengths) for row in sequences)
        == sum(row.length for row in chunks)
        > 990 * len(sequences)
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_parquet(
        tmp_path / "documents.parquet", StructType.fromDDL(DOCUMENT_SCHEMA), []
    )
    assert run(spark, str(tmp_path)).count() == 0
