import random
from collections import defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_by_doc_id,
    random_text,
)
from tests.support import table
from wattmill.llm.corpus import select_texts_with_id, text_bytes
from wattmill.llm.line_dedup import (
    MAX_BROADCAST_WORDS,
    drop_repeated_lines,
    find_candidate_lines,
)

BROADCAST_AND_JOIN_CASES = pytest.mark.parametrize("limit", [MAX_BROADCAST_WORDS, 0])


def brute_force_line_dedup(texts, min_chars, min_documents, choose_keep_id):
    doc_ids_by_key = defaultdict(set)
    lines_by_doc = [
        [
            (line, line.encode().strip().lower().decode())
            for line in (text or "").split("\n")
        ]
        for text in texts
    ]
    for doc_id, lines in enumerate(lines_by_doc):
        for _, key in lines:
            doc_ids_by_key[key].add(doc_id)
    keep_id_by_key = {
        key: choose_keep_id(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= min_chars and len(ids) >= min_documents
    }
    for doc_id, lines in enumerate(lines_by_doc):
        retained_lines = [
            line for line, key in lines if keep_id_by_key.get(key, doc_id) == doc_id
        ]
        yield "\n".join(retained_lines), len(lines), len(lines) - len(retained_lines)


@BROADCAST_AND_JOIN_CASES
@pytest.mark.parametrize("min_documents, choose", [(2, min), (5, max)])
def test_matches_brute_force(spark, limit, min_documents, choose):
    rng = random.Random(1)
    line_pool = [
        "é" * 9,
        "é" * 10,
        "É" * 10,
        "",
        *["a hot line of text"] * 30,
        *(random_text(rng, 3) for _ in range(120)),
    ]
    formatters = [str, str.title, " \t{}\r".format, "\u00a0{}".format]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(line_pool, k=6))
        for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *texts[:75],
        "only in this one\n" * 9,
        "a hot line of text\nx\n" * 50_000,
        *texts[75:],
    ]
    deduped_df = drop_repeated_lines(
        create_documents_df(spark, texts), 10, min_documents, choose is max, limit
    )
    assert collect_by_doc_id(deduped_df, "text", "n_lines", "n_dropped") == list(
        brute_force_line_dedup(texts, 10, min_documents, choose)
    )


@BROADCAST_AND_JOIN_CASES
def test_candidate_lines_have_few_false_positives(spark, limit):
    texts = [f"line number {number}" for number in [*range(5000), *range(10)]]
    candidates = find_candidate_lines(
        select_texts_with_id(create_documents_df(spark, texts), text_bytes()), 5, limit
    ).collect()
    assert {*range(10), *range(5000, 5010)} <= {row.doc_id for row in candidates}
    assert len(candidates) < 150


def test_handles_edge_case_rows(spark):
    records = [
        (1, "shared", 0, 1),
        (2, "shared", 0, 2),
        *[(3, "twice", 0, 3)] * 2,
        (None, "shared", None, None),
    ]
    docs = table(
        spark, "doc_id bigint, text string, n_lines int, _spare_0 int", records
    )
    actual = collect_by_doc_id(
        drop_repeated_lines(docs, 3, 2), "text", "n_lines", "_spare_0"
    )
    assert actual == [
        ("shared", 1, 1),
        ("", 1, 2),
        ("twice", 1, 3),
        ("twice", 1, 3),
        ("shared", 1, None),
    ]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
