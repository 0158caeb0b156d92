import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    collect_by_doc_id,
    random_text,
    read_sample_column,
)
from tests.support import table
from wattmill.llm.crf import forward_backward
from wattmill.llm.language_id import (
    identify_languages,
    label_words,
    train_language_model,
)
from wattmill.llm.queries import predicted_languages

# Synthetic languages distinguished by their alphabets. The word "la" appears in all of them.
ALPHABETS = {"north": "ptkaeil", "south": "bdgaoul", "east": "мираon"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    records = [
        (lang, f"{random_text(rng, 15, alphabet)} la")
        for lang, alphabet in ALPHABETS.items()
        for _ in range(60)
    ]
    records += [(None, "unlabelled"), ("north", None), ("digits", "12 34")]
    return train_language_model(table(spark, "lang string, text string", records))


def test_held_out_accuracy(spark, sample_dir):
    ground_truth = dict(
        zip(
            *(
                read_sample_column(sample_dir, "documents", column)
                for column in ("doc_id", "lang")
            )
        )
    )
    rows = predicted_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == ground_truth[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(ground_truth) and all(0 <= row.score <= 1 for row in rows)
    assert len(is_correct) > 30 and np.mean(is_correct) >= 0.95


def test_labels_code_switched_words_with_segment_language(spark, model):
    rng = random.Random(2)
    segment_langs = ["south", "east", "north", "south"]
    segments = [
        f"{random_text(rng, 6, ALPHABETS[lang])}, la 42 {random_text(rng, 6, ALPHABETS[lang])}."
        for lang in segment_langs
    ]
    words, null_text_words = collect_by_doc_id(
        label_words(create_documents_df(spark, [" ".join(segments), None]), model),
        "words",
    )
    assert (
        np.mean(
            [
                word.lang == lang
                for word, lang in zip(words, np.repeat(segment_langs, 13), strict=True)
            ]
        )
        > 0.95
    )
    assert [
        word.lang for word in words[6::13]
    ] == segment_langs and null_text_words == []
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_prediction_uses_full_text_of_long_documents(spark, model):
    rng = random.Random(3)
    text = f"{random_text(rng, 40_000, ALPHABETS['north'])} {random_text(rng, 60_000, ALPHABETS['east'])}"
    actual = collect_by_doc_id(
        identify_languages(create_documents_df(spark, [text, "p" * 100_000]), model),
        "lang_pred",
        "score",
    )
    assert actual == [
        ("east", pytest.approx(0.6, abs=0.01)),
        ("north", pytest.approx(1)),
    ]


def test_few_foreign_words_do_not_change_prediction_for_unsegmented_text(spark):
    rng = random.Random(5)
    cjk_texts = ["".join(rng.choices("日本語山川水火木金土", k=60)) for _ in range(41)]
    records = [("far", text) for text in cjk_texts[1:]] + [
        ("north", random_text(rng, 60)) for _ in range(40)
    ]
    model = train_language_model(table(spark, "lang string, text string", records))
    docs = create_documents_df(spark, [f"{cjk_texts[0]} {random_text(rng, 4)}"])
    assert collect_by_doc_id(identify_languages(docs, model), "lang_pred") == ["far"]


def test_handles_edge_case_rows(spark, model):
    texts = [None, "", "12 ... € ½", "BODUG", "BODUG"]
    schema = "doc_id bigint, text string, lang string, score string"
    docs = table(
        spark,
        schema,
        [
            (doc_id, text, None, "x")
            for doc_id, text in zip([1, 2, 3, None, None], texts)
        ],
    )
    assert model.languages == ("east", "north", "south")
    assert collect_by_doc_id(identify_languages(docs, model), "lang_pred") == [
        "und",
        "und",
        "und",
        "south",
        "south",
    ]
    assert (
        collect_by_doc_id(
            identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
        )
        == [("und", 0.0)] * 5
    )
    assert (
        identify_languages(docs.limit(0), train_language_model(docs.limit(0))).count()
        == 0
    )


@pytest.mark.parametrize("piece_words", [1, 2, 4, 512])
def test_forward_backward_matches_brute_force(piece_words):
    rng = np.random.default_rng(4)
    potentials = rng.random((3, 5))
    transition_weights = rng.random((3, 3))
    words = rng.integers(5, size=10)
    starts = np.array([0, 3, 4])
    marginals = np.zeros((3, 10))
    transition_counts = np.zeros((3, 3))
    for chain in np.split(np.arange(10), starts[1:]):
        paths = list(product(range(3), repeat=len(chain)))
        weights = [
            potentials[path, words[chain]].prod()
            * transition_weights[path[:-1], path[1:]].prod()
            for path in paths
        ]
        for path, probability in zip(paths, weights / np.sum(weights)):
            marginals[path, chain] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual = forward_backward(
        potentials, words, starts, transition_weights, piece_words
    )
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_evidence_propagates_across_chunks_but_not_across_documents():
    potentials = np.array([[1, 1], [1, 1e-9]])
    transition_weights = np.array([[1, 1e-6], [1e-6, 1]])
    words = (np.arange(6000) == 3000).astype(int)
    marginals, _ = forward_backward(
        potentials, words, np.array([0, 1024, 1024, 5000, 6000]), transition_weights
    )
    assert (marginals[0, 1024:5000] > 0.99).all()
    assert np.allclose(marginals[:, :1024], 0.5) and np.allclose(
        marginals[:, 5000:], 0.5
    )
