import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    collect_by_doc_id,
    random_text,
    read_sample_column,
)
from tests.support import table
from wattmill.llm import mixed_buckets, order_minhash
from wattmill.llm.components import connected_components
from wattmill.llm.near_dedup import group_near_duplicates
from wattmill.llm.order_minhash import OrderMinHash, count_banded_matches


def longest_common_subsequence(first, second):
    row = np.zeros(len(second) + 1, int)
    for item in first:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (second == item))
        )
    return row[-1]


def brute_force_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_near_dedup(texts):
    def is_similar(a, b):
        scaled_min_matches = (len(kmers[a]) + len(kmers[b])) * 4
        return (
            (kmer_counts[a] & kmer_counts[b]).total() * 9
            >= scaled_min_matches
            <= longest_common_subsequence(kmers[a], kmers[b]) * 9
        )

    words_by_doc = [
        re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower()) for text in texts
    ]
    kmers = [
        np.array([hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))])
        for words in words_by_doc
    ]
    kmer_counts = [Counter(doc_kmers.tolist()) for doc_kmers in kmers]
    return brute_force_components(
        len(texts),
        (pair for pair in combinations(range(len(texts)), 2) if is_similar(*pair)),
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def test_clusters_match_brute_force_near_threshold(spark, sample_dir):
    rng = random.Random(1)
    texts = [random_text(rng, size) for size in (8, 30, 150, 150, 150)]
    for _ in range(220):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 6)))
    long_text = random_text(rng, 5000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        apply_random_edits(rng, long_text, 400),
    ]
    texts += read_sample_column(sample_dir, "documents", "text")[:60]
    rng.shuffle(texts)
    expected = brute_force_near_dedup(texts)
    assert 60 < len(set(expected)) < 200
    assert (
        collect_by_doc_id(
            group_near_duplicates(create_documents_df(spark, texts), block_documents=8),
            "class_id",
        )
        == expected
    )


def test_detects_duplicates_with_different_typography_or_no_spaces(spark):
    rng = random.Random(6)
    latin_text = random_text(rng, 80)
    cjk_text, other_cjk_text = (
        "".join(chr(rng.randrange(0x4E00, 0x5000)) for _ in range(300))
        for _ in range(2)
    )
    texts = [
        latin_text,
        latin_text.replace(" ", " "),
        latin_text.replace(" ", " — "),
        cjk_text,
        cjk_text[3:] + "語",
        other_cjk_text,
    ]
    assert collect_by_doc_id(
        group_near_duplicates(create_documents_df(spark, texts)), "class_id"
    ) == [0, 0, 0, 3, 3, 5]


def test_skips_comparing_texts_that_only_share_boilerplate(spark, monkeypatch):
    def spy_tiles(members, block_documents):
        tiled_doc_ids.update(row.doc_id for row in members.collect())
        return original_tiles(members, block_documents)

    rng = random.Random(5)
    tiled_doc_ids = set()
    original_tiles = mixed_buckets._tiles
    monkeypatch.setattr(mixed_buckets, "_tiles", spy_tiles)
    monkeypatch.setattr(mixed_buckets, "KMERS_PER_SHARD", 2000)
    boilerplate = random_text(rng, 150)
    texts = [f"{boilerplate} {random_text(rng, 50)}" for _ in range(300)]
    texts.append(apply_random_edits(rng, texts[-1], 3))
    assert collect_by_doc_id(
        group_near_duplicates(create_documents_df(spark, texts), block_documents=1),
        "class_id",
    ) == [*range(300), 299]
    assert len(tiled_doc_ids) < 150


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    first = random_text(rng, 200)
    second = random_text(rng, 200)
    texts = [
        None,
        "",
        " \n",
        "?!",
        "...",
        "Two words",
        "two, WORDS.",
        f"{first} {second}",
        f"{second} {first}",
    ]
    records = [
        *((doc_id, text, 0) for doc_id, text in enumerate(texts)),
        (5, "Two words", 0),
        (None, "?!", None),
    ]
    docs = table(spark, "doc_id bigint, text string, class_id int", records)
    assert collect_by_doc_id(group_near_duplicates(docs), "class_id") == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
        7,
        8,
    ]
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(sketches=200)
    rng = random.Random(3)
    parts = [random_text(rng, 300) for _ in range(8)]
    texts = [
        " ".join(parts),
        apply_random_edits(rng, " ".join(parts), 5),
        " ".join(parts[::-1]),
        " ".join(parts * 4),
    ]
    original, *variants = (
        minhash.sketch(kmers)[0] for kmers in minhash.kmers(pa.array(texts))
    )
    edited_match_rate, reordered_match_rate, repeated_match_rate = (
        (original == keys).mean() for keys in variants
    )
    assert (
        edited_match_rate > 0.8
        and reordered_match_rate < 0.05
        and repeated_match_rate < 0.05
    )


@pytest.mark.parametrize("words", [8, 9, 10, 11])
def test_short_texts_share_a_sketch_after_appending_a_word(words):
    minhash = OrderMinHash()
    rng = random.Random(words)
    texts = [random_text(rng, words) for _ in range(2000)]
    for original, extended in zip(
        minhash.kmers(pa.array(texts)),
        minhash.kmers(pa.array([f"{text} more" for text in texts])),
    ):
        assert minhash.is_similar(original, extended) and set(
            minhash.sketch(original)[0]
        ) & set(minhash.sketch(extended)[0])


@settings(deadline=None, max_examples=300)
@given(
    *[st.lists(st.integers(0, 3), min_size=1, max_size=40)] * 2,
    st.sampled_from([0.3, 0.5, 0.8]),
)
def test_banded_alignment_agrees_with_full_alignment(first, second, threshold):
    first, second = sorted(
        (np.array(items, np.uint64) for items in (first, second)), key=len
    )
    matches = longest_common_subsequence(first, second)
    minhash = OrderMinHash(threshold=threshold)
    is_similar = matches / (len(first) + len(second) - matches) >= threshold
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(order_minhash, "ALIGNED_AT_ONCE", 3)
        patch.setattr(order_minhash, "NARROWEST_BAND", 1)
        assert (
            count_banded_matches(first, second, 0)
            <= matches
            == count_banded_matches(first, second, len(first) - int(matches))
        )
        assert minhash.is_similar(first, second) == is_similar
    if is_similar:
        sizes = np.array([len(first), len(second)])
        parities = [minhash.sketch(first)[1], minhash.sketch(second)[1]]
        assert minhash.may_be_similar(sizes, parities, np.array([[0], [1]]))[0]


def test_connected_components_across_multiple_tasks(spark):
    nodes = random.Random(4).sample(range(120), 120)
    edges = [
        *zip(nodes[:50], nodes[1:51]),
        *((nodes[60], node) for node in nodes[60:110]),
        (nodes[118], nodes[119]),
    ]
    component_by_node = dict(
        connected_components(
            table(spark, "a bigint, b bigint", edges), links_per_task=40
        ).collect()
    )
    assert [
        component_by_node.get(node, node) for node in range(120)
    ] == brute_force_components(120, edges)
