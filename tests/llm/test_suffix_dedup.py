import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_by_doc_id,
    random_text,
    read_sample_column,
)
from tests.support import assert_same_rows, table
from wattmill.llm.corpus import select_texts_with_id, text_bytes
from wattmill.llm.queries import repeated_passage_report
from wattmill.llm.suffix_dedup import remove_repeated_substrings, sample_splitters
from wattmill.llm.suffixes import AnchorScheme, multikey_quicksort


def brute_force_substring_dedup(texts, window):
    """Yield the removed spans and remaining bytes of each text."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield [match.span() for match in re.finditer(b"x+", removal_mask)], remaining


def generate_overlapping_texts(seed, window):
    """Generate texts by concatenating random excerpts of half to twice the window length."""
    rng = random.Random(seed)
    sources = [
        random_text(rng, 150),
        random_text(rng, 150, "aé日\x00"),
        "ab" * 300,
        "\x00" * 400,
        random_text(rng, 4) * 30,
    ]

    def sample_excerpt():
        return rng.choice(sources)[rng.randrange(300) :][
            : rng.randint(window // 2, 2 * window)
        ]

    concatenated = [
        random_text(rng, 2).join(sample_excerpt() for _ in range(rng.randint(1, 4)))
        for _ in range(120)
    ]
    long_text = random_text(rng, 15_000)
    return [
        *EDGE_CASE_TEXTS,
        *concatenated,
        long_text + long_text[500:40_000],
        *concatenated[:5],
    ]


@pytest.mark.parametrize(
    "window, bucket_suffixes", [(100, 10**6), (100, 1500), (23, 3000), (5, 30_000)]
)
def test_matches_brute_force_for_any_bucket_size(spark, window, bucket_suffixes):
    texts = generate_overlapping_texts(window, window)
    deduped_df = remove_repeated_substrings(
        create_documents_df(spark, texts), window, bucket_suffixes=bucket_suffixes
    )
    assert collect_by_doc_id(deduped_df, "spans", "kept") == list(
        brute_force_substring_dedup(texts, window)
    )


def test_frequent_line_is_distributed_and_deduplicated_across_buckets(spark):
    rng = random.Random(2)
    line = random_text(rng, 16)[:95]
    affixes = [random_text(rng, 2) for _ in range(40)]
    texts = [rng.choice(affixes) + line + rng.choice(affixes) for _ in range(2000)]
    splitters = sample_splitters(
        select_texts_with_id(create_documents_df(spark, texts), text_bytes()),
        AnchorScheme(100),
        128,
    )
    assert np.unique_counts(splitters).counts.max() > 1
    deduped_df = remove_repeated_substrings(
        create_documents_df(spark, texts), bucket_suffixes=128
    )
    assert collect_by_doc_id(deduped_df, "spans", "kept") == list(
        brute_force_substring_dedup(texts, 100)
    )


def test_report_matches_brute_force_on_sample_documents(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            zip(
                *(
                    read_sample_column(sample_dir, "documents", name)
                    for name in ("doc_id", "text")
                )
            )
        )
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, text, (spans, remaining) in zip(
            doc_ids, texts, brute_force_substring_dedup(texts, 100)
        )
    ]
    assert_same_rows(repeated_passage_report(spark, sample_dir), expected)


def test_whole_characters_option_respects_utf8_boundaries(spark):
    docs_df = create_documents_df(spark, ["ä shared passage é", "xŤ shared passage èy"])
    assert (
        collect_by_doc_id(remove_repeated_substrings(docs_df, 10), "kept")[1]
        == b"x\xc5\xa8y"
    )
    assert (
        collect_by_doc_id(
            remove_repeated_substrings(docs_df, 10, whole_characters=True), "kept"
        )[1]
        == b"xy"
    )


def test_handles_edge_case_rows(spark):
    records = [
        *[(1, "abcdefgh", 0)] * 2,
        (2, "-abcdefgh", 0),
        (2, "xy", 0),
        (None, "abcdefgh", None),
    ]
    docs_df = table(spark, "doc_id bigint, text string, spans int", records)
    expected = [
        (1, b"abcdefgh"),
        (1, b"abcdefgh"),
        (2, b"-"),
        (2, b"x"),
        (None, b"abcdefgh"),
    ]
    assert_same_rows(
        remove_repeated_substrings(docs_df, 4).select("doc_id", "kept"), expected
    )
    assert remove_repeated_substrings(docs_df.limit(0)).count() == 0


@settings(deadline=None)
@given(
    arrays(
        np.uint8,
        st.tuples(st.integers(0, 40), st.integers(0, 20)),
        elements=st.sampled_from([0, 1, 255]),
    )
)
def test_multikey_quicksort_returns_lexicographic_order(strings):
    order = multikey_quicksort(strings)
    assert sorted(order) == list(range(len(strings))) and strings[
        order
    ].tolist() == sorted(strings.tolist())
