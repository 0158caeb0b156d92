import random
import zlib
from itertools import combinations_with_replacement, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, read_sample_column
from tests.support import assert_same_rows, table
from wattmill.errors import InputError
from wattmill.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
    pack_tightly,
)
from wattmill.llm.packing_plan import (
    enumerate_packing_strategies,
    plan_packing,
    solve_repeat_counts,
)
from wattmill.llm.queries import PACKING_TOKENIZER, PIECE_COLUMNS, packed_pieces
from wattmill.llm.words import TOKEN_ID_DTYPE, get_vocabulary_path

HISTOGRAMS = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 40]), min_size=1, max_size=24
).map(lambda n: np.array([0, *n]))


def tokenize_texts(texts):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(PACKING_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_ID_DTYPE,
        )
        for text in texts
    ]


def validate_and_count_sequences(placements, max_length):
    """Check that (sequence_id, offset, length) placements are contiguous and fit ``max_length``; return the sequence count."""
    num_sequences = 0
    for sequence_id, pieces in groupby(
        sorted(placements), lambda placement: placement[0]
    ):
        next_offset = 0
        for _, offset, length in pieces:
            assert offset == next_offset
            next_offset += length
        assert sequence_id == num_sequences and next_offset <= max_length
        num_sequences += 1
    return num_sequences


def assert_optimal_packing(rows, token_ids_by_doc, max_length):
    """Assert that the pieces cover every token exactly once and use the minimum number of sequences."""
    covered_tokens = dict.fromkeys(token_ids_by_doc, 0)
    for row in sorted(rows):
        ids = token_ids_by_doc[row.doc_id]
        assert row.length > 0 and (row.start, row.doc_tokens) == (
            covered_tokens[row.doc_id],
            len(ids),
        )
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length])
        covered_tokens[row.doc_id] += row.length
    assert covered_tokens == {
        doc_id: len(ids) for doc_id, ids in token_ids_by_doc.items()
    }
    num_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], max_length
    )
    assert num_sequences == -(-sum(covered_tokens.values()) // max_length)


def test_packing_covers_every_token_once_with_low_padding(spark, sample_dir):
    doc_ids, texts = (
        read_sample_column(sample_dir, "documents", name) for name in ("doc_id", "text")
    )
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        pack_pieces(tokenize_and_chunk(docs_df, get_vocabulary_path(PACKING_TOKENIZER)))
        .select(*PIECE_COLUMNS)
        .collect()
    )
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 1024]),
            zlib.crc32(ids[start : start + 1024]),
            len(ids),
        )
        for doc_id, ids in zip(doc_ids, tokenize_texts(texts))
        for start in range(0, len(ids), 1024)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    num_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 1024
    )
    assert sum(row.length for row in rows) > 0.97 * 1024 * num_sequences


def test_tight_packing_splits_few_sample_documents(spark, sample_dir):
    doc_ids, texts = (
        read_sample_column(sample_dir, "documents", name) for name in ("doc_id", "text")
    )
    rows = packed_pieces(spark, sample_dir).collect()
    assert_optimal_packing(rows, dict(zip(doc_ids, tokenize_texts(texts))), 1024)
    assert len({row.doc_id for row in rows if row.start % 1024}) < len(texts) / 5


def test_tight_packing_is_optimal_when_no_two_pieces_fit_together(spark):
    texts = [
        " ".join(random.Random(seed).choices("abcdefg", k=18)) for seed in range(700)
    ]
    pieces_df = tokenize_and_chunk(
        create_documents_df(spark, texts), get_vocabulary_path(PACKING_TOKENIZER), 32
    )
    assert pack_pieces(pieces_df, 32).select("sequence_id").distinct().count() == len(
        texts
    )
    rows = pack_tightly(pieces_df, 32).collect()
    assert_optimal_packing(rows, dict(enumerate(tokenize_texts(texts))), 32)
    assert all(zlib.crc32(row.ids) == row.ids_crc32 for row in rows)


@pytest.mark.parametrize("pack", [pack_pieces, pack_tightly])
def test_edge_case_texts_round_trip_through_assembled_sequences(spark, pack):
    texts = [*EDGE_CASE_TEXTS, "long " * 20_000]
    packed_df = pack(
        tokenize_and_chunk(
            create_documents_df(spark, texts),
            get_vocabulary_path(PACKING_TOKENIZER),
            16,
        ),
        16,
    )
    sequences = {
        row[0]: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in assemble_sequences(packed_df, 16).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {16}
    reconstructed = [[] for _ in texts]
    for row in sorted(packed_df.collect()):
        reconstructed[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert reconstructed == [ids.tolist() for ids in tokenize_texts(texts)]


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS start", "if(id % 2 = 0, 5, id % 31 + 1) AS length"
    )
    rows = pack_pieces(pieces_df.repartition(2), 32).collect()
    validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 32
    )
    assert len(rows) == 6000
    assert_same_rows(pack_pieces(pieces_df.repartition(7), 32), rows)


@pytest.mark.parametrize("pack", [pack_pieces, pack_tightly])
def test_handles_edge_case_rows(spark, pack):
    docs_df = table(
        spark,
        "doc_id bigint, text string, length int",
        [(1, "a b", 0), (1, "a b", 0), (None, "c", None)],
    )
    pieces_df = tokenize_and_chunk(
        docs_df, get_vocabulary_path(PACKING_TOKENIZER), 8
    ).selectExpr("*", "1 AS rank", "'x' AS offset")
    rows = pack(pieces_df, 8).collect()
    assert (
        validate_and_count_sequences(
            [(row.sequence_id, row.offset, row.length) for row in rows], 8
        )
        == 1
    )
    assert [row.rank for row in rows] == [1, 1, 1]
    assert pack(pieces_df.limit(0), 8).count() == 0
    with pytest.raises(InputError):
        pack(pieces_df, 2)


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(1, 4))
def test_repeat_counts_are_non_negative_least_squares_optimum(histogram, depth):
    max_length = len(histogram) - 1
    strategies = enumerate_packing_strategies(histogram, depth)
    length_combinations = combinations_with_replacement(
        [0, *np.flatnonzero(histogram)], depth
    )
    assert sorted(map(tuple, strategies)) == [
        lengths for lengths in length_combinations if sum(lengths) == max_length
    ]

    packing_matrix = (strategies[:, :, None] == np.arange(1, max_length + 1)).sum(
        axis=1
    )
    repeat_counts = solve_repeat_counts(strategies, histogram)
    neg_gradient = packing_matrix @ (histogram[1:] - repeat_counts @ packing_matrix)
    assert (
        (repeat_counts >= 0).all()
        and (neg_gradient < 0.26).all()
        and np.allclose(neg_gradient[repeat_counts > 0], 0, atol=1e-6)
    )


@settings(deadline=None)
@given(HISTOGRAMS)
def test_plan_assigns_every_piece_once(histogram):
    assignments = [
        (slot, index)
        for slot in plan_packing(histogram, 3)
        for index in range(slot.pieces)
    ]
    ranks = sorted(
        (slot.length, slot.first_rank + index) for slot, index in assignments
    )
    assert ranks == [
        (length, rank)
        for length, count in enumerate(histogram)
        for rank in range(count)
    ]
    placements = [
        (s.first_sequence + n // s.copies, s.offset + n % s.copies * s.length, s.length)
        for s, n in assignments
    ]
    validate_and_count_sequences(placements, len(histogram) - 1)


@settings(deadline=None)
@given(HISTOGRAMS)
def test_plan_with_splitting_assigns_every_token_once_in_fewest_sequences(histogram):
    max_length = len(histogram) - 1
    assignments = [
        (slot, index)
        for slot in plan_packing(histogram, 3, may_cut=True)
        for index in range(slot.pieces)
    ]
    tokens = sorted(
        (s.length, s.first_rank + n, s.skipped + pos)
        for s, n in assignments
        for pos in range(s.taken)
    )
    pieces = [
        (length, rank)
        for length, count in enumerate(histogram)
        for rank in range(count)
    ]
    assert tokens == [
        (length, rank, pos) for length, rank in pieces for pos in range(length)
    ]
    placements = [
        (s.first_sequence + n // s.copies, s.offset + n % s.copies * s.taken, s.taken)
        for s, n in assignments
    ]
    assert validate_and_count_sequences(placements, max_length) == -(
        -len(tokens) // max_length
    )


@pytest.mark.parametrize(
    "lengths", [[600], [1023], [1, 1000], [341, 342, 700], range(513, 1024)]
)
def test_plan_size_is_bounded_for_trillions_of_hard_to_pack_pieces(lengths):
    histogram = np.bincount(lengths, minlength=1025) * np.random.default_rng(
        1
    ).integers(10**11, 10**12, 1025)
    assert len(plan_packing(histogram, 3, may_cut=True)) < 20_000


def test_least_squares_finds_perfect_packing_missed_by_greedy_algorithm():
    histogram = np.bincount([4, 3, 3], minlength=11) * 10**12
    slots = plan_packing(histogram, 3)
    assert (
        max(slot.first_sequence + slot.pieces // slot.copies for slot in slots)
        == 10**12
    )
