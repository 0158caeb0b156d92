import random
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_by_doc_id,
    read_sample_column,
)
from tests.support import table
from wattmill.errors import InputError
from wattmill.llm.bpe import SPLIT_PATTERN, Vocabulary, decode, encode, round_trip
from wattmill.llm.queries import MULTILINGUAL_RANKS
from wattmill.llm.words import TOKEN_ID_DTYPE, get_vocabulary_path


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(get_vocabulary_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def merged(vocabulary):
    return make_reference_encoder(vocabulary)


def make_reference_encoder(vocabulary):
    encoder = tiktoken.Encoding(
        "t",
        pat_str=SPLIT_PATTERN.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda texts: [
        np.array(encoder.encode_ordinary(text or ""), TOKEN_ID_DTYPE).tobytes()
        for text in texts
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, sample_dir, vocabulary, merged):
    texts = [
        *EDGE_CASE_TEXTS,
        *read_sample_column(sample_dir, "documents", "text"),
        "very long " * 500_000,
    ]
    rows = collect_by_doc_id(
        decode(encode(create_documents_df(spark, texts), vocabulary), vocabulary),
        "ids",
        "decoded",
    )
    assert rows == list(zip(merged(texts), [(text or "").encode() for text in texts]))
    assert (
        collect_by_doc_id(
            round_trip(create_documents_df(spark, texts), vocabulary), "ids", "decoded"
        )
        == rows
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text(" \t\n\x1c\x85\u00a0\u2028'stable01.éß日😀", max_size=30),
        min_size=1,
        max_size=5,
    )
)
def test_matches_tiktoken_on_mixed_whitespace_and_scripts(vocabulary, merged, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == merged(texts)


def test_matches_tiktoken_across_unicode_planes(vocabulary, merged):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x110000, 23)])
    texts = [f"a{character}'s 1{character}.  {character}" for character in characters]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == merged(texts)


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_with_unordered_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)]
    tokens = dict.fromkeys(
        [*(bytes([byte]) for byte in range(256)), *map(str.encode, words)]
    )
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = [*words, *("".join(rng.choices("abc", k=size)) for size in range(80))]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == make_reference_encoder(
        vocabulary
    )(texts)


def test_encodes_long_pretoken_in_linear_time(vocabulary, merged):
    texts = ["a" * 20_000, "".join(random.Random(1).choices("acgt", k=20_000))]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == merged(texts)
    start_time = time.process_time()
    long_texts = pa.array([text * 20 for text in texts])
    assert vocabulary.decode(vocabulary.encode(long_texts)) == long_texts.cast(
        pa.binary()
    )
    assert time.process_time() - start_time < 20


def test_handles_edge_case_rows(spark, vocabulary, merged):
    schema = "doc_id bigint, text string, ids int, DECODED string"
    docs = table(
        spark,
        schema,
        [(1, "twice", 7, None), (1, "twice", 7, None), (None, "no id", None, "x")],
    )
    assert collect_by_doc_id(
        decode(encode(docs, vocabulary), vocabulary), "decoded"
    ) == [b"twice", b"twice", b"no id"]
    assert encode(docs.limit(0), vocabulary).count() == 0
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert collect_by_doc_id(encode(invalid_utf8_df, vocabulary), "ids") == merged(
        ["a\ufffd"]
    )


def test_rejects_unknown_ids_and_incomplete_vocabularies(vocabulary):
    with pytest.raises(InputError):
        vocabulary.decode(pa.array([b"\xff\xff\xff\xff"]))
    with pytest.raises(InputError):
        Vocabulary({b"a": 0})
