from itertools import pairwise

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from wattmill.llm.words import split_words

UNSPACED_SCRIPTS = r"[\p{Script=Han}\p{Script=Hiragana}\p{Script=Katakana}]"
WORD_PATTERN = regex.compile(
    rf"{UNSPACED_SCRIPTS}|(?:(?!{UNSPACED_SCRIPTS})[\pL\pN\pM])+"
)


def split_into_word_lists(texts):
    vocabulary, word_indices, offsets = split_words(pa.array(texts, pa.string()))
    words = vocabulary.take(word_indices).to_pylist()
    return [words[start:end] for start, end in pairwise(offsets)]


def test_handles_typographic_punctuation_and_unspaced_scripts():
    texts = ["“Grüße” aus—Köln…", "", "東京のSpark講座。", "हिन्दी 한국어"]
    expected = [
        ["grüße", "aus", "köln"],
        [],
        ["東", "京", "の", "spark", "講", "座"],
        ["हिन्दी", "한국어"],
    ]
    assert split_into_word_lists(texts) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aZ7 _-\n\x00éЖ́ 　’—。語のテー𠀀😀한", max_size=12), max_size=4)
)
def test_split_words_matches_reference_regex(texts):
    assert split_into_word_lists(texts) == [
        WORD_PATTERN.findall(text.lower()) for text in texts
    ]
