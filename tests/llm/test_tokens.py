"""Test the executor-side tokenizers against regex and pure-Python references."""

import unicodedata
from itertools import chain, groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tagstream.llm.tokens import (
    code_points,
    tokenize_letters,
    rebatch_texts,
    word_hashes,
)
from tests.llm.corpus import plain_words

TEXTS = st.lists(
    st.none() | st.text("aAzZ \t\n\x0b\x1c\0éÉ́ж—7.\xa0😀", max_size=40), min_size=1
)
fast_settings = settings(deadline=None, database=None, derandomize=True)


@fast_settings
@given(TEXTS)
def test_words_and_hashes_map_one_to_one(texts):
    hashes, counts = word_hashes(pa.array(texts, pa.string()))
    words = list(map(plain_words, texts))
    assert counts.tolist() == list(map(len, words))
    pairs = set(zip(chain(*words), hashes.tolist()))
    assert len(pairs) == len(set(chain(*words))) == len(set(hashes.tolist()))


@fast_settings
@given(TEXTS)
def test_letter_tokens_are_runs_of_unicode_letters_and_marks(texts):
    def extract_letter_runs(text):
        groups = groupby(
            (text or "").lower(), lambda char: unicodedata.category(char)[0] in "LM"
        )
        return ["".join(chars) for is_word, chars in groups if is_word]

    words = tokenize_letters(pa.array(texts, pa.string()))
    assert words.counts.tolist() == [len(extract_letter_runs(text)) for text in texts]
    assert words.distinct.take(words.numbers).to_pylist() == list(
        chain(*map(extract_letter_runs, texts))
    )


@fast_settings
@given(TEXTS)
def test_rebatching_preserves_character_sequence(texts):
    batches = [pa.array(chunk, pa.string()) for chunk in (texts[:3], texts[3:])]
    actual = [
        code_point
        for batch in rebatch_texts(batches, 30)
        for code_point in code_points(batch)[0]
    ]
    assert actual == [ord(char) for text in texts for char in text or ""]
