"""Tests for executor-side tokenization and hashing against regex reference tokenizers."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelex.llm.words import (
    WHITESPACE_TOKEN_TABLE,
    ALPHANUMERIC_TOKEN_TABLE,
    SLICE_BYTES,
    Words,
    iter_text_slices,
)
from tests.llm.corpora import plain_words, spaced_words

TEXT_FRAGMENTS = [*"aAb0 \t\n\x0b\x00\x1c_.É\xa0😀", "a" * 7, "a" * 8]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)
TOKENIZATION_RULES = st.sampled_from(
    [(WHITESPACE_TOKEN_TABLE, spaced_words), (ALPHANUMERIC_TOKEN_TABLE, plain_words)]
)


@settings(deadline=None, database=None)
@given(TEXTS, TOKENIZATION_RULES, st.integers(1, 4), st.booleans())
def test_window_hashes_are_equal_iff_tokens_are_equal(
    texts, rules, width, include_short
):
    expected = []
    for words in map(rules[1], texts):
        n_windows = max(len(words) - width + 1, bool(words) and include_short)
        expected.append([tuple(words[i : i + width]) for i in range(n_windows)])
    token_hashes = Words.split([text.encode() for text in texts], rules[0]).hashes()
    windows = token_hashes.windows(width, include_short)
    assert windows.counts.tolist() == list(map(len, expected))
    assert windows.distinct().counts.tolist() == [
        len(set(ngrams)) for ngrams in expected
    ]
    ngrams = sum(expected, [])
    hashes = windows.values.tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_slices_preserve_complete_texts_in_order():
    texts = ["a", None, "x" * 3 * SLICE_BYTES, *["b"] * 3000]
    slices = list(iter_text_slices(pa.array(texts)))
    assert len(slices) > 2
    assert sum(slices, []) == [(text or "").encode() for text in texts]
