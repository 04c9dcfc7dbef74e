"""Expressions for normalizing review text and extracting tokens, words and n-grams."""

import re
from collections.abc import Iterable
from itertools import permutations, starmap

from lodgelex.functions.sql import literal
from lodgelex.schema import PLACEHOLDERS

# Unicode whitespace and the separators U+001C to U+001F. Spark's ``trim`` strips only U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The vectorizer defines a word as two or more Unicode letters, numbers or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Matches runs of non-letters except a single space, which is the common case and can be left as is.
_IRREGULAR_SEPARATOR_PATTERN = "[^a-z](?:[^a-z]++|(?<! ))"

_CLEAN_TEXT_PATTERN = r"\A[a-z ]*+\z"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def join_with_spaces(*parts: str) -> str:
    """Join the non-null parts with spaces."""
    return f"concat_ws(' ', {', '.join(parts)})"


def normalize_text(text: str, phrases: Iterable[str] = PLACEHOLDERS.values()) -> str:
    """Lowercase the text, remove ``phrases`` and join the remaining a-z runs with single spaces.

    Phrases are removed anywhere, even inside words, and before punctuation is stripped: "casino
    positive" becomes "casi" and "no-positive" becomes "no positive". All phrases are removed at
    once; overlaps resolve to the leftmost match, then the longest. Null becomes an empty string.
    """
    text_expr = f"lower(coalesce({text}, ''))"
    phrases = sorted({phrase.lower() for phrase in phrases}, key=lambda p: (-len(p), p))
    if any("." in phrase for phrase in phrases) or any(
        starmap(_phrases_overlap, permutations(phrases, 2))
    ):
        phrase_pattern = literal("|".join(map(re.escape, phrases)))
        text_expr = f"regexp_replace({text_expr}, {phrase_pattern}, ' ')"
    else:
        # Literal replacement is faster. Use '.', as a space could create a match for a later phrase.
        for phrase in phrases:
            text_expr = f"replace({text_expr}, {literal(phrase)}, '.')"
    return f"trim(regexp_replace({text_expr}, '{_IRREGULAR_SEPARATOR_PATTERN}', ' '))"


def _phrases_overlap(first: str, second: str) -> bool:
    return second in first or any(
        second.startswith(first[i:]) for i in range(len(first))
    )


def tokens(text: str) -> str:
    """Split text on whitespace, preserving order and duplicates. Empty text has no tokens."""
    return f"regexp_extract_all({text}, {literal(f'[^{WHITESPACE}]+')}, 0)"


def token_count(clean_text: str) -> str:
    """Count the tokens in cleaned text without building the token array."""
    n_spaces = (
        f"octet_length({clean_text}) - octet_length(replace({clean_text}, ' ', ''))"
    )
    return f"if({clean_text} = '', 0L, {n_spaces} + 1L)"


def tokens_to_json(clean_text: str) -> str:
    """Serialize the tokens of cleaned text as a JSON array: ``["a", "b"]`` or ``[]``."""
    return f"""if({clean_text} = '', '[]', concat('["', replace({clean_text}, ' ', '", "'), '"]'))"""


def tokens_from_json(tokens_json: str) -> str:
    """Parse a JSON string into a token array."""
    return f"from_json({tokens_json}, 'array<string>')"


def words(text: str) -> str:
    """Extract lowercase words from any text for the vectorizer, skipping single characters."""
    return (
        f"regexp_extract_all(lower(coalesce({text}, '')), {literal(WORD_PATTERN)}, 0)"
    )


def to_space_delimited_words(text: str) -> str:
    """Return space-delimited text whose tokens of two or more bytes are the ``words`` of ``text``.

    Cleaned text is already in this form, so it skips word extraction.
    """
    is_cleaned = f"{text} RLIKE {literal(_CLEAN_TEXT_PATTERN)}"
    return f"if({is_cleaned}, {text}, array_join({words(text)}, ' '))"


def ngrams(word_array: str, n: int) -> str:
    """Return all n-grams of ``n`` words as space-separated strings.

    A lookahead regex finds the overlapping n-grams. Unlike a higher-order function over the array,
    it supports Spark code generation.
    """
    if n == 1:
        return word_array
    ngram_pattern = " ".join(["[^ ]++"] * n)
    return f"regexp_extract_all(array_join({word_array}, ' '), '(?=({ngram_pattern}))[^ ]++ ', 1)"


def terms(word_array: str, ngram_max: int) -> str:
    """Return all n-grams of 1 to ``ngram_max`` words, including duplicates."""
    return (
        f"concat({', '.join(ngrams(word_array, n) for n in range(1, ngram_max + 1))})"
    )
