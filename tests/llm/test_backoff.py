"""Test Stupid Backoff scores against the recursive definition."""

import math
from collections import Counter

import pytest

from lodgelex.llm.backoff import BackoffSettings, score_documents
from tests.llm.corpora import corpus, plain_words, make_random_text

ROWS = [
    *((i, make_random_text(i, 3 * i, n_distinct=25)) for i in range(25)),
    *[
        (30, None),
        (31, "?"),
        (32, "W1"),
        (None, "w1 Ünseen, w2 w3"),
        (33, "a b c"),
        (33, "a b c"),
    ],
    (34, "w1 w2 " * 40_000),
]


def ngram_counts(texts, order):
    return Counter(
        tuple(words[i : i + n])
        for words in map(plain_words, texts)
        for n in range(order + 1)
        for i in range(len(words) - max(n, 1) + 1)
    )


def brute_force(text, counts, order):
    words = plain_words(text)
    log10_score = 0.0
    match_counts = [0] * (order + 1)
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - order, 0) : end])
        factor = 1.0
        while ngram and not counts[ngram]:
            ngram, factor = ngram[1:], 0.4 * factor
        relative_freq = (
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / max(counts[()], 1)
        )
        log10_score += math.log10(factor * relative_freq)
        match_counts[len(ngram)] += 1
    return len(words), pytest.approx(log10_score), match_counts


def assert_scores(scored_df, get_counts, order):
    rows, texts = scored_df.collect(), dict(ROWS)
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in ROWS)
    for row in rows:
        text = texts[row.doc_id]
        expected = brute_force(text, get_counts(text), order)
        assert (row.n_words, row.log10_score, row.n_matched) == expected
        perplexity = (
            pytest.approx(10 ** (-row.log10_score / row.n_words))
            if row.n_words
            else None
        )
        assert row.perplexity == perplexity


def test_scores_documents_with_leave_one_out_counts(spark):
    counts = ngram_counts([text for _, text in ROWS], 3)
    settings = BackoffSettings(block_bytes=500, partition_words=20_000)
    scored_df = score_documents(corpus(spark, ROWS), settings=settings)
    assert_scores(scored_df, lambda text: counts - ngram_counts([text], 3), 3)


@pytest.mark.parametrize(
    ("texts", "order"), [([make_random_text(99, 3000, 20), None, "a b"], 4), ([], 1)]
)
def test_scores_documents_with_separate_training_corpus(spark, texts, order):
    training_df = corpus(spark, list(enumerate(texts)))
    scored_df = score_documents(
        corpus(spark, ROWS), training_df, BackoffSettings(order=order)
    )
    counts = ngram_counts(texts, order)
    assert_scores(scored_df, lambda _: counts, order)
