"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from lodgelex.operators import sketches
from lodgelex.queries import estimates, inputs
from lodgelex.schema import RAW_COLUMNS
from tests import plain
from tests.helpers import row_multiset


def test_distinct_terms(spark, medium_dir):
    labels = plain.load_review_labels(medium_dir)
    exact = defaultdict(Counter)
    for review_id, counts in plain.load_review_term_counts(medium_dir).items():
        for term, count in counts.items():
            for group in ("ALL", labels.get(review_id)):
                exact[group, term.count(" ") + 1][term] += count
    actual = estimates.approx_distinct_terms(spark, medium_dir).collect()
    assert len(actual) == 8
    for row in actual:
        terms = exact[row.review_group, row.n_words]
        assert row.n_occurrences == terms.total()
        assert row.n_distinct == pytest.approx(len(terms), rel=0.03)


@pytest.mark.parametrize("one_in", [10_000, 200])
def test_frequent_terms(spark, odd_dir, one_in):
    exact = Counter()
    for counts in plain.load_review_term_counts(odd_dir).values():
        exact.update(counts)
    threshold = exact.total() / one_in
    reviews = inputs.hotel_features(spark, odd_dir)
    actual = sketches.frequent_term_estimates(reviews, one_in).collect()
    assert {row.term for row in actual} >= {
        term for term in exact if exact[term] >= threshold
    }
    for row in actual:
        assert row.total_occurrences == exact.total()
        assert (
            0 <= row.estimated_cf - exact[row.term] <= threshold / 2 <= exact[row.term]
        )


def test_length_quantiles(spark, odd_dir):
    lengths = defaultdict(list)
    for review in plain.read(odd_dir, "hotel_reviews"):
        lengths[plain.sentiment(review["reviewer_score"])].append(
            len(plain.tokenize_review(review))
        )
    actual = estimates.approx_length_quantiles(spark, odd_dir).collect()
    assert len(actual) == 15
    for row in actual:
        exact = lengths[row.sentiment]
        assert row.n_rows == len(exact) and row.n_tokens in exact
        assert 100 * sum(n < row.n_tokens for n in exact) <= (row.pct + 0.1) * len(
            exact
        )
        assert 100 * sum(n <= row.n_tokens for n in exact) >= (row.pct - 0.1) * len(
            exact
        )


def test_column_profile(spark, odd_dir):
    reviews = plain.read(odd_dir, "hotel_reviews")
    actual = estimates.approx_raw_column_profile(spark, odd_dir).collect()
    assert [row.column_name for row in actual] == list(RAW_COLUMNS)
    for row in actual:
        column = [review[row.column_name] for review in reviews]
        values = [value for value in column if value is not None and value == value]
        assert (row.n_rows, row.n_missing) == (len(column), len(column) - len(values))
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.03)


def test_empty_input_returns_zero_counts_or_no_rows(spark, empty_dir):
    distinct = estimates.approx_distinct_terms(spark, empty_dir)
    assert row_multiset(distinct, "n_occurrences", "n_distinct") == Counter({(0, 0): 8})
    profile = estimates.approx_raw_column_profile(spark, empty_dir)
    assert row_multiset(profile.drop("column_name")) == Counter({(0, 0, 0): 17})
    assert estimates.approx_frequent_terms(spark, empty_dir).isEmpty()
    assert estimates.approx_length_quantiles(spark, empty_dir).isEmpty()
