"""Tests that term counting on Arrow batches matches the equivalent SQL expressions."""

from dataclasses import replace

import pyarrow as pa
import pytest

from lodgelex.functions.vectors import to_unit_vector
from lodgelex.operators import term_batches, terms
from lodgelex.operators.tfidf import fit_tfidf, fit_tfidf_words_first
from lodgelex.settings import VectorizerSettings
from tests.helpers import row_multiset, plan_of, random_texts

# Synthetic texts covering tokenization edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    " bed  a view ",
    "Bed, VIEW!",
    "é ÉÉ 東京 x_1 42",
    "bed\nview\n",
]


@pytest.fixture
def documents(spark, monkeypatch):
    monkeypatch.setattr(term_batches, "SLICE_BYTES", 40)
    texts = [*EDGE_CASE_TEXTS, "bed " * 500, *random_texts(60), None]
    return spark.createDataFrame(
        list(enumerate(texts)), "id int, clean_review string"
    ).coalesce(2)


@pytest.mark.parametrize("ngram_max", [1, 2, 3])
def test_global_statistics_use_one_shuffle_and_match_single_group(documents, ngram_max):
    weight_expr = "bigint(id % 4 - 1)"
    global_stats_df = terms.term_statistics(
        documents, "clean_review", ngram_max, copies=weight_expr
    )
    single_group_df = documents.selectExpr("*", "0 AS side")
    grouped_stats_df = terms.term_statistics(
        single_group_df, "clean_review", ngram_max, ["side"], weight_expr
    )
    assert plan_of(global_stats_df).count("Exchange") == 1
    assert row_multiset(global_stats_df) == row_multiset(grouped_stats_df.drop("side"))


@pytest.mark.parametrize("sublinear_tf", [True, False])
def test_batched_vectors_match_row_wise_and_join_based_vectors(documents, sublinear_tf):
    model = fit_tfidf(documents, VectorizerSettings(150, 1, 3, sublinear_tf))
    expected = dict(model.transform(documents).select("id", "features").collect())
    batched_df, joined_df = (
        variant.transform(documents, factored=True)
        for variant in (model, replace(model, n_bytes=1 << 40))
    )
    assert plan_of(batched_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in plan_of(batched_df)
    assert batched_df.dtypes == joined_df.dtypes
    actual = (
        batched_df.union(joined_df)
        .selectExpr("id", to_unit_vector("features"))
        .collect()
    )
    assert len(actual) == 2 * len(expected)
    for doc_id, vector in actual:
        assert vector[:2] == expected[doc_id][:2]
        assert vector.values == pytest.approx(expected[doc_id].values, rel=1e-14, abs=0)


def test_phrase_statistics_drop_out_of_vocabulary_ngrams_and_skip_map_side_aggregation(
    documents,
):
    unigrams = ["bed", "view", "room", "東京"]
    phrase_stats_df = terms.phrase_statistics(
        documents, "clean_review", 3, pa.array(unigrams)
    )
    after_shuffle, before_shuffle = plan_of(phrase_stats_df).split("Exchange")
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle

    term_stats = row_multiset(terms.term_statistics(documents, "clean_review", 3))
    expected = [
        row
        for row in term_stats
        if row[0] not in unigrams and {*row[0].split()} <= {*unigrams}
    ]
    assert sorted(row_multiset(phrase_stats_df).elements()) == sorted(expected)


def _assert_unigram_first_fit_matches(documents, settings):
    expected = fit_tfidf(documents, settings)
    actual = fit_tfidf_words_first(documents, settings)
    assert row_multiset(actual.vocabulary) == row_multiset(expected.vocabulary)
    assert replace(actual, vocabulary=None) == replace(expected, vocabulary=None)
    return actual


@pytest.mark.parametrize(
    "settings", [(8, 1, 3), (40, 5, 2), (None, 3, 1), (0, 1, 2), (9, 999, 2)]
)
def test_unigram_first_fit_matches_on_null_edge_case_and_duplicate_rows(
    documents, settings
):
    _assert_unigram_first_fit_matches(
        documents.union(documents), VectorizerSettings(*settings)
    )


def test_unigram_first_fit_matches_on_empty_input(documents):
    _assert_unigram_first_fit_matches(documents.filter("id < 0"), VectorizerSettings())


@pytest.mark.usefixtures("as_if_huge")
def test_unigram_first_fit_matches_when_unigrams_exceed_broadcast_limit(documents):
    _assert_unigram_first_fit_matches(documents, VectorizerSettings(8, 1))


def test_ngram_can_win_tie_break_over_its_own_unigram(spark):
    documents = spark.createDataFrame([("airy view",), ("bed",)], "clean_review string")
    model = _assert_unigram_first_fit_matches(documents, VectorizerSettings(2, 1))
    assert set(row_multiset(model.vocabulary, "term")) == {("airy",), ("airy view",)}
