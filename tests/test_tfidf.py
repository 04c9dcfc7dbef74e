"""Tests for term extraction, vocabulary fitting and TF-IDF vectorization."""

import math
from collections import Counter

import pytest

from lodgelex.errors import EmptyVocabularyError
from lodgelex.functions.vectors import to_ml_vector
from lodgelex.operators import terms
from lodgelex.operators.hashed import fit_hashed_tfidf
from lodgelex.operators.tfidf import fit_tfidf
from lodgelex.plans.vectorize import fit_on_corpus
from lodgelex.queries import vectors
from lodgelex.settings import VectorizerSettings
from tests import plain
from tests.helpers import row_multiset, plan_of, random_texts

TRAIN_TEXTS = ["good room good", "good room", "a bad room", ""]
SMALL_CORPUS_SETTINGS = VectorizerSettings(min_df=2)


def _make_documents_df(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "id bigint, clean_review string"
    )


def _collect_dense_vectors(vectorized_df):
    rows = vectorized_df.orderBy("id").select(to_ml_vector("features")).collect()
    return [row[0].toArray().tolist() for row in rows]


def _terms(model):
    return [row.term for row in model.vocabulary.orderBy("term_index").collect()]


def test_tfidf_matches_worked_example(spark):
    model = fit_tfidf(_make_documents_df(spark, TRAIN_TEXTS), SMALL_CORPUS_SETTINGS)
    assert sorted(
        row_multiset(
            model.vocabulary, "term", "term_index", "df", "cf", "round(idf, 6)"
        )
    ) == [
        ("good", 0, 2, 3, 1.510826),
        ("good room", 1, 2, 2, 1.510826),
        ("room", 2, 3, 3, 1.223144),
    ]
    expected = {
        "good room good": [0.796198, 0.470247, 0.380706],
        "Good, a ROOM": [0.613667, 0.613667, 0.496816],
        "a bad room": [0, 0, 1],
        "unseen words": [0, 0, 0],
        None: [0, 0, 0],
    }
    actual = _collect_dense_vectors(
        model.transform(_make_documents_df(spark, expected))
    )
    assert actual == [pytest.approx(weights, abs=1e-6) for weights in expected.values()]


@pytest.mark.parametrize(
    ("cap", "kept"), [(2, ["good", "room"]), (1, ["good"]), (0, [])]
)
def test_max_features_ranks_by_corpus_frequency_then_alphabetically(spark, cap, kept):
    assert (
        _terms(
            fit_tfidf(
                _make_documents_df(spark, TRAIN_TEXTS),
                VectorizerSettings(cap, min_df=2),
            )
        )
        == kept
    )


def test_empty_vocabulary_raises_and_is_not_stored(spark, workspace):
    with pytest.raises(EmptyVocabularyError):
        fit_on_corpus(_make_documents_df(spark, TRAIN_TEXTS), workspace.version())
    assert not workspace.version().vectorizer.exists()


def test_tokenizes_unicode_text(spark):
    documents = _make_documents_df(spark, ["ΟΔΟΣ, a Тихий 房间 x_1 e\u0301e"])
    occurrences_df = terms.term_occurrences(
        documents, "clean_review", [], ngram_max=1
    ).orderBy("word_no")
    assert [row.term for row in occurrences_df.collect()] == [
        "οδος",
        "тихий",
        "房间",
        "x_1",
    ]


@pytest.mark.parametrize("limits", ["as_if_huge", None])
@pytest.mark.parametrize(
    "settings",
    [VectorizerSettings(60, 3, 3), VectorizerSettings(None, 1, 1, sublinear_tf=False)],
)
def test_vectors_match_python_reference(request, spark, settings, limits):
    if limits:
        request.getfixturevalue(limits)
    texts = random_texts(300)
    term_counts = [
        plain.count_terms(text.split(), settings.ngram_max) for text in texts
    ]
    idf = plain.fit(term_counts[:200], settings.max_features, settings.min_df)

    model = fit_tfidf(_make_documents_df(spark, texts[:200]), settings)
    assert (_terms(model), model.n_documents) == (list(idf), 200)
    actual = _collect_dense_vectors(model.transform(_make_documents_df(spark, texts)))
    for vector, doc_counts in zip(actual, term_counts, strict=True):
        weights = plain.weights(doc_counts, idf, settings.sublinear_tf)
        assert vector == pytest.approx([weights.get(term, 0) for term in idf])


def test_negative_weights_retract_documents_from_statistics(spark):
    documents = _make_documents_df(spark, random_texts(60))
    retractions_df = documents.filter("id < 20").selectExpr("*", "-1 AS n")
    weighted_df = documents.selectExpr("*", "1 AS n").union(retractions_df)
    net_stats_df = terms.term_statistics(
        weighted_df, "clean_review", copies="n"
    ).filter("df > 0")
    assert row_multiset(net_stats_df) == row_multiset(
        terms.term_statistics(documents.filter("id >= 20"), "clean_review")
    )


def test_fitted_model_is_unaffected_by_source_overwrite(spark, workspace, tmp_path):
    corpus_path = str(tmp_path / "corpus")
    _make_documents_df(spark, TRAIN_TEXTS).write.parquet(corpus_path)
    fitted_model = fit_tfidf(spark.read.parquet(corpus_path), SMALL_CORPUS_SETTINGS)
    stored_model = fit_on_corpus(
        spark.read.parquet(corpus_path), workspace.version(), SMALL_CORPUS_SETTINGS
    )
    _make_documents_df(spark, ["other words"] * 5).write.mode("overwrite").parquet(
        corpus_path
    )

    assert _terms(fitted_model) == _terms(stored_model) == ["good", "good room", "room"]
    assert (stored_model.settings, stored_model.n_documents) == (
        SMALL_CORPUS_SETTINGS,
        4,
    )
    documents = _make_documents_df(spark, TRAIN_TEXTS)
    assert _collect_dense_vectors(
        stored_model.transform(documents)
    ) == _collect_dense_vectors(fitted_model.transform(documents))


def test_vectorization_avoids_shuffle_and_tokenizes_once(spark):
    documents = _make_documents_df(spark, TRAIN_TEXTS)
    model = fit_tfidf(documents, SMALL_CORPUS_SETTINGS)
    row_wise_dfs = [
        model.transform(documents),
        model.weights(documents, ["id"]),
        terms.document_term_counts(documents, "clean_review", ["id"]),
    ]
    for plan in map(plan_of, row_wise_dfs):
        assert "Exchange" not in plan and "Python" not in plan
    for plan in map(
        plan_of, [*row_wise_dfs, terms.term_statistics(documents, "clean_review")]
    ):
        assert plan.count(r"\p{L}") == 1


def test_terms_in_same_hash_bucket_are_counted_together(spark):
    documents = _make_documents_df(spark, ["good room", "bad", ""])
    model = fit_hashed_tfidf(documents, n_features=1)
    assert model.idf.tolist() == pytest.approx([1 + math.log(4 / 3)])
    hashed_df = model.transform(documents)
    assert _collect_dense_vectors(hashed_df) == [[1.0], [1.0], [0.0]]
    assert row_multiset(hashed_df, "n_terms") == Counter([(3,), (1,), (0,)])


def test_hashed_vectors_approximate_exact_vectors(spark, odd_dir):
    term_counts = plain.load_review_term_counts(odd_dir)
    idf = plain.fit(term_counts.values(), max_features=None, min_df=1)
    actual = vectors.hashed_tfidf(spark, odd_dir).collect()
    n_matches = 0
    assert sorted(row.review_id for row in actual) == sorted(term_counts)
    for row in actual:
        exact_weights = plain.weights(term_counts[row.review_id], idf)
        assert row.n_nonzero <= row.n_terms == len(exact_weights)
        within_tolerance = row.weight_sum == pytest.approx(
            sum(exact_weights.values()), rel=0.02
        )
        n_matches += within_tolerance and row.n_nonzero == row.n_terms
    assert n_matches >= 0.98 * len(actual)
