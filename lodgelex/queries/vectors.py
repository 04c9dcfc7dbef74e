"""Queries for each stage of the TF-IDF pipeline, from n-grams to sparse vectors."""

from pyspark.sql import DataFrame, SparkSession

from lodgelex.functions import vectors
from lodgelex.operators import terms
from lodgelex.operators.features import with_clean_review
from lodgelex.operators.hashed import fit_hashed_tfidf
from lodgelex.operators.tfidf import fit_tfidf, fit_tfidf_words_first
from lodgelex.plans.vectorize import fit_on_corpus
from lodgelex.queries import inputs
from lodgelex.queries import sql_parts as sql
from lodgelex.settings import VectorizerSettings

COMPACT_VOCABULARY = 2_000


def word_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract unigrams and bigrams, in any Unicode script, from the raw labeled texts."""
    texts_df = inputs.text_table(spark, data_dir, "labeled_reviews")
    return terms.term_occurrences(texts_df, "review_text", ["text_id"])


WORD_NGRAMS_SQL = r"""
WITH words AS (
    SELECT text_id, generate_subscripts(found, 1) - 1 AS word_no, unnest(found) AS word
    FROM (
        SELECT text_id, regexp_extract_all(lower(review_text), '[\pL\pN_]{2,}') AS found
        FROM labeled_reviews
    )
)
SELECT text_id, 1::BIGINT AS n_words, word_no, word AS term FROM words
UNION ALL
SELECT text_id, 2, word_no,
    word || ' ' || lead(word) OVER (PARTITION BY text_id ORDER BY word_no) AS term
FROM words QUALIFY term IS NOT NULL
"""


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each term in each review, producing the unpruned bag-of-words matrix."""
    reviews_df = inputs.hotel_features(spark, data_dir)
    return terms.document_term_counts(reviews_df, "clean_review", ["review_id"])


TERM_COUNTS_SQL = f"SELECT * FROM {sql.term_counts(sql.FEATURES, 'review_id')}"


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document and collection frequency of terms found in at least five reviews."""
    stats_df = terms.term_statistics(
        inputs.hotel_features(spark, data_dir), "clean_review"
    )
    return stats_df.filter(terms.is_frequent(VectorizerSettings().min_df))


DOCUMENT_FREQUENCY_SQL = f"SELECT term, df, cf FROM {sql.frequent_terms()}"


def vocabulary_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a vocabulary of the 2,000 most frequent terms, indexed alphabetically."""
    settings = VectorizerSettings(max_features=COMPACT_VOCABULARY)
    return fit_tfidf(inputs.hotel_features(spark, data_dir), settings).vocabulary.drop(
        "idf"
    )


VOCABULARY_TOP_K_SQL = (
    f"SELECT * EXCLUDE (idf) FROM {sql.vocabulary(cap=COMPACT_VOCABULARY)}"
)


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed IDF of every frequent term, with no limit on vocabulary size."""
    model = fit_tfidf(
        inputs.hotel_features(spark, data_dir), VectorizerSettings(max_features=None)
    )
    return model.vocabulary.selectExpr("term", "df", "idf")


IDF_WEIGHTS_SQL = f"SELECT term, df, idf FROM {sql.frequent_terms()}"


def fit_tfidf_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the vectorizer on all reviews, save it, and return the reloaded vocabulary."""
    version = inputs.new_workspace(spark).version()
    return fit_on_corpus(inputs.hotel_features(spark, data_dir), version).vocabulary


FIT_TFIDF_MODEL_SQL = f"SELECT * FROM {sql.VOCABULARY}"


def _fit_and_compute_weights(documents: DataFrame, key: str) -> DataFrame:
    model = fit_tfidf(documents)
    weights_df = model.with_term(model.weights(documents, [key]))
    return weights_df.selectExpr(key, "term", "term_index", "raw_weight", "weight")


def sublinear_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit TF-IDF on the labeled texts and return their unnormalized weights."""
    return _fit_and_compute_weights(
        inputs.labeled_texts(spark, data_dir), "text_id"
    ).drop("weight")


SUBLINEAR_TFIDF_SQL = (
    f"SELECT * EXCLUDE (weight) FROM {sql.weights(sql.LABELED_TEXTS, 'text_id')}"
)


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of each labeled text's L2-normalized TF-IDF vector."""
    texts_df = inputs.labeled_texts(spark, data_dir)
    entries_df = (
        fit_tfidf(texts_df)
        .transform(texts_df)
        .selectExpr("text_id", vectors.explode_vector("features"))
    )
    non_null_df = entries_df.filter("term_index IS NOT NULL")
    return non_null_df.selectExpr(
        "text_id", "bigint(term_index) AS term_index", "weight"
    )


L2_NORMALIZE_SQL = f"""
SELECT text_id, term_index, weight FROM {sql.weights(sql.LABELED_TEXTS, "text_id")}
"""


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized TF-IDF weights of the vocabulary terms in each review."""
    return _fit_and_compute_weights(inputs.hotel_features(spark, data_dir), "review_id")


TFIDF_WEIGHTS_SQL = f"SELECT * FROM {sql.WEIGHTS}"


def tfidf_fit_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit TF-IDF on ``documents``, save their sparse vectors, and return a summary of each."""
    documents = with_clean_review(
        inputs.text_table(spark, data_dir, "documents"), "text"
    )
    output_table = inputs.new_workspace(spark).output("document_vectors")
    model = fit_tfidf_words_first(documents)
    output_table.save(model.transform(documents).selectExpr("doc_id", "features"))
    return output_table.read().selectExpr("doc_id", *vectors.summary("features"))


_DOCUMENTS = sql.tokenized("documents", "text")

TFIDF_FIT_TRANSFORM_SQL = f"""
WITH model AS MATERIALIZED {sql.vocabulary(_DOCUMENTS, "doc_id")}
SELECT doc_id, (SELECT count(*) FROM model) AS n_features,
    coalesce(string_agg(term_index, ',' ORDER BY term_index), '') AS term_indices,
    count(weight) AS n_nonzero, coalesce(sum(weight), 0) AS weight_sum,
    coalesce(sum(term_index * weight), 0) AS index_weighted_sum
FROM documents LEFT JOIN {sql.weights(_DOCUMENTS, "doc_id", "model")} USING (doc_id)
GROUP BY doc_id
"""


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the labeled texts using the saved hotel review vectorizer.

    A text with no in-vocabulary terms produces one row, with a null term and weight 0.
    """
    version = inputs.new_workspace(spark).version()
    model = fit_on_corpus(inputs.hotel_features(spark, data_dir), version)
    weights_df = model.weights(inputs.labeled_texts(spark, data_dir), ["text_id"])
    return model.with_term(weights_df, "left").selectExpr(
        "text_id", "term", "term_index", "coalesce(weight, 0D) AS weight"
    )


TFIDF_TRANSFORM_SQL = f"""
SELECT text_id, term, term_index, coalesce(weight, 0) AS weight
FROM labeled_reviews
LEFT JOIN {sql.weights(sql.LABELED_TEXTS, "text_id", sql.VOCABULARY)} USING (text_id)
"""


def hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a feature-hashed TF-IDF vector for each review and return a summary of each vector."""
    reviews_df = inputs.hotel_features(spark, data_dir)
    hashed_df = fit_hashed_tfidf(reviews_df).transform(reviews_df)
    output_table = inputs.new_workspace(spark).output("hashed_vectors")
    output_table.save(hashed_df.selectExpr("review_id", "n_terms", "features"))
    size_expr, *summary_exprs = vectors.summary(
        "features", "n_features", "n_nonzero", "weight_sum"
    )
    return output_table.read().selectExpr(
        "review_id", size_expr, "n_terms", *summary_exprs
    )
