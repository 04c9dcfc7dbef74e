"""Vocabulary analysis queries: term importance, coverage and drift."""

from pyspark.sql import DataFrame, SparkSession

from lodgelex.functions import dates
from lodgelex.functions.sql import literal
from lodgelex.operators import model_reports, term_reports
from lodgelex.operators.sweep import compare_vectorizers
from lodgelex.operators.tfidf import fit_tfidf
from lodgelex.queries import inputs
from lodgelex.queries import sql_parts as sql
from lodgelex.schema import SCORE
from lodgelex.settings import LabelThresholds

_EVENT_FEATURES = sql.features(sql.EVENTS)


def _top_weighted_terms_sql(group_key: str, condition: str, count: int) -> str:
    return f"""
SELECT {group_key}, term,
    row_number() OVER (PARTITION BY {group_key} ORDER BY round(sum(weight), 9) DESC, term) AS term_rank,
    count(*) AS n_reviews, sum(weight) AS weight_sum
FROM {sql.WEIGHTS} JOIN {sql.FEATURES} USING (review_id)
WHERE {group_key} IS NOT NULL AND {condition}
GROUP BY {group_key}, term
QUALIFY term_rank <= {count}
"""


def top_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 terms in each class by total TF-IDF weight."""
    reviews_df = inputs.hotel_features(spark, data_dir)
    labeled_df = reviews_df.filter("sentiment IS NOT NULL")
    return term_reports.top_weighted_terms(
        fit_tfidf(reviews_df), labeled_df, "sentiment", count=25
    )


TOP_TERMS_PER_CLASS_SQL = _top_weighted_terms_sql("sentiment", "TRUE", 25)


def hotel_top_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten bigrams in each hotel's negative reviews by total TF-IDF weight."""
    reviews_df = inputs.hotel_features(spark, data_dir, keep=["hotel_name"])
    negative_df = reviews_df.filter(
        f"{SCORE} < {LabelThresholds().neutral_floor} AND hotel_name IS NOT NULL"
    )
    model = fit_tfidf(reviews_df)
    return term_reports.top_weighted_terms(
        model, negative_df, "hotel_name", count=10, n_words=2
    )


HOTEL_TOP_COMPLAINTS_SQL = _top_weighted_terms_sql(
    "hotel_name", "reviewer_score < 6 AND contains(term, ' ')", 10
)


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms in each review by TF-IDF weight."""
    reviews_df = inputs.hotel_features(spark, data_dir)
    return term_reports.extract_keywords(
        fit_tfidf(reviews_df), reviews_df, "review_id", count=5
    )


REVIEW_KEYWORDS_SQL = f"""
SELECT review_id,
    row_number() OVER (PARTITION BY review_id ORDER BY weight DESC, term) AS term_rank, term, weight
FROM {sql.WEIGHTS}
QUALIFY term_rank <= 5
"""


def class_separating_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chi-square statistic between each vocabulary term and the class label."""
    reviews_df = inputs.hotel_features(spark, data_dir)
    return term_reports.term_chi_square(fit_tfidf(reviews_df), reviews_df)


CLASS_SEPARATING_TERMS_SQL = f"""
WITH holders AS (
    SELECT term, {sql.CLASS_COUNTS}
    FROM {sql.term_counts(sql.FEATURES, "review_id, sentiment")} JOIN {sql.VOCABULARY} USING (term)
    GROUP BY term
), sizes AS (
    SELECT [n_negative, n_neutral, n_positive] AS classes
    FROM (SELECT {sql.CLASS_COUNTS} FROM {sql.FEATURES})
), by_class AS (
    SELECT *, unnest([n_negative, n_neutral, n_positive]) AS with_term,
        unnest((SELECT classes FROM sizes)) AS class_size,
        (n_negative + n_neutral + n_positive) / (SELECT list_sum(classes) FROM sizes) AS share
    FROM holders
), cells AS (
    SELECT *, unnest([with_term, class_size - with_term]) AS observed,
        unnest([class_size * share, class_size * (1 - share)]) AS expected
    FROM by_class
)
SELECT term, n_negative, n_neutral, n_positive,
    sum(if(class_size > 0 AND expected > 0, (observed - expected) ** 2 / expected, 0)) AS chi_square
FROM cells
GROUP BY ALL
"""


def feature_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the reviews; report matrix shape and sparsity for the reviews and labeled texts."""
    datasets = {
        "train": inputs.hotel_features(spark, data_dir),
        "held_out": inputs.labeled_texts(spark, data_dir),
    }
    model = fit_tfidf(datasets["train"])
    train_summary_df, held_out_summary_df = (
        model_reports.matrix_shape(model.count(texts_df), model.n_features).selectExpr(
            f"{literal(name)} AS matrix_name", "*"
        )
        for name, texts_df in datasets.items()
    )
    return train_summary_df.union(held_out_summary_df)


FEATURE_MATRIX_SUMMARY_SQL = f"""
WITH model AS MATERIALIZED {sql.VOCABULARY}, entries AS (
    SELECT 'train' AS matrix_name, count(weight) AS n
    FROM hotel_reviews LEFT JOIN {sql.weights(model="model")} USING (review_id) GROUP BY review_id
    UNION ALL
    SELECT 'held_out', count(weight)
    FROM labeled_reviews
    LEFT JOIN {sql.weights(sql.LABELED_TEXTS, "text_id", "model")} USING (text_id) GROUP BY text_id
)
SELECT matrix_name, count(n) AS n_rows, (SELECT count(*) FROM model) AS n_columns,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS n_nonzero, count(*) FILTER (n = 0) AS n_zero_rows,
    avg(n) AS mean_nonzero
FROM (VALUES ('train'), ('held_out')) matrices(matrix_name) LEFT JOIN entries USING (matrix_name)
GROUP BY matrix_name
"""


def vectorizer_config_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vocabulary and feature matrix statistics across vectorizer configurations."""
    configs = inputs.vectorizer_configs(spark, data_dir)
    return compare_vectorizers(
        inputs.hotel_features(spark, data_dir), "review_id", configs
    )


VECTORIZER_CONFIG_SWEEP_SQL = f"""
WITH corpora AS (
    SELECT review_id, token_list,
        unnest((SELECT list(config) FROM vectorizer_configs config), recursive := TRUE)
    FROM {sql.FEATURES}
), counts AS MATERIALIZED {sql.term_counts("corpora", "config_name, review_id", "ngram_max")},
frequent AS (
    SELECT config_name, term, max_features, sublinear_tf,
        1 + ln((1 + (SELECT count(*) FROM hotel_reviews)) / (1 + count(*))) AS idf,
        row_number() OVER (PARTITION BY config_name ORDER BY sum(tf) DESC, term) AS place
    FROM counts JOIN vectorizer_configs USING (config_name)
    GROUP BY config_name, term, max_features, min_df, sublinear_tf
    HAVING count(*) >= min_df
), kept AS (
    SELECT * FROM frequent WHERE max_features IS NULL OR place <= max_features
), used_rows AS (
    SELECT config_name, count(*) AS entries, sum(weight) / sqrt(sum(weight ** 2)) AS total
    FROM (
        SELECT *, if(sublinear_tf, 1 + ln(tf), tf) * idf AS weight
        FROM counts JOIN kept USING (config_name, term)
    )
    GROUP BY config_name, review_id
)
SELECT name AS config_name,
    (SELECT count(DISTINCT term) FROM counts WHERE config_name = name) AS n_terms,
    (SELECT count(*) FROM frequent WHERE config_name = name) AS n_frequent,
    (SELECT count(*) FROM kept WHERE config_name = name) AS n_features,
    (SELECT coalesce(sum(entries), 0)::BIGINT FROM used_rows WHERE config_name = name) AS n_nonzero,
    (SELECT count(*) FROM hotel_reviews)
        - (SELECT count(*) FROM used_rows WHERE config_name = name) AS n_zero_rows,
    (SELECT coalesce(sum(total), 0) FROM used_rows WHERE config_name = name) AS weight_sum
FROM (SELECT config_name AS name FROM vectorizer_configs)
"""


def diff_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in terms, term indices and IDF between the stored and incoming reviews."""
    old_model = fit_tfidf(inputs.hotel_features(spark, data_dir))
    new_model = fit_tfidf(inputs.event_features(spark, data_dir))
    return model_reports.vocabulary_changes(old_model, new_model)


DIFF_MODEL_VERSIONS_SQL = f"""
SELECT term,
    CASE WHEN earlier.idf IS NULL THEN 'added' WHEN later.idf IS NULL THEN 'dropped'
         ELSE 'kept' END AS change_type,
    earlier.term_index AS old_index, later.term_index AS new_index,
    earlier.idf AS old_idf, later.idf AS new_idf
FROM {sql.VOCABULARY} earlier
FULL JOIN {sql.vocabulary(_EVENT_FEATURES, "event_id")} later USING (term)
"""


def vocabulary_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily out-of-vocabulary rate of incoming text, which indicates when to refit."""
    model = fit_tfidf(inputs.hotel_features(spark, data_dir))
    events_df = inputs.event_features(spark, data_dir)
    dated_df = events_df.selectExpr(
        f"{dates.to_utc_date('written_at')} AS event_day", "clean_review"
    )
    coverage_df = model_reports.vocabulary_coverage(model, dated_df, "event_day")
    return coverage_df.withColumnRenamed("n_rows", "n_events")


VOCABULARY_COVERAGE_BY_DAY_SQL = f"""
WITH per_event AS (
    SELECT event_id, sum(tf) AS occurrences, sum(tf) FILTER (idf IS NOT NULL) AS known
    FROM {sql.term_counts(_EVENT_FEATURES, "event_id")} LEFT JOIN {sql.VOCABULARY} USING (term)
    GROUP BY event_id
)
SELECT {sql.EVENT_DAY} AS event_day, count(*) AS n_events,
    coalesce(sum(occurrences), 0)::BIGINT AS n_terms,
    n_terms - coalesce(sum(known), 0)::BIGINT AS n_unknown,
    100 * n_unknown / nullif(n_terms, 0) AS unknown_pct,
    count(*) FILTER (known IS NULL) AS n_zero_vectors
FROM {sql.EVENTS} LEFT JOIN per_event USING (event_id)
GROUP BY event_day
"""
