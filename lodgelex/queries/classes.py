"""Queries on sentiment classes: distribution, alternative thresholds and train/test splits."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lodgelex.functions.sql import literal, percentage
from lodgelex.operators import class_reports, split
from lodgelex.operators.features import filter_labelled, select_text_and_label
from lodgelex.operators.leakage import split_leakage
from lodgelex.queries import inputs
from lodgelex.queries import sql_parts as sql
from lodgelex.settings import LabelThresholds

logger = logging.getLogger(__name__)


def sentiment_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution and review length statistics for each class."""
    return class_reports.profile_classes(inputs.hotel_features(spark, data_dir))


SENTIMENT_CLASS_PROFILE_SQL = f"""
SELECT sentiment, count(review_id) AS n_rows,
    100 * n_rows / (SELECT greatest(count(*), 1) FROM hotel_reviews) AS pct,
    count(*) FILTER (n_tokens = 0) AS n_empty,
    avg(n_tokens) AS mean_tokens, max(n_tokens) AS max_tokens
FROM {sql.CLASSES} LEFT JOIN {sql.FEATURES} USING (sentiment)
GROUP BY sentiment
"""


def compare_label_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class balance and changed-label counts for each scheme with increasing thresholds."""
    schemes = {
        row.scheme_name: LabelThresholds(row.neutral_floor, row.positive_floor)
        for row in inputs.collect_settings_rows(spark, data_dir, "label_schemes")
        if row.neutral_floor < row.positive_floor
    }
    return class_reports.scheme_comparison(
        inputs.table(spark, data_dir, "hotel_reviews"), schemes
    )


COMPARE_LABEL_SCHEMES_SQL = f"""
WITH cells AS (
    SELECT *, unnest(['NEGATIVE', 'NEUTRAL', 'POSITIVE']) AS sentiment
    FROM label_schemes WHERE neutral_floor < positive_floor
), counted AS (
    SELECT scheme_name, sentiment, (
        SELECT [count(*), count(*) FILTER ({sql.sentiment()} <> sentiment)]
        FROM hotel_reviews WHERE {sql.sentiment("neutral_floor", "positive_floor")} = sentiment
    ) AS counts
    FROM cells
)
SELECT scheme_name, sentiment, counts[1] AS n_rows,
    100 * n_rows / (SELECT greatest(count(*), 1) FROM hotel_reviews) AS pct, counts[2] AS n_changed
FROM counted
"""


def hotel_sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and the percentage of negative reviews by hotel and month."""
    return class_reports.compute_monthly_class_shares(
        inputs.hotel_labels(spark, data_dir)
    )


HOTEL_SENTIMENT_BY_MONTH_SQL = rf"""
SELECT hotel_name,
    CAST(date_trunc('month', try_strptime(
        regexp_extract(review_date, '^\d\d?/\d\d?/\d\d\d\d$'), '%m/%d/%Y'
    )) AS DATE) AS review_month,
    count(*) AS n_rows, {sql.CLASS_COUNTS}, 100 * n_negative / n_rows AS negative_pct
FROM {sql.FEATURES}
GROUP BY hotel_name, review_month
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled reviews to an exact, deterministic, stratified 80/20 train/test split."""
    split_df = split.with_stratified_split(
        filter_labelled(inputs.hotel_labels(spark, data_dir)), "review_id"
    )
    return split_df.selectExpr("review_id", "sentiment", "split")


def count_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and count test reviews whose cleaned text also occurs in the train split."""
    reviews = select_text_and_label(
        filter_labelled(inputs.hotel_features(spark, data_dir)), "review_id"
    )
    leakage = split_leakage(split.with_stratified_split(reviews, "review_id"))
    logger.info("of %d test reviews %d are leaked, %d of them empty", *leakage[1:])
    return leakage.reviews.selectExpr(
        "review_id",
        "sentiment",
        "split",
        "is_empty",
        "n_copies",
        "n_train_copies",
        "leaked",
        f"{literal(leakage.n_leaked)} AS n_leaked",
        f"{percentage(literal(leakage.n_leaked), literal(leakage.n_test))} AS leaked_pct",
    )


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled reviews to an approximate 80/20 split that is stable as data is added."""
    split_df = split.with_stable_split(
        filter_labelled(inputs.hotel_labels(spark, data_dir)), "review_id"
    )
    return split_df.selectExpr("review_id", "sentiment", "split")


def split_sizes_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test row counts per class for each configured test size."""
    configs = inputs.collect_settings_rows(spark, data_dir, "vectorizer_configs")
    test_sizes = {row.config_name: row.test_size for row in configs}
    reviews = filter_labelled(inputs.hotel_labels(spark, data_dir))
    return split.split_sizes(reviews, "review_id", test_sizes)


SPLIT_SIZES_BY_CONFIG_SQL = f"""
WITH classes AS (
    SELECT sentiment, count(*) AS n_rows FROM {sql.FEATURES} WHERE sentiment NOT NULL GROUP BY ALL
), sizes AS (
    SELECT config_name, test_size, unnest((SELECT list(classes) FROM classes), recursive := TRUE)
    FROM vectorizer_configs
)
SELECT config_name, sentiment, n_train, n_rows - n_train AS n_test
FROM {sql.train_counts("sizes", "config_name")}
WHERE least(t, n - t) >= (SELECT count(*) FROM classes) AND (SELECT min(n_rows) FROM classes) >= 2
"""
