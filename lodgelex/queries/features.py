"""Queries that build the feature columns, as individual steps and end to end."""

from pyspark.sql import DataFrame, SparkSession

from lodgelex.functions import text
from lodgelex.operators import features
from lodgelex.operators.class_reports import with_token_count
from lodgelex.operators.edits import feature_changes
from lodgelex.queries import inputs
from lodgelex.queries import sql_parts as sql
from lodgelex.schema import FEATURE_COLUMNS, METADATA_COLUMNS


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the twelve metadata columns, which are irrelevant to sentiment, from the raw reviews."""
    return features.drop_metadata(inputs.table(spark, data_dir, "hotel_reviews"))


DROP_COLUMNS_SQL = (
    f"SELECT * EXCLUDE ({', '.join(METADATA_COLUMNS)}) FROM hotel_reviews"
)


def combine_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the positive and negative text of each review."""
    reviews = inputs.table(spark, data_dir, "hotel_reviews")
    return features.with_full_review(reviews).selectExpr("review_id", "full_review")


COMBINE_REVIEWS_SQL = f"SELECT review_id, full_review FROM {sql.FEATURES}"


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each labelled text and remove placeholders, digits and punctuation."""
    return inputs.labeled_texts(spark, data_dir).selectExpr("text_id", "clean_review")


CLEAN_TEXT_SQL = f"SELECT text_id, clean_review FROM {sql.LABELED_TEXTS}"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each cleaned labelled text into one row per token, with its zero-based position."""
    explode_expr = f"posexplode({text.tokens('clean_review')}) AS (token_no, token)"
    tokens = inputs.labeled_texts(spark, data_dir).selectExpr("text_id", explode_expr)
    return tokens.selectExpr("text_id", "bigint(token_no) AS token_no", "token")


TOKENIZE_SQL = f"""
SELECT text_id, generate_subscripts(token_list, 1) - 1 AS token_no, unnest(token_list) AS token
FROM {sql.LABELED_TEXTS}
"""


def clean_and_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's cleaned text and its tokens in their stored JSON string format."""
    return inputs.hotel_features(spark, data_dir).selectExpr(
        "review_id", "clean_review", "tokens"
    )


CLEAN_AND_TOKENIZE_SQL = f"SELECT review_id, clean_review, tokens FROM {sql.FEATURES}"


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's score and the sentiment label derived from it."""
    labels = inputs.hotel_labels(spark, data_dir)
    return labels.selectExpr("review_id", "reviewer_score", "sentiment")


LABEL_SENTIMENT_SQL = f"SELECT review_id, reviewer_score, sentiment FROM {sql.FEATURES}"


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's cleaned text and label, the only inputs to a model."""
    return features.select_text_and_label(
        inputs.hotel_features(spark, data_dir), "review_id"
    )


MODEL_INPUT_SQL = f"SELECT review_id, clean_review, sentiment FROM {sql.FEATURES}"


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine feature columns for all reviews, including duplicate and empty ones."""
    return inputs.hotel_features(spark, data_dir).selectExpr(
        "review_id", *FEATURE_COLUMNS
    )


BUILD_FEATURES_SQL = (
    f"SELECT review_id, {', '.join(FEATURE_COLUMNS)} FROM {sql.FEATURES}"
)


def clean_and_tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the review cleaner and tokenizer to the long texts in ``documents``."""
    cleaned = features.with_clean_review(
        inputs.text_table(spark, data_dir, "documents"), "text"
    )
    return with_token_count(features.with_tokens(cleaned)).selectExpr(
        "doc_id", "clean_review AS clean_text", "tokens", "n_tokens"
    )


CLEAN_AND_TOKENIZE_DOCUMENTS_SQL = f"""
SELECT doc_id, clean_review AS clean_text, tokens, n_tokens
FROM {sql.tokenized("documents", "text")}
"""


def diff_feature_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose model input the feed adds or changes. Only edited rows are cleaned."""
    feed = inputs.table(spark, data_dir, "review_feed")
    return feature_changes(inputs.table(spark, data_dir, "hotel_reviews"), feed)


DIFF_FEATURE_VERSIONS_SQL = f"""
SELECT later.review_id,
    if(earlier.review_id IS NULL, 'added', 'changed') AS change_type,
    later.clean_review IS DISTINCT FROM earlier.clean_review AS text_changed,
    earlier.sentiment AS old_sentiment,
    later.sentiment AS new_sentiment
FROM {sql.features(sql.CURRENT_REVIEWS)} later
LEFT JOIN {sql.FEATURES} earlier ON later.review_id = earlier.review_id
WHERE text_changed OR old_sentiment IS DISTINCT FROM new_sentiment
"""
