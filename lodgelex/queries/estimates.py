"""Queries that estimate corpus statistics with sketches ahead of expensive processing."""

from pyspark.sql import DataFrame, SparkSession

from lodgelex.operators import sketches
from lodgelex.queries import inputs
from lodgelex.schema import RAW_COLUMNS


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct unigrams and bigrams, overall and per class."""
    return sketches.distinct_term_estimates(inputs.hotel_features(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vocabulary candidates: terms with an estimated frequency of at least 1 in 10,000."""
    return sketches.frequent_term_estimates(inputs.hotel_features(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review length quantiles for each class."""
    return sketches.length_quantiles(inputs.hotel_features(spark, data_dir))


def approx_raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing value count and approximate distinct count of each raw column."""
    reviews = inputs.table(spark, data_dir, "hotel_reviews")
    return sketches.column_profile(reviews.selectExpr(*RAW_COLUMNS))
