"""Queries that compute content-based fingerprints and keys for files, tables and reviews."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lodgelex.functions.sql import literal
from lodgelex.operators.fingerprints import (
    compute_delivery_fingerprints,
    compute_table_fingerprint,
)
from lodgelex.operators.keys import with_review_keys
from lodgelex.queries import inputs
from lodgelex.schema import RAW_COLUMNS

REVIEW_TABLES = ("hotel_reviews", "review_feed", "labeled_reviews")


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and fingerprint of the features, to detect data or cleaning changes."""
    return compute_table_fingerprint(inputs.hotel_features(spark, data_dir))


def fingerprint_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review table's size and fingerprint, independent of row order and file layout."""
    fingerprints = (
        compute_table_fingerprint(inputs.table(spark, data_dir, name)).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name in REVIEW_TABLES
    )
    return reduce(DataFrame.union, fingerprints)


def fingerprint_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and fingerprint of each raw file, to detect duplicate deliveries."""
    return compute_delivery_fingerprints(
        inputs.table(spark, data_dir, "review_csv_records")
    )


def derive_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a key for each review from its raw values and its ordinal among duplicates."""
    reviews = inputs.text_table(spark, data_dir, "hotel_reviews")
    keyed = with_review_keys(
        reviews, list(RAW_COLUMNS), order_by="review_id", keep=["review_id"]
    )
    return keyed.selectExpr("review_id", "review_key", "copy_no", "n_copies")
