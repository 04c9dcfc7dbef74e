"""Loaders for the queries' input tables, and for their settings tables as Python values."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Row, SparkSession

from lodgelex.operators.edits import deduplicate_events
from lodgelex.operators.features import (
    review_features,
    with_clean_review,
    with_sentiment,
)
from lodgelex.plans.feature_store import store_features
from lodgelex.plans.workspace import Workspace
from lodgelex.session import collect_bounded, make_scratch_folder
from lodgelex.settings import LabelThresholds, VectorizerSettings
from lodgelex.sources import files
from lodgelex.sources.formats import read_parquet_parallel
from lodgelex.sources.record_archive import export_archive

MAX_SETTINGS_ROWS = 200


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without repartitioning it."""
    return spark.read.parquet(files.escape_glob(f"{data_dir}/{name}.parquet"))


def text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, partitioned so that text processing uses every core."""
    return read_parquet_parallel(spark, f"{data_dir}/{name}.parquet")


def hotel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``hotel_reviews`` with ``sentiment``, for queries that do not process text."""
    return with_sentiment(table(spark, data_dir, "hotel_reviews"))


def hotel_features(
    spark: SparkSession, data_dir: str, keep: Collection[str] = ()
) -> DataFrame:
    """Compute features for ``hotel_reviews``."""
    return review_features(text_table(spark, data_dir, "hotel_reviews"), keep=keep)


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the deduplicated events in ``review_feed``."""
    return review_features(deduplicate_events(table(spark, data_dir, "review_feed")))


def labeled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``labeled_reviews`` with its text cleaned."""
    return with_clean_review(
        text_table(spark, data_dir, "labeled_reviews"), "review_text"
    )


def export_raw_files(spark: SparkSession, data_dir: str) -> str:
    """Export ``review_csv_records`` as CSV files to a new scratch folder and return its path."""
    folder = f"{make_scratch_folder(spark)}/raw"
    export_archive(table(spark, data_dir, "review_csv_records"), folder)
    return folder


def collect_settings_rows(spark: SparkSession, data_dir: str, name: str) -> list[Row]:
    """Collect all rows of a small settings table, sorted by name (the first column)."""
    rows = collect_bounded(
        table(spark, data_dir, name), MAX_SETTINGS_ROWS, f"rows in {name}"
    )
    return sorted(rows, key=lambda row: row[0])


def vectorizer_configs(
    spark: SparkSession, data_dir: str
) -> dict[str, VectorizerSettings]:
    """Return the vectorizer settings to compare, keyed by config name."""
    return {
        row.config_name: VectorizerSettings(
            row.max_features, row.min_df, row.ngram_max, row.sublinear_tf
        )
        for row in collect_settings_rows(spark, data_dir, "vectorizer_configs")
    }


def new_workspace(spark: SparkSession) -> Workspace:
    """Create an empty temporary workspace scoped to the application's lifetime."""
    return Workspace(spark, make_scratch_folder(spark))


def populated_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a workspace and populate its feature table from ``hotel_reviews``."""
    workspace = new_workspace(spark)
    store_features(workspace, hotel_features(spark, data_dir), cuts=LabelThresholds())
    return workspace
