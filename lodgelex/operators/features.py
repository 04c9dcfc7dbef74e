"""Derive the nine feature columns from raw reviews using only projections (no shuffle or filter)."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lodgelex.functions import labels, text
from lodgelex.schema import METADATA_COLUMNS, SCORE, SOURCE_COLUMN_NAMES
from lodgelex.settings import LabelThresholds, ReviewRules

FULL_REVIEW_EXPR = text.join_with_spaces("positive_review", "negative_review")


def normalize_column_names(df: DataFrame, lowercase_all: bool = False) -> DataFrame:
    """Lowercase the known source column names, or every column name if ``lowercase_all`` is set."""
    renames = {
        name: name.lower()
        for name in df.columns
        if (lowercase_all or name in SOURCE_COLUMN_NAMES.values())
        and name.lower() not in df.columns
    }
    return df.toDF(*(renames.get(name, name) for name in df.columns)) if renames else df


def drop_metadata(
    df: DataFrame, columns: Collection[str] = METADATA_COLUMNS
) -> DataFrame:
    """Drop ``columns`` if present. Unlike ``DataFrame.drop``, matching is case-sensitive."""
    return df.drop(*(column for column in df.columns if column in columns))


def with_full_review(df: DataFrame) -> DataFrame:
    """Add ``full_review``, the positive review text followed by the negative."""
    return df.withColumn("full_review", expr(text.strip_whitespace(FULL_REVIEW_EXPR)))


def with_clean_review(
    df: DataFrame,
    source_expr: str = FULL_REVIEW_EXPR,
    rules: ReviewRules = ReviewRules(),
) -> DataFrame:
    """Add ``clean_review`` by normalizing ``source_expr``, which defaults to the full review."""
    return df.withColumn(
        "clean_review", expr(text.normalize_text(source_expr, rules.phrases))
    )


def with_tokens(df: DataFrame) -> DataFrame:
    """Add ``tokens``, the words of ``clean_review`` serialized as JSON for portable storage."""
    return df.withColumn("tokens", expr(text.tokens_to_json("clean_review")))


def with_sentiment(
    df: DataFrame, cuts: LabelThresholds = LabelThresholds()
) -> DataFrame:
    """Add or replace ``sentiment``, the class label derived from the score."""
    return df.withColumn("sentiment", expr(labels.sentiment(SCORE, cuts)))


def review_features(
    raw: DataFrame,
    cuts: LabelThresholds = LabelThresholds(),
    keep: Collection[str] = (),
    rules: ReviewRules = ReviewRules(),
) -> DataFrame:
    """Build the feature columns from a batch or streaming DataFrame of raw reviews.

    Input column names may be lowercase or use the source casing. Metadata columns are dropped
    unless listed in ``keep``. All other columns, such as keys, pass through.
    """
    columns_to_drop = [column for column in METADATA_COLUMNS if column not in keep]
    full_review_df = with_full_review(
        drop_metadata(normalize_column_names(raw), columns_to_drop)
    )
    return with_sentiment(
        with_tokens(with_clean_review(full_review_df, rules=rules)), cuts
    )


def select_text_and_label(features_df: DataFrame, *id_columns: str) -> DataFrame:
    """Select ``id_columns`` and the model's text and label. Null text becomes an empty string."""
    return features_df.selectExpr(
        *id_columns, "coalesce(clean_review, '') AS clean_review", "sentiment"
    )


def filter_labelled(features_df: DataFrame) -> DataFrame:
    """Return the reviews with a non-null sentiment."""
    return features_df.filter("sentiment IS NOT NULL")
