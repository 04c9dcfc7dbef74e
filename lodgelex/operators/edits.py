"""Change feed of new and edited reviews. Each event contains the full state of a review."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from lodgelex.functions import labels, text
from lodgelex.functions.sql import to_aliased_columns, quoted
from lodgelex.operators import joins
from lodgelex.operators.features import review_features
from lodgelex.schema import REVIEW_TEXT_COLUMNS, KEPT_COLUMNS, SCORE
from lodgelex.session import materialize_with_metrics

# Edits are ordered by write time, then by event ID. Nulls sort first in both, so any edit
# supersedes a review that did not come from the feed.
EDIT_ORDER = ("written_at", "event_id")

EVENT_KEYS = ("review_id", *EDIT_ORDER)
EDIT_COLUMNS = (*EVENT_KEYS, *KEPT_COLUMNS)

# Optional boolean column in the feed. When true, the event is a tombstone that deletes its review.
DELETED = "is_deleted"


def select_edit_columns(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns a merge needs plus ``extra_columns``, nulling the payload of deletes."""
    if DELETED not in feed.columns:
        return feed.selectExpr(*EDIT_COLUMNS, *extra_columns)
    payload_exprs = (
        f"if({DELETED}, NULL, {column}) AS {column}" for column in KEPT_COLUMNS
    )
    return feed.selectExpr(*EVENT_KEYS, *payload_exprs, DELETED, *extra_columns)


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``. Rows sharing an ID are redeliveries of the same message."""
    return feed.dropDuplicates(["event_id"])


def latest_edits(feed: DataFrame, totals: Collection[str] = ()) -> DataFrame:
    """Return the latest row for each review. Any columns listed in ``totals`` are summed instead.

    Uses an aggregate rather than a window, so partial aggregation reduces a heavily edited review
    to one row per task before the shuffle.
    """
    sum_columns = [column for column in feed.columns if column in totals]
    state_columns = [
        quoted(column)
        for column in feed.columns
        if column not in ("review_id", *sum_columns)
    ]
    latest_expr = (
        f"max_by(struct({', '.join(state_columns)}), struct({', '.join(EDIT_ORDER)}))"
    )
    sum_aggs = {column: f"sum({column})" for column in sum_columns}
    return (
        feed.groupBy("review_id")
        .agg(*to_aliased_columns({"_newest": latest_expr, **sum_aggs}))
        .selectExpr("review_id", "_newest.*", *sum_columns)
    )


def current_reviews(reviews_df: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the reviews, returning ``review_id`` and the retained raw columns."""
    edits_df, edited_ids_df = _get_latest_states(feed)
    unedited_df = reviews_df.join(edited_ids_df, "review_id", "left_anti")
    return unedited_df.selectExpr(*edits_df.columns).union(edits_df)


def feature_changes(reviews_df: DataFrame, feed: DataFrame) -> DataFrame:
    """Return reviews added by the feed or with a net change in cleaned text or sentiment.

    Reviews absent from the feed are never cleaned, and are shuffled only if the edited IDs are too
    large to broadcast.
    """
    edits_df, edited_ids_df = _get_latest_states(feed)
    old_df = reviews_df.join(edited_ids_df, "review_id", "left_semi").selectExpr(
        "review_id", f"struct({', '.join((*REVIEW_TEXT_COLUMNS, SCORE))}) AS old"
    )
    old_text_expr = text.normalize_text(
        text.join_with_spaces("old.positive_review", "old.negative_review")
    )
    comparison_df = (
        review_features(edits_df)
        .join(old_df, "review_id", "left")
        .selectExpr(
            "review_id",
            "if(old IS NULL, 'added', 'changed') AS change_type",
            f"old IS NULL OR clean_review <> {old_text_expr} AS text_changed",
            f"{labels.sentiment(f'old.{SCORE}')} AS old_sentiment",
            "sentiment AS new_sentiment",
        )
    )
    return comparison_df.filter("text_changed OR NOT old_sentiment <=> new_sentiment")


def _get_latest_states(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest raw values of each review in the feed, and their IDs with a join hint."""
    latest_df = latest_edits(feed.selectExpr(*EDIT_COLUMNS)).drop(*EDIT_ORDER)
    edits_df, metrics = materialize_with_metrics(
        latest_df, n_bytes=joins.table_bytes_expr()
    )
    return edits_df, joins.broadcast_if_small(
        edits_df.selectExpr("review_id"), metrics["n_bytes"]
    )
