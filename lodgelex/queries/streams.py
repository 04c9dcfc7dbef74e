"""Queries that replay historical data through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from lodgelex.functions import vectors
from lodgelex.operators.class_reports import compute_class_sizes
from lodgelex.plans.training import train_for_serving
from lodgelex.plans.vectorize import fit_on_corpus
from lodgelex.queries import inputs
from lodgelex.queries import sql_parts as sql
from lodgelex.schema import SCORE
from lodgelex.session import make_scratch_folder
from lodgelex.streaming import features, monitors, scoring
from lodgelex.streaming.replay import replay_archive, replay_feed

_EVENT_FEATURES = sql.features(sql.EVENTS)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "review_feed")


def _run_monitor(
    spark: SparkSession, data_dir: str, kind: type[monitors.Monitor]
) -> DataFrame:
    monitor = kind(spark, make_scratch_folder(spark))
    replay_feed(_feed(spark, data_dir), monitor.start)
    return monitor.report()


def stream_raw_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming CSV files into the feature table and return counts by file and class."""
    workspace = inputs.new_workspace(spark)
    table = workspace.feature_table()
    rejected = workspace.streamed_rejects
    replay_archive(
        inputs.table(spark, data_dir, "review_csv_records"),
        lambda input_dir, run: features.stream_raw_files(
            spark, input_dir, table, rejected, run
        ),
    )
    stored_df = table.read().selectExpr(
        "bigint(file_id) AS file_id", "clean_review", "sentiment"
    )
    return compute_class_sizes(stored_df, "file_id")


STREAM_RAW_CSV_FILES_SQL = f"""
SELECT file_id, sentiment, count(*) AS n_rows, sum(n_tokens)::BIGINT AS n_tokens
FROM {sql.features(sql.CSV_REVIEWS)}
GROUP BY ALL
"""


def stream_build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features of each incoming event exactly once."""
    table = inputs.new_workspace(spark).output("event_features")
    replay_feed(
        _feed(spark, data_dir),
        lambda feed, run: features.stream_features(feed, table, run),
    )
    return table.read().selectExpr(
        "event_id", "review_id", "full_review", "clean_review", "tokens", "sentiment"
    )


STREAM_BUILD_FEATURES_SQL = f"""
SELECT event_id, review_id, full_review, clean_review, tokens, sentiment FROM {_EVENT_FEATURES}
"""


def stream_upsert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each review's latest version into the feature table, handling out-of-order edits."""
    table = inputs.new_workspace(spark).feature_table()
    replay_feed(
        _feed(spark, data_dir),
        lambda feed, run: features.stream_latest_features(feed, table, run),
    )
    return table.read().selectExpr(
        "review_id", "event_id", "n_events", "clean_review", "sentiment"
    )


STREAM_UPSERT_FEATURES_SQL = f"""
SELECT review_id, event_id, n_events, clean_review, sentiment
FROM {sql.features(sql.LATEST_EDITS)}
JOIN (SELECT review_id, count(*) AS n_events FROM {sql.EVENTS} GROUP BY ALL) USING (review_id)
"""


def stream_quarantine_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid reviews, quarantine invalid ones, and return destinations and failure reasons."""
    workspace = inputs.new_workspace(spark)
    table = workspace.output("event_features")
    quarantine = workspace.output("event_quarantine")
    replay_feed(
        _feed(spark, data_dir),
        lambda feed, run: features.stream_with_quarantine(feed, table, quarantine, run),
    )
    valid_df = table.read().selectExpr("*", "'store' AS destination", "'' AS reasons")
    quarantined_df = quarantine.read().selectExpr("*", "'quarantine' AS destination")
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True).selectExpr(
        "event_id",
        "review_id",
        "destination",
        "reasons",
        SCORE,
        "clean_review",
        "sentiment",
    )


STREAM_QUARANTINE_REVIEWS_SQL = f"""
SELECT event_id, review_id, if(reasons = '', 'store', 'quarantine') AS destination, reasons,
    reviewer_score, if(reasons = '', clean_review, NULL) AS clean_review,
    if(reasons = '', sentiment, NULL) AS sentiment
FROM (SELECT *, {sql.FAILURE_REASONS} AS reasons FROM {_EVENT_FEATURES})
"""


def stream_validation_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the stream and report a pass/fail result for each day."""
    return _run_monitor(spark, data_dir, monitors.DailyQuality)


STREAM_VALIDATION_BY_DAY_SQL = f"""
SELECT {sql.EVENT_DAY} AS event_day, count(*) AS n_events,
    count(*) FILTER (epoch_us(received_at) - epoch_us(written_at) > 24 * 3600e6) AS n_late,
    {sql.QUALITY_COUNTS}
FROM {_EVENT_FEATURES}
GROUP BY event_day
"""


def stream_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each hotel's class counts over a seven-day sliding window."""
    return _run_monitor(spark, data_dir, monitors.WeeklyClassShares)


STREAM_CLASS_SHARES_SQL = f"""
SELECT hotel_name, window_start, count(*) AS n_events, {sql.CLASS_COUNTS},
    100 * n_negative / n_events AS negative_pct
FROM (
    SELECT hotel_name, sentiment, {sql.EVENT_DAY} - unnest(range(7))::INTEGER AS window_start
    FROM {_EVENT_FEATURES} WHERE written_at IS NOT NULL
)
GROUP BY hotel_name, window_start
"""


def stream_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running term frequencies and IDF over all events received so far."""
    return _run_monitor(spark, data_dir, monitors.TermFrequencies)


STREAM_DOCUMENT_FREQUENCY_SQL = (
    f"SELECT * FROM {sql.frequent_terms(_EVENT_FEATURES, 'event_id')}"
)


def stream_tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform incoming reviews with the saved vectorizer; store and summarize the vectors."""
    workspace = inputs.new_workspace(spark)
    version = workspace.version()
    table = workspace.output("event_vectors")
    fit_on_corpus(inputs.hotel_features(spark, data_dir), version)
    replay_feed(
        _feed(spark, data_dir),
        lambda feed, run: scoring.stream_vectors(feed, version, table, run),
    )
    summary_exprs = vectors.summary(
        "features", "n_nonzero", "weight_sum", "index_weighted_sum"
    )
    return table.read().selectExpr("event_id", "review_id", *summary_exprs)


STREAM_TFIDF_TRANSFORM_SQL = f"""
SELECT event_id, review_id, count(weight) AS n_nonzero, coalesce(sum(weight), 0) AS weight_sum,
    coalesce(sum(term_index * weight), 0) AS index_weighted_sum
FROM {sql.EVENTS}
LEFT JOIN {sql.weights(_EVENT_FEATURES, "event_id", sql.VOCABULARY)} USING (event_id)
GROUP BY event_id, review_id
"""


def stream_classify_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming reviews with a model trained on the stored reviews."""
    workspace = inputs.new_workspace(spark)
    version = workspace.version()
    table = workspace.output("event_predictions")
    train_for_serving(inputs.hotel_features(spark, data_dir), version)
    replay_feed(
        _feed(spark, data_dir),
        lambda feed, run: scoring.stream_predictions(feed, version, table, run),
    )
    return table.read().selectExpr("event_id", "review_id", "sentiment", "predicted")
