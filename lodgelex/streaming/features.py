"""Streaming jobs that populate the feature table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodgelex.functions.sql import literal
from lodgelex.operators.deliveries import (
    accepted_records,
    validate_deliveries,
    rejected_records,
)
from lodgelex.operators.edits import EDIT_COLUMNS
from lodgelex.operators.features import drop_metadata, review_features
from lodgelex.plans.feature_store import (
    filter_invalid_reviews,
    with_review_key,
    filter_valid_features,
)
from lodgelex.plans.feature_table import FeatureTable
from lodgelex.plans.ingest import of_passing_files
from lodgelex.plans.workspace import Workspace
from lodgelex.session import collect_bounded, materialize
from lodgelex.settings import LabelThresholds, ReviewRules
from lodgelex.sources.formats import Csv
from lodgelex.sources.raw_csv import list_files, small_file_settings, read_deliveries
from lodgelex.sources.tables import Commit, StreamBatch, Table
from lodgelex.streaming.feed import MAX_FILE_AGE, deduplicate_stream
from lodgelex.streaming.runner import (
    StreamRun,
    append_stream,
    merge_stream,
    start_stream,
)

logger = logging.getLogger(__name__)

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Maximum files per batch after it is expanded to include all parts of its deliveries.
MAX_BATCH_PARTS = 1_000_000


def stream_features(
    feed: DataFrame,
    table: Table,
    run: StreamRun,
    thresholds: LabelThresholds = LabelThresholds(),
    rules: ReviewRules = ReviewRules(),
) -> StreamingQuery:
    """Append features for each deduplicated event. Each edit produces a separate row."""
    events = deduplicate_stream(feed, run, *EDIT_COLUMNS)
    return append_stream(
        events, lambda df: review_features(df, thresholds, rules=rules), table, run
    )


def stream_latest_features(
    feed: DataFrame,
    table: FeatureTable,
    run: StreamRun,
    thresholds: LabelThresholds = LabelThresholds(),
    rules: ReviewRules = ReviewRules(),
) -> StreamingQuery:
    """Upsert the features of each review's latest edit and count its edits in ``n_events``."""
    table.require_key("review_id", "edits")

    def build_features(df: DataFrame) -> DataFrame:
        return review_features(df, thresholds, rules=rules).selectExpr(
            "*", "1L AS n_events"
        )

    return merge_stream(
        deduplicate_stream(feed, run, *EDIT_COLUMNS), build_features, table, run
    )


def stream_with_quarantine(
    feed: DataFrame,
    table: Table,
    quarantine: Table,
    run: StreamRun,
    thresholds: LabelThresholds = LabelThresholds(),
    rules: ReviewRules = ReviewRules(),
) -> StreamingQuery:
    """Append valid features to ``table`` and invalid events, with reasons, to ``quarantine``.

    Events are deduplicated first. Each table tracks its committed batches, so a failure between
    the two writes causes neither data loss nor duplicates.
    """

    def write_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        events = materialize(batch_df)
        _append_idempotent(quarantine, filter_invalid_reviews(events, rules), batch)
        features = review_features(
            events.select(*EDIT_COLUMNS), thresholds, rules=rules
        )
        table.save(filter_valid_features(features, rules), "append", batch=batch)

    return start_stream(
        deduplicate_stream(feed, run, *feed.columns), table, write_batch, run
    )


def stream_raw_files(
    spark: SparkSession,
    raw_root: str,
    table: Table,
    rejects_table: Table,
    run: StreamRun,
    thresholds: LabelThresholds = LabelThresholds(),
    rules: ReviewRules = ReviewRules(),
    ignore_header_case: bool = False,
    max_batch_files: int = 10_000,
) -> StreamingQuery:
    """Append the features and rejected records of each new CSV file under ``raw_root``.

    The stream contains only the paths of new files. Each batch is then read like any other
    delivery, using each file's own header. Files must be created atomically, e.g. by a rename.
    """

    def write_batch(listing: DataFrame, batch: StreamBatch) -> None:
        paths = [
            row.location
            for row in collect_bounded(listing, max_batch_files, "new files")
        ]
        if not paths:
            return
        parsed = read_deliveries(
            listing.sparkSession, raw_root, ignore_header_case, paths
        )
        records = materialize(drop_metadata(parsed.typed()))
        _append_idempotent(rejects_table, rejected_records(records), batch)
        features = review_features(accepted_records(records), thresholds, rules=rules)
        table.save(features, "append", batch=batch)

    return _watch_folder(spark, raw_root, max_batch_files, table, write_batch, run)


def stream_valid_files(
    workspace: Workspace,
    raw_root: str,
    table: FeatureTable,
    run: StreamRun,
    thresholds: LabelThresholds = LabelThresholds(),
    rules: ReviewRules = ReviewRules(),
    ignore_header_case: bool = False,
    max_batch_files: int = 10_000,
) -> StreamingQuery:
    """Load new files incrementally, appending the same rows that a full rebuild would produce.

    Each delivery is validated as a whole, and its result and rejected records are written to the
    workspace. Files already read by the rebuild are skipped, so the stream can watch the same
    folder. All parts of a delivery must arrive together. No keys are added to a table that was
    loaded without them.
    """
    latest_commit = table.latest()
    is_keyed = latest_commit is None or bool(table.keys_of(latest_commit))
    if is_keyed:
        table.require_key("review_key", "the reviews in raw files")

    def write_batch(listing: DataFrame, batch: StreamBatch) -> None:
        pending = _unprocessed_deliveries(workspace, raw_root, table, listing, batch)
        paths = [
            row.location
            for row in collect_bounded(pending, MAX_BATCH_PARTS, "new files")
        ]
        if not paths:
            return
        parsed = read_deliveries(
            listing.sparkSession, raw_root, ignore_header_case, paths
        )
        records = materialize(drop_metadata(parsed.typed()))
        results = materialize(validate_deliveries(parsed.headers, records, rules))
        batch_exprs = (
            f"{literal(value)} AS {name}" for name, value in batch._asdict().items()
        )
        _append_idempotent(workspace.streamed_rejects, rejected_records(records), batch)
        _append_idempotent(
            workspace.streamed_verdicts, results.selectExpr("*", *batch_exprs), batch
        )
        reviews = of_passing_files(results, accepted_records(records))
        reviews = with_review_key(reviews) if is_keyed else reviews
        features = review_features(reviews, thresholds, rules=rules)
        csv_normalized = Csv().as_read_back(features, "full_review", "clean_review")
        table.save(csv_normalized, "append", batch=batch)

    return _watch_folder(
        workspace.spark, raw_root, max_batch_files, table, write_batch, run
    )


def _unprocessed_deliveries(
    workspace: Workspace,
    raw_root: str,
    table: Table,
    listing: DataFrame,
    batch: StreamBatch,
) -> DataFrame:
    """Return all files of the listed deliveries not processed by the rebuild or earlier batches."""
    candidates = list_files(listing.sparkSession, raw_root)
    if landing := (table.latest() or Commit()).traits.get("landing"):
        landed = workspace.landed_headers.read(workspace.landed_headers.commit(landing))
        candidates = candidates.join(landed, "path", "left_anti")
    if workspace.streamed_verdicts.exists():
        is_earlier_batch = (
            f"query_id = {literal(batch.query_id)} AND batch_id < {batch.batch_id}"
        )
        processed = workspace.streamed_verdicts.read().filter(is_earlier_batch)
        candidates = candidates.join(processed, "file_id", "left_anti")
    batch_file_ids = candidates.join(listing, "location", "left_semi").select("file_id")
    return candidates.join(batch_file_ids, "file_id", "left_semi").select("location")


def _append_idempotent(table: Table, df: DataFrame, batch: StreamBatch) -> None:
    if not table.holds(batch):
        logger.info(
            "added %d rows to %s", table.save(df, "append", batch=batch), table.path
        )


def _watch_folder(
    spark: SparkSession,
    folder: str,
    max_batch_files: int,
    table: Table,
    write_batch: Callable[[DataFrame, StreamBatch], None],
    run: StreamRun,
) -> StreamingQuery:
    new_files = spark.readStream.load(
        folder,
        format="binaryFile",
        schema=_LISTING_SCHEMA,
        recursiveFileLookup=True,
        maxFilesPerTrigger=max_batch_files,
        maxFileAge=MAX_FILE_AGE,
    )
    with small_file_settings(spark):
        return start_stream(
            new_files.selectExpr("path AS location"), table, write_batch, run
        )
