"""Populate the feature table and apply incremental updates."""

import logging
from collections.abc import Callable, Collection
from dataclasses import asdict

from pyspark.sql import DataFrame

from lodgelex.functions import dates
from lodgelex.operators.column_contracts import DEFAULT_KEYS
from lodgelex.operators.edits import select_edit_columns, latest_edits
from lodgelex.operators.features import review_features
from lodgelex.operators.keys import with_review_keys
from lodgelex.operators.validation import with_failure_reasons
from lodgelex.plans.feature_table import FeatureTable
from lodgelex.plans.ingest import build_interim, of_passing_files, require_valid
from lodgelex.plans.workspace import FEATURE_TABLE, Workspace
from lodgelex.schema import KEPT_COLUMNS, METADATA_COLUMNS
from lodgelex.session import collect_bounded, make_scratch_folder
from lodgelex.settings import LabelThresholds, ReviewRules
from lodgelex.sources.tables import SaveMode

logger = logging.getLogger(__name__)

MAX_BACKLOG_MONTHS = 1_200


def load_interim(
    workspace: Workspace,
    read_raw: Callable[[], DataFrame],
    cuts: LabelThresholds = LabelThresholds(),
    rules: ReviewRules = ReviewRules(),
) -> DataFrame:
    """Read the interim CSV, building it from ``read_raw`` only if no complete output exists."""
    if not workspace.interim.exists():
        build_interim(workspace, read_raw(), cuts, rules=rules)
    return workspace.interim.read()


def store_features(
    workspace: Workspace,
    features: DataFrame,
    table_name: str = FEATURE_TABLE,
    mode: SaveMode = "replace",
    cuts: LabelThresholds | None = None,
) -> int:
    """Save features and any label thresholds to a table; return the number of rows written."""
    traits = {"cuts": asdict(cuts)} if cuts else None
    n_rows = workspace.feature_table(table_name).save(features, mode, traits=traits)
    logger.info("wrote %d rows to the feature table %s", n_rows, table_name)
    return n_rows


def with_review_key(raw: DataFrame) -> DataFrame:
    """Select ``file_id`` and ``KEPT_COLUMNS`` from raw file rows and add a stable ``review_key``.

    Numbering duplicates needs a shuffle, so it runs before feature generation quadruples the text.
    """
    content_columns = ["file_id", *KEPT_COLUMNS]
    return with_review_keys(raw, content_columns, keep=content_columns).drop(
        "copy_no", "n_copies"
    )


def load_valid_features(workspace: Workspace) -> DataFrame:
    """Read the interim rows from files that passed validation."""
    return of_passing_files(workspace.file_verdicts.read(), workspace.interim.read())


def filter_invalid_reviews(
    raw: DataFrame, rules: ReviewRules = ReviewRules()
) -> DataFrame:
    """Return the raw reviews that fail an error check, with all their columns plus ``reasons``."""
    checked = with_failure_reasons(review_features(raw, keep=METADATA_COLUMNS), rules)
    return checked.filter("reasons <> ''").select(*raw.columns, "reasons")


def filter_valid_features(
    features: DataFrame, rules: ReviewRules = ReviewRules()
) -> DataFrame:
    """Return the features of valid reviews, the complement of ``filter_invalid_reviews``."""
    return with_failure_reasons(features, rules).filter("reasons = ''").drop("reasons")


def store_with_quarantine(
    workspace: Workspace,
    raw: DataFrame,
    table_name: str = FEATURE_TABLE,
    cuts: LabelThresholds = LabelThresholds(),
    rules: ReviewRules = ReviewRules(),
    keys: Collection[str] = DEFAULT_KEYS,
) -> None:
    """Quarantine the raw reviews that fail an error check, then validate and save the rest."""
    logger.info(
        "set %d reviews aside",
        workspace.quarantine.save(filter_invalid_reviews(raw, rules)),
    )
    features = filter_valid_features(review_features(raw, cuts, rules=rules), rules)
    require_valid(workspace, features, rules=rules, keys=keys)
    store_features(workspace, features, table_name, cuts=cuts)


def merge_edits(
    table: FeatureTable,
    change_feed: DataFrame,
    cuts: LabelThresholds = LabelThresholds(),
    rules: ReviewRules = ReviewRules(),
) -> int:
    """Apply a change feed's upserts and deletes; return the number of distinct reviews in it.

    The latest event wins regardless of arrival order, so batches may be late or replayed.
    Deduplication needs a shuffle, so it runs before feature generation quadruples the text.
    """
    return table.merge(
        review_features(
            latest_edits(select_edit_columns(change_feed)), cuts, rules=rules
        )
    )


def merge_backlog(
    table: FeatureTable,
    change_feed: DataFrame,
    cuts: LabelThresholds = LabelThresholds(),
    rules: ReviewRules = ReviewRules(),
) -> None:
    """Merge a backlog in batches by UTC arrival month, oldest first, with one commit per batch.

    The backlog is staged once, partitioned by month, to avoid a full scan for every batch.
    """
    table.require_key("review_id", "edits")
    spark = change_feed.sparkSession
    staging_path = f"{make_scratch_folder(spark)}/backlog"
    month_expr = (
        f"unix_date(trunc({dates.to_utc_date('received_at')}, 'month')) AS month"
    )
    edits_with_month = select_edit_columns(change_feed, month_expr)
    edits_with_month.write.partitionBy("month").parquet(staging_path)
    backlog = spark.read.schema(edits_with_month.schema).parquet(staging_path)
    months = collect_bounded(
        backlog.select("month").distinct(), MAX_BACKLOG_MONTHS, "months"
    )
    batches = [
        backlog.filter(f"month = {month_start}") for (month_start,) in sorted(months)
    ]
    for batch in batches or [backlog]:
        logger.info(
            "merged changes to %d reviews", merge_edits(table, batch, cuts, rules)
        )
