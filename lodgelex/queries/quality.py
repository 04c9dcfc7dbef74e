"""Queries that run data quality checks on reviews, by check group or all together."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodgelex.operators import validation
from lodgelex.operators.column_contracts import find_contract_violations
from lodgelex.operators.edits import EVENT_KEYS
from lodgelex.operators.features import review_features
from lodgelex.plans.feature_store import store_with_quarantine
from lodgelex.queries import inputs
from lodgelex.queries import sql_parts as sql


def _features(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Build features from a plain scan: no check reads cleaned text, so Spark skips cleaning."""
    return review_features(inputs.table(spark, data_dir, "hotel_reviews"), keep=keep)


def _report(
    spark: SparkSession,
    data_dir: str,
    checks: Callable[[DataFrame], list[validation.Check]],
) -> DataFrame:
    features = _features(spark, data_dir)
    return validation.validation_report(features, checks(features))


def _report_sql(features: str = sql.FEATURES, check_names: str = "%") -> str:
    return f"""
WITH totals AS (
    SELECT count(*) AS total, {sql.CLASS_COUNTS}, {sql.QUALITY_COUNTS},
        total - count(review_total_negative_word_counts) AS negative_nulls,
        total - count(review_total_positive_word_counts) AS positive_nulls,
        total - count(sentiment) AS unlabelled
    FROM {features}
), findings AS (
    SELECT total, unnest([
        {{check_name: 'wrong_type', column_name: 'review_total_negative_word_counts',
          severity: 'error', n_rows: negative_nulls}},
        ('wrong_type', 'review_total_positive_word_counts', 'error', positive_nulls),
        ('score_missing', 'reviewer_score', 'error', n_score_missing),
        ('score_below', 'reviewer_score', 'error', n_score_below),
        ('score_above', 'reviewer_score', 'error', n_score_above),
        ('label_unknown', 'sentiment', 'error', unlabelled),
        ('placeholder', 'positive_review', 'warning', n_no_positive),
        ('placeholder', 'negative_review', 'warning', n_no_negative),
        ('empty_text', 'full_review', 'warning', n_empty),
        ('class_negative', 'sentiment', 'info', n_negative),
        ('class_neutral', 'sentiment', 'info', n_neutral),
        ('class_positive', 'sentiment', 'info', n_positive)
    ], recursive := TRUE)
    FROM totals
)
SELECT check_name, column_name, severity, n_rows, if(total = 0, 0, 100 * n_rows / total) AS pct,
    bool_and(severity <> 'error') OVER () AS passed
FROM findings
WHERE (n_rows > 0 OR severity = 'info') AND check_name LIKE '{check_names}'
"""


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature columns that are missing, unexpected or of the wrong type for the contract."""
    return _report(spark, data_dir, validation.schema_checks)


CHECK_SCHEMA_SQL = _report_sql(check_names="wrong_type")


def check_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the placeholders that mark a blank positive or negative review field."""
    return _report(spark, data_dir, validation.placeholder_checks)


CHECK_PLACEHOLDERS_SQL = _report_sql(check_names="placeholder")


def check_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scores that are missing, below the valid range or above it."""
    return _report(spark, data_dir, validation.score_checks)


CHECK_SCORE_RANGE_SQL = _report_sql(check_names="score%")


def check_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews with empty text."""
    return _report(spark, data_dir, validation.empty_text_checks)


CHECK_EMPTY_TEXT_SQL = _report_sql(check_names="empty_text")


def check_label_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews without one of the three valid sentiment labels."""
    return _report(spark, data_dir, validation.label_checks)


CHECK_LABEL_DOMAIN_SQL = _report_sql(check_names="label_unknown")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each class and its percentage of all reviews."""
    return _report(spark, data_dir, validation.class_share_checks)


CLASS_DISTRIBUTION_SQL = _report_sql(check_names="class%")


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks on the raw reviews' features in one scan, with an overall pass/fail result."""
    return _report(spark, data_dir, validation.all_checks)


VALIDATE_FEATURES_SQL = _report_sql()


def validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks on the feed's events to determine whether they are safe to merge."""
    events = inputs.event_features(spark, data_dir).drop("received_at")
    return validation.validation_report(
        events, validation.all_checks(events, keys=EVENT_KEYS)
    )


VALIDATE_SQL = _report_sql(sql.features(sql.EVENTS))


def check_schema_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the features against each version of the schema contract and report violations."""
    contracts = inputs.table(spark, data_dir, "schema_contracts")
    return find_contract_violations(_features(spark, data_dir), contracts)


CHECK_SCHEMA_CONTRACTS_SQL = """
WITH actual(column_name, actual_kind) AS (
    SELECT unnest(['negative_review', 'positive_review', 'full_review', 'clean_review', 'tokens',
        'sentiment']), 'string'
    UNION ALL SELECT 'reviewer_score', 'float'
    UNION ALL SELECT 'review_total_negative_word_counts',
        if(count(review_total_negative_word_counts) < count(*), 'float', 'integer')
        FROM hotel_reviews
    UNION ALL SELECT 'review_total_positive_word_counts',
        if(count(review_total_positive_word_counts) < count(*), 'float', 'integer')
        FROM hotel_reviews
), parsed AS (
    SELECT contract_name,
        TRY_CAST(TRY_CAST(contract_json AS JSON) -> 'columns' AS MAP(VARCHAR, VARCHAR)) AS kinds
    FROM schema_contracts
), usable AS (
    SELECT *, (SELECT map(list(column_name), list(actual_kind)) FROM actual) AS found
    FROM parsed WHERE list_has_all(['string', 'integer', 'float'], map_values(kinds))
), faults AS (
    SELECT contract_name, column_name,
        kinds[column_name] AS expected_kind, found[column_name] AS actual_kind
    FROM (
        SELECT *, unnest(list_distinct(map_keys(kinds) || map_keys(found))) AS column_name
        FROM usable
    )
    WHERE expected_kind IS DISTINCT FROM actual_kind AND column_name <> 'review_id'
)
SELECT contract_name,
    CASE WHEN contract_name NOT IN (SELECT contract_name FROM usable) THEN 'invalid_contract'
         WHEN column_name IS NULL THEN 'ok'
         WHEN actual_kind IS NULL THEN 'missing'
         WHEN expected_kind IS NULL THEN 'unexpected'
         ELSE 'wrong_type' END AS finding,
    column_name, expected_kind, actual_kind
FROM schema_contracts LEFT JOIN faults USING (contract_name)
"""


def check_given_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class counts, unknown labels and empty texts for the pre-labelled reviews."""
    texts = inputs.table(spark, data_dir, "labeled_reviews")
    return validation.provided_label_report(texts, "given_label", "review_text")


CHECK_GIVEN_LABELS_SQL = f"""
WITH texts AS (
    SELECT *,
        if(given_label IN ('NEGATIVE', 'NEUTRAL', 'POSITIVE'), given_label, 'OTHER') AS label_class
    FROM labeled_reviews
)
SELECT label_class, count(text_id) AS n_rows,
    100 * n_rows / (SELECT greatest(count(*), 1) FROM texts) AS pct,
    count(*) FILTER ({sql.stripped("review_text")} = '') AS n_empty,
    NOT EXISTS (FROM texts WHERE texts.label_class = 'OTHER') AS passed
FROM (VALUES ('NEGATIVE'), ('NEUTRAL'), ('POSITIVE'), ('OTHER')) classes(label_class)
LEFT JOIN texts USING (label_class)
GROUP BY label_class
"""


def quality_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation counts per hotel, to trace the source of invalid or empty reviews."""
    return validation.quality_by(_features(spark, data_dir, "hotel_name"), "hotel_name")


QUALITY_BY_HOTEL_SQL = f"""
SELECT hotel_name, count(*) AS n_rows, {sql.QUALITY_COUNTS} FROM {sql.FEATURES} GROUP BY hotel_name
"""


def quarantine_invalid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid reviews and quarantine the rest; return destinations and failure reasons."""
    workspace = inputs.new_workspace(spark)
    store_with_quarantine(
        workspace, inputs.text_table(spark, data_dir, "hotel_reviews")
    )
    stored = workspace.feature_table().read().selectExpr("review_id", "'store'", "''")
    quarantined = workspace.quarantine.read()
    return quarantined.selectExpr(
        "review_id", "'quarantine' AS destination", "reasons"
    ).union(stored)


QUARANTINE_INVALID_REVIEWS_SQL = f"""
SELECT review_id, if(reasons = '', 'store', 'quarantine') AS destination, reasons
FROM (SELECT review_id, {sql.FAILURE_REASONS} AS reasons FROM {sql.FEATURES})
"""
