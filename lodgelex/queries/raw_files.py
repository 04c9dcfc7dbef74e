"""Queries on the raw CSV files in ``review_csv_records``."""

from pyspark.sql import DataFrame, SparkSession

from lodgelex.operators import deliveries
from lodgelex.plans.ingest import land_raw_files
from lodgelex.queries import inputs
from lodgelex.queries import sql_parts as sql
from lodgelex.schema import KEPT_COLUMNS, RAW_COLUMNS
from lodgelex.sources.raw_csv import small_file_settings, read_deliveries
from lodgelex.sources.record_archive import parse_archive


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the CSV files, inferring the schema from their values."""
    with small_file_settings(spark):
        # Spark cannot distinguish columns whose names differ only in case.
        parsed = read_deliveries(
            spark, inputs.export_raw_files(spark, data_dir), fold_header_case=True
        )
        return deliveries.accepted_records(
            parsed.typed(deliveries.infer_column_types(parsed))
        )


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files with differing headers into one raw table, reporting rejected records."""
    reviews = land_raw_files(
        inputs.new_workspace(spark), inputs.export_raw_files(spark, data_dir)
    )
    return reviews.selectExpr("bigint(file_id) AS file_id", *RAW_COLUMNS)


READ_RAW_CSV_SQL = f"SELECT * FROM {sql.CSV_REVIEWS}"


def infer_csv_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each file, to reveal schema drift between files."""
    parsed = parse_archive(inputs.text_table(spark, data_dir, "review_csv_records"))
    return deliveries.infer_column_kinds(parsed)


INFER_CSV_COLUMN_KINDS_SQL = f"""
WITH cells AS (
    SELECT file_id, column_name, fields, fields[list_position(names, column_name)] AS field,
        coalesce(field IN {sql.MISSING}, TRUE) AS missing
    FROM (SELECT DISTINCT file_id, unnest(names) AS column_name FROM {sql.CSV_HEADERS})
    LEFT JOIN (SELECT * FROM {sql.CSV_RECORDS} WHERE NOT rejected) USING (file_id)
), counts AS (
    SELECT file_id, column_name, count(fields) AS n_rows,
        count(fields) FILTER (missing) AS n_missing,
        count(*) FILTER (regexp_full_match(field, {sql.INTEGER})) AS n_integers,
        count(*) FILTER (regexp_full_match(field, {sql.DECIMAL})) AS n_numbers
    FROM cells GROUP BY ALL
)
SELECT file_id, column_name,
    CASE WHEN n_rows = 0 OR n_numbers + n_missing < n_rows THEN 'string'
         WHEN n_integers = n_rows THEN 'integer' ELSE 'float' END AS kind,
    n_rows, n_missing
FROM counts
"""


def validate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pass/fail result per file, with counts of invalid columns, records and values."""
    parsed = parse_archive(inputs.text_table(spark, data_dir, "review_csv_records"))
    return deliveries.validate_deliveries(parsed.headers, parsed.typed())


VALIDATE_RAW_FILES_SQL = f"""
SELECT file_id,
    count(*) FILTER (NOT rejected) AS n_rows,
    any_value(len([n FOR n IN {list(KEPT_COLUMNS)} IF n NOT IN names])) AS n_missing_columns,
    any_value(len([n FOR n IN names IF n NOT IN {list(RAW_COLUMNS)}])) AS n_unexpected_columns,
    count(*) FILTER (rejected) AS n_rejected,
    count(*) FILTER (NOT rejected AND (review_total_negative_word_counts IS NULL
        OR review_total_positive_word_counts IS NULL)) AS n_bad_counts,
    count(*) FILTER (NOT rejected AND reviewer_score IS NULL) AS n_score_missing,
    count(*) FILTER (NOT rejected AND reviewer_score < 2.5) AS n_score_below,
    count(*) FILTER (NOT rejected AND reviewer_score > 10) AS n_score_above,
    n_missing_columns + n_unexpected_columns + n_rejected + n_bad_counts + n_score_missing
        + n_score_below + n_score_above = 0 AS passed
FROM {sql.CSV_HEADERS} LEFT JOIN {sql.CSV_TYPED} USING (file_id)
GROUP BY file_id
"""
