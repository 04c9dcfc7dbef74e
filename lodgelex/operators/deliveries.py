"""Per-file validation and column type inference for raw CSV deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelex.functions import fields
from lodgelex.functions.sql import literals, to_aliased_columns
from lodgelex.operators.validation import score_counts
from lodgelex.schema import KEPT_COLUMNS, RAW_COLUMNS, WORD_COUNTS
from lodgelex.session import collect_bounded
from lodgelex.settings import ReviewRules
from lodgelex.sources.raw_csv import Deliveries

MAX_COLUMNS = 2_000

# Type ranks for field values, ordered from narrowest to widest.
_MISSING, _INTEGER, _WIDE_INTEGER, _HUGE_INTEGER, _DECIMAL, _INFINITY, _TEXT = range(7)
_WIDE_TYPE = "decimal(38,0)"

_ERROR_COUNT_COLUMNS = (
    "n_missing_columns",
    "n_unexpected_columns",
    "n_rejected",
    "n_bad_counts",
    "n_score_missing",
    "n_score_below",
    "n_score_above",
)


def accepted_records(typed_df: DataFrame) -> DataFrame:
    """Return ``file_id`` and the raw columns for records that were not rejected."""
    return typed_df.filter("NOT rejected").drop(
        "rejected", "rejected_text", "overflowed"
    )


def rejected_records(typed_df: DataFrame) -> DataFrame:
    """Return the records that failed to parse, with their full raw text."""
    return typed_df.filter("rejected").selectExpr(
        "file_id", "'surplus_fields' AS reason", "rejected_text AS record"
    )


def with_overflows_as_zero(typed_df: DataFrame) -> DataFrame:
    """Replace null word counts with 0 where the null was caused by 64-bit integer overflow."""
    return typed_df.withColumns(
        {
            c: F.expr(f"if(find_in_set('{c}', overflowed) > 0, 0L, {c})")
            for c in WORD_COUNTS
        }
    )


def validate_deliveries(
    headers_df: DataFrame,
    typed_df: DataFrame,
    rules: ReviewRules = ReviewRules(),
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return a pass/fail result for each file, along with its row and error counts.

    ``typed_df`` must contain ``file_id``, ``rejected``, ``overflowed``, the word counts and the
    score. A file with a valid header and no records passes. ``extra_aggs`` are additional
    aggregates over each file's accepted records and do not affect whether it passes.
    """
    extra_aggs = extra_aggs or {}
    header_error_aggs = {
        "n_missing_columns": f"max(size(array_except(array({literals(KEPT_COLUMNS)}), header)))",
        "n_unexpected_columns": (
            f"max(size(filter(header, name -> name NOT IN ({literals(RAW_COLUMNS)}))))"
        ),
    }
    non_integer_exprs = (
        f"{c} IS NULL AND find_in_set('{c}', overflowed) = 0" for c in WORD_COUNTS
    )
    error_aggs = {
        "n_bad_counts": f"count_if({' OR '.join(non_integer_exprs)})",
        **score_counts(rules),
    }
    accepted_aggs = {**error_aggs, **extra_aggs}
    record_aggs = {
        "n_rows": "count_if(NOT rejected)",
        "n_rejected": "count_if(rejected)",
        **{
            name: f"{expr} FILTER (WHERE NOT rejected)"
            for name, expr in accepted_aggs.items()
        },
    }
    count_columns = ("n_rows", *_ERROR_COUNT_COLUMNS, *extra_aggs)
    header_counts_df = headers_df.groupBy("file_id").agg(
        *to_aliased_columns(header_error_aggs)
    )
    record_counts_df = typed_df.groupBy("file_id").agg(*to_aliased_columns(record_aggs))
    return (
        header_counts_df.join(record_counts_df, "file_id", "left")
        .selectExpr("file_id", *(f"coalesce({c}, 0L) AS {c}" for c in count_columns))
        .selectExpr("*", f"{' + '.join(_ERROR_COUNT_COLUMNS)} = 0 AS passed")
    )


def infer_column_kinds(deliveries: Deliveries) -> DataFrame:
    """Infer the logical type of each column in each file from all of its values.

    A column is ``integer`` only if every value is an integer. A single missing value widens it to
    ``float``. A column with any non-numeric value, or with no rows, is ``string``.
    """
    return _profile_columns(deliveries).selectExpr(
        "file_id",
        "column_name",
        f"""CASE WHEN widest IS NULL OR widest > {_DECIMAL} THEN 'string'
                 WHEN widest < {_DECIMAL} AND n_missing = 0 THEN 'integer'
                 ELSE 'float' END AS kind""",
        "coalesce(n_rows, 0L) AS n_rows",
        "coalesce(n_missing, 0L) AS n_missing",
    )


def infer_column_types(deliveries: Deliveries) -> dict[str, str]:
    """Infer, for each column across all files, the narrowest type that casts no value to null.

    Infinities are treated as doubles, consistent with every reader that applies a schema.
    """
    type_expr = f"""CASE WHEN max(widest) = {_INTEGER} AND sum(n_missing) = 0 THEN 'bigint'
                         WHEN max(widest) = {_WIDE_INTEGER} THEN '{_WIDE_TYPE}'
                         WHEN max(widest) NOT IN ({_HUGE_INTEGER}, {_TEXT}) THEN 'double'
                         ELSE 'string' END"""
    types_df = (
        _profile_columns(deliveries)
        .groupBy("column_name")
        .agg(*to_aliased_columns({"data_type": type_expr}))
    )
    return dict(
        sorted(collect_bounded(types_df, MAX_COLUMNS, "different column names"))
    )


def _profile_columns(deliveries: Deliveries) -> DataFrame:
    """Compute ``n_rows``, ``n_missing`` and the ``widest`` type rank per file and column.

    All three are null for a column with no rows.
    """
    rank = f"""CASE WHEN {fields.is_missing("field")} THEN {_MISSING}
                    WHEN {fields.overflows("field", _WIDE_TYPE)} THEN {_HUGE_INTEGER}
                    WHEN {fields.overflows("field")} THEN {_WIDE_INTEGER}
                    WHEN {fields.is_integer("field")} THEN {_INTEGER}
                    WHEN {fields.is_decimal("field")} THEN {_DECIMAL}
                    WHEN {fields.is_infinity("field")} THEN {_INFINITY}
                    ELSE {_TEXT} END"""
    aggs = {
        "n_rows": "count(*)",
        "n_missing": f"count_if(form = {_MISSING})",
        "widest": "max(form)",
    }
    position_stats_df = (
        deliveries.records()
        .filter("NOT rejected")
        .selectExpr(
            "file_id", "posexplode(slice(fields, 1, n_names)) AS (place, field)"
        )
        .selectExpr("file_id", "place", f"{rank} AS form")
        .groupBy("file_id", "place")
        .agg(*to_aliased_columns(aggs))
    )
    column_positions_df = (
        deliveries.headers.selectExpr(
            "file_id", "posexplode_outer(header) AS (place, column_name)"
        )
        .groupBy("file_id", "column_name")
        .agg(*to_aliased_columns({"place": "min(place)"}))
    )
    return column_positions_df.join(position_stats_df, ["file_id", "place"], "left")
