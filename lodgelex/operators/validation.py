"""Data quality checks on the feature columns, at table, group or row level."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from lodgelex.errors import InvalidSettingError, ValidationError
from lodgelex.functions import labels, text
from lodgelex.functions.sql import (
    to_select_exprs,
    literal,
    literals,
    to_aliased_columns,
    percentage,
    quoted,
    unpivot_records,
)
from lodgelex.operators.column_contracts import (
    DEFAULT_KEYS,
    Contract,
    get_declared_types,
    load_contract,
    exclude_key_columns,
)
from lodgelex.schema import REVIEW_TEXT_COLUMNS, SCORE, SENTIMENTS, WORD_COUNTS
from lodgelex.settings import ReviewRules


class Check(NamedTuple):
    """A validation check. The optional ``condition`` is a SQL predicate for the rows to count.

    ``shown`` is a predicate on that count, ``n_rows``, that controls whether the check is reported.
    """

    name: str
    column: str
    severity: str
    condition: str | None = None
    shown: str = "n_rows > 0"


def is_placeholder(column: str, rules: ReviewRules = ReviewRules()) -> str:
    """Return a case-sensitive predicate for text that equals one of the column's placeholders."""
    placeholders = rules.placeholders(column)
    if not placeholders:
        return "FALSE"
    return f"coalesce({text.strip_whitespace(column)} IN ({literals(placeholders)}), FALSE)"


def is_blank(column: str) -> str:
    """Return a predicate for empty or whitespace-only text. Nulls do not match."""
    return f"{text.strip_whitespace(column)} = ''"


def is_known_label(column: str) -> str:
    """Return a predicate for labels that exactly match a sentiment class."""
    return f"coalesce({column} IN ({literals(SENTIMENTS)}), FALSE)"


def schema_checks(
    features: DataFrame,
    contract: Contract | None = None,
    keys: Collection[str] = DEFAULT_KEYS,
) -> list[Check]:
    """Build error checks for missing, unexpected and wrongly typed columns, excluding ``keys``.

    An integer column containing nulls is treated as float, so its type check depends on the data.
    """
    expected = exclude_key_columns(
        load_contract() if contract is None else contract, keys
    )
    declared = exclude_key_columns(get_declared_types(features.schema), keys)
    checks = []
    for name in {**expected, **declared}:
        type_pair = (expected.get(name), declared.get(name))
        is_null = f"{quoted(name)} IS NULL"
        if name not in declared:
            checks.append(Check("missing_column", name, "error", shown="TRUE"))
        elif name not in expected:
            checks.append(Check("unexpected_column", name, "error", shown="TRUE"))
        elif type_pair == ("integer", "integer"):
            checks.append(Check("wrong_type", name, "error", is_null))
        elif type_pair == ("float", "integer"):
            checks.append(
                Check("wrong_type", name, "error", is_null, shown="n_rows = 0")
            )
        elif expected[name] != declared[name]:
            checks.append(Check("wrong_type", name, "error", shown="TRUE"))
    return checks


def score_checks(
    features: DataFrame, rules: ReviewRules = ReviewRules()
) -> list[Check]:
    """Build error checks for missing and out-of-range scores."""
    checks = [
        Check("score_missing", SCORE, "error", labels.score_missing(SCORE)),
        Check(
            "score_below", SCORE, "error", labels.score_below(SCORE, rules.lowest_score)
        ),
        Check(
            "score_above",
            SCORE,
            "error",
            labels.score_above(SCORE, rules.highest_score),
        ),
    ]
    return _filter_applicable_checks(checks, features, "integer", "float")


def label_checks(features: DataFrame) -> list[Check]:
    """Build an error check for sentiments that are null or not one of the three classes."""
    check = Check(
        "label_unknown", "sentiment", "error", f"NOT {is_known_label('sentiment')}"
    )
    return _filter_applicable_checks([check], features, "string")


def placeholder_checks(
    features: DataFrame, rules: ReviewRules = ReviewRules()
) -> list[Check]:
    """Build a warning check for placeholder values in each review text column."""
    checks = [
        Check("placeholder", column, "warning", is_placeholder(column, rules))
        for column in REVIEW_TEXT_COLUMNS
    ]
    return _filter_applicable_checks(checks, features, "string")


def empty_text_checks(features: DataFrame) -> list[Check]:
    """Build a warning check for reviews with no text."""
    check = Check("empty_text", "full_review", "warning", is_blank("full_review"))
    return _filter_applicable_checks([check], features, "string")


def class_share_checks(features: DataFrame) -> list[Check]:
    """Build info checks that report the row count of each class, even when it is 0."""
    checks = [
        Check(
            f"class_{name.lower()}",
            "sentiment",
            "info",
            f"sentiment = {literal(name)}",
            "TRUE",
        )
        for name in SENTIMENTS
    ]
    return _filter_applicable_checks(checks, features, "string")


def all_checks(
    features: DataFrame,
    contract: Contract | None = None,
    rules: ReviewRules = ReviewRules(),
    keys: Collection[str] = DEFAULT_KEYS,
) -> list[Check]:
    """Return all applicable checks, error checks first."""
    return [
        *schema_checks(features, contract, keys),
        *score_checks(features, rules),
        *label_checks(features),
        *placeholder_checks(features, rules),
        *empty_text_checks(features),
        *class_share_checks(features),
    ]


def _filter_applicable_checks(
    checks: list[Check], features: DataFrame, *allowed_types: str
) -> list[Check]:
    """Drop checks on missing or wrongly typed columns, which the schema checks already report."""
    declared = get_declared_types(features.schema)
    return [check for check in checks if declared.get(check.column) in allowed_types]


def check_counts(checks: Sequence[Check]) -> dict[str, str]:
    """Return the aggregate expressions for a report. The counts are additive across groups."""
    count_exprs = {
        f"count_{i}": f"count_if({check.condition})"
        for i, check in enumerate(checks)
        if check.condition
    }
    return {"total": "count(*)", **count_exprs}


def validation_report(
    features: DataFrame,
    checks: Sequence[Check] | None = None,
    precomputed_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Run ``checks`` (all checks by default) in a single aggregation.

    Each finding has ``check_name``, ``column_name``, ``severity``, ``n_rows`` and its ``pct`` of
    all rows; the last two are null for schema-only findings. ``passed`` is the same in every row
    and is true if there are no errors. If ``precomputed_counts`` supplies the ``check_counts``
    results from another scan, the data is not read.
    """
    checks = all_checks(features) if checks is None else checks
    if not checks:
        raise InvalidSettingError("none of the checks applies to these columns")
    if precomputed_counts is None:
        totals = features.agg(*to_aliased_columns(check_counts(checks)))
    else:
        count_literals = {
            name: literal(precomputed_counts[name]) for name in check_counts(checks)
        }
        totals = features.sparkSession.range(1, numPartitions=1).selectExpr(
            *to_select_exprs(count_literals)
        )
    count_exprs = [
        f"count_{i}" if check.condition else "bigint(NULL)"
        for i, check in enumerate(checks)
    ]
    findings = [
        {
            "check_name": literal(check.name),
            "column_name": literal(check.column),
            "severity": literal(check.severity),
            "n_rows": count_expr,
            "pct": (
                percentage(count_expr, "total") if check.condition else "double(NULL)"
            ),
            "shown": check.shown.replace("n_rows", count_expr),
        }
        for count_expr, check in zip(count_exprs, checks, strict=True)
    ]
    error_conditions = [
        finding["shown"]
        for finding in findings
        if finding["severity"] == literal("error")
    ]
    return (
        totals.selectExpr(
            unpivot_records(findings),
            f"NOT ({' OR '.join(['FALSE', *error_conditions])}) AS passed",
        )
        .filter("shown")
        .drop("shown")
    )


def raise_on_errors(findings: Sequence[Row]) -> None:
    """Raise ``ValidationError`` if a collected report contains errors. Warnings are ignored."""
    errors = [
        f"{row.check_name} in {row.column_name}"
        + (f" ({row.n_rows} rows)" if row.n_rows else "")
        for row in findings
        if row.severity == "error"
    ]
    if errors:
        raise ValidationError("; ".join(errors))


def with_failure_reasons(
    features: DataFrame, rules: ReviewRules = ReviewRules()
) -> DataFrame:
    """Add ``reasons``: the comma-separated error checks a row fails, or an empty string."""
    conditions: dict[str, list[str]] = {}
    for check in all_checks(features, rules=rules):
        if check.severity == "error" and check.condition:
            conditions.setdefault(check.name, []).append(check.condition)
    reasons = (
        f"if({' OR '.join(predicates)}, '{name}', NULL)"
        for name, predicates in conditions.items()
    )
    return features.selectExpr("*", f"concat_ws(',', {', '.join(reasons)}) AS reasons")


def score_counts(rules: ReviewRules = ReviewRules()) -> dict[str, str]:
    """Return aggregate expressions that count missing and out-of-range scores."""
    return {
        "n_score_missing": f"count_if({labels.score_missing(SCORE)})",
        "n_score_below": f"count_if({labels.score_below(SCORE, rules.lowest_score)})",
        "n_score_above": f"count_if({labels.score_above(SCORE, rules.highest_score)})",
    }


def quality_counts(rules: ReviewRules = ReviewRules()) -> dict[str, str]:
    """Return the checks as per-group aggregates, errors first. They are additive across batches."""
    return {
        "n_null_counts": f"count_if({' OR '.join(f'{name} IS NULL' for name in WORD_COUNTS)})",
        **score_counts(rules),
        "n_no_positive": f"count_if({is_placeholder('positive_review', rules)})",
        "n_no_negative": f"count_if({is_placeholder('negative_review', rules)})",
        "n_empty": f"count_if({is_blank('full_review')})",
    }


def with_verdict(counts: DataFrame) -> DataFrame:
    """Add a ``passed`` flag to per-group counts, true if the group has no errors."""
    return counts.selectExpr(
        "*", f"n_null_counts + {' + '.join(score_counts())} = 0 AS passed"
    )


def quality_by(
    features: DataFrame, *group_columns: str, rules: ReviewRules = ReviewRules()
) -> DataFrame:
    """Return the error counts, warning counts and ``passed`` flag for each group."""
    count_exprs = {"n_rows": "count(*)", **quality_counts(rules)}
    return with_verdict(
        features.groupBy(*group_columns).agg(*to_aliased_columns(count_exprs))
    )


def provided_label_report(
    texts: DataFrame, label_column: str, text_column: str
) -> DataFrame:
    """Report the class distribution and blank text counts of a pre-labelled dataset.

    There is always one row per class plus OTHER. ``passed`` is true only if OTHER has a count of 0.
    """
    class_conditions = {
        name: f"{label_column} = {literal(name)}" for name in SENTIMENTS
    }
    class_conditions["OTHER"] = f"NOT {is_known_label(label_column)}"
    count_exprs = {"total": "count(*)"}
    for name, condition in class_conditions.items():
        count_exprs[f"rows_{name}"] = f"count_if({condition})"
        count_exprs[f"empty_{name}"] = (
            f"count_if({condition} AND {is_blank(text_column)})"
        )
    records = (
        {
            "label_class": literal(name),
            "n_rows": f"rows_{name}",
            "pct": percentage(f"rows_{name}", "total"),
            "n_empty": f"empty_{name}",
            "passed": "rows_OTHER = 0",
        }
        for name in class_conditions
    )
    return texts.agg(*to_aliased_columns(count_exprs)).selectExpr(
        unpivot_records(records)
    )
