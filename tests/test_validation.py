"""Tests for column contracts and data quality checks."""

import json
import math

import pytest

from lodgelex.operators import validation
from lodgelex.operators.column_contracts import (
    find_contract_violations,
    load_contract,
    parse_contract,
)
from lodgelex.operators.features import review_features
from lodgelex.plans.feature_store import store_with_quarantine
from lodgelex.schema import FEATURE_COLUMNS, WORD_COUNTS
from tests.helpers import row_multiset, plan_of, raw_reviews

WORD_COUNT_COLUMN = WORD_COUNTS[0]


@pytest.fixture
def sound(spark):
    rows = [("fine", "cold", 2.5), ("good", "No Negative", 10.0)]
    return review_features(raw_reviews(spark, rows))


def _collect_findings(features_df, severity, contract=None):
    checks = validation.all_checks(features_df, contract)
    rows = validation.validation_report(features_df, checks).collect()
    assert {row.passed for row in rows} == {
        all(row.severity != "error" for row in rows)
    }
    return {
        (r.check_name, r.column_name): r.n_rows for r in rows if r.severity == severity
    }


def _replace_columns(features_df, **columns):
    passthrough_columns = [name for name in features_df.columns if name not in columns]
    return features_df.selectExpr(
        *passthrough_columns, *(f"{sql} AS {name}" for name, sql in columns.items())
    )


def test_valid_features_pass_with_warnings_and_counts_for_every_class(sound):
    assert _collect_findings(sound, "error") == {}
    assert _collect_findings(sound, "warning") == {
        ("placeholder", "negative_review"): 1
    }
    assert list(_collect_findings(sound, "info").values()) == [1, 0, 1]


def test_integer_column_with_null_is_treated_as_float(sound):
    with_null_df = _replace_columns(
        sound, **{WORD_COUNT_COLUMN: "nullif(review_id, 0)"}
    )
    assert _collect_findings(with_null_df, "error") == {
        ("wrong_type", WORD_COUNT_COLUMN): 1
    }
    assert (
        _collect_findings(
            with_null_df, "error", {**load_contract(), WORD_COUNT_COLUMN: "float"}
        )
        == {}
    )


def test_missing_or_string_score_column_fails_only_schema_check(sound):
    missing_score_df = sound.drop("reviewer_score")
    string_score_df = _replace_columns(sound, reviewer_score="'good'")
    assert _collect_findings(missing_score_df, "error") == {
        ("missing_column", "reviewer_score"): None
    }
    assert _collect_findings(string_score_df, "error") == {
        ("wrong_type", "reviewer_score"): None
    }


def test_nan_score_is_reported_as_missing_not_above_range(spark):
    scores = [None, math.nan, 2.4, -math.inf, 10.1, math.inf, 2.5, 10.0]
    features_df = review_features(
        raw_reviews(spark, [("a", "b", score) for score in scores])
    )
    assert _collect_findings(features_df, "error") == {
        ("score_missing", "reviewer_score"): 2,
        ("score_below", "reviewer_score"): 2,
        ("score_above", "reviewer_score"): 2,
        ("label_unknown", "sentiment"): 3,
    }


def test_label_check_is_case_sensitive(sound):
    lowercase_df = _replace_columns(sound, sentiment="lower(sentiment)")
    assert _collect_findings(lowercase_df, "error") == {
        ("label_unknown", "sentiment"): 2
    }


def test_placeholder_requires_case_sensitive_full_match_in_its_own_column(spark):
    positive_texts = [
        "\u00a0No Positive\t",
        "no positive",
        "No Negative",
        "No Positive!",
    ]
    features_df = review_features(
        raw_reviews(spark, [(text, "x", 9.0) for text in positive_texts])
    )
    assert _collect_findings(features_df, "warning") == {
        ("placeholder", "positive_review"): 1
    }


def test_warns_on_blank_text_but_not_null_text(sound):
    blank_df = _replace_columns(sound, full_review="if(review_id = 0, '\\t', NULL)")
    assert _collect_findings(blank_df, "warning")["empty_text", "full_review"] == 1


@pytest.mark.parametrize(
    "text",
    [
        '{"columns": {"a": "date"}}',
        '{"columns": {"a": null}}',
        '{"columns": []}',
        "3",
        "{",
    ],
)
def test_rejects_invalid_contract(text):
    with pytest.raises(ValueError):
        parse_contract(text)


def test_contracts_load_from_files(tmp_path):
    (tmp_path / "contract.json").write_text('{"note": 1, "columns": {"a": "float"}}')
    assert load_contract(str(tmp_path / "contract.json")) == {"a": "float"}
    assert tuple(load_contract()) == FEATURE_COLUMNS


def test_quarantines_invalid_rows_with_raw_values_and_stores_valid_rows(
    spark, workspace
):
    raw_df = raw_reviews(spark, [(" Good ", None, 9.0), (" Odd ", None, math.inf)])
    store_with_quarantine(workspace, raw_df.selectExpr("*", "'Odd Inn' AS hotel_name"))
    quarantined_rows = row_multiset(
        workspace.quarantine.read(), "positive_review", "hotel_name", "reasons"
    )
    assert list(quarantined_rows) == [(" Odd ", "Odd Inn", "score_above,label_unknown")]
    stored_df = workspace.feature_table().read()
    assert set(stored_df.columns) == {"review_id", *FEATURE_COLUMNS}
    assert list(row_multiset(stored_df, "clean_review")) == [("good",)]


def test_all_checks_share_one_scan_and_skip_text_cleaning(spark, odd_dir):
    features_df = review_features(
        spark.read.parquet(f"{odd_dir}/hotel_reviews.parquet")
    )
    plan = plan_of(validation.validation_report(features_df))
    assert plan.count("FileScan") == 1
    assert "regexp_replace" not in plan


def test_only_specified_key_columns_are_exempt_from_contracts(spark, sound):
    extra_column_df = _replace_columns(sound, written_at="timestamp_seconds(0)")
    contract = {**load_contract(), "event_id": "integer", "review_id": "string"}
    assert set(_collect_findings(extra_column_df, "error", contract)) == {
        ("missing_column", "event_id"),
        ("unexpected_column", "written_at"),
    }
    contracts_df = spark.createDataFrame(
        [("strict", json.dumps({"columns": contract}))],
        ["contract_name", "contract_json"],
    )
    assert set(
        row_multiset(
            find_contract_violations(extra_column_df, contracts_df),
            "finding",
            "column_name",
        )
    ) == {
        ("missing", "event_id"),
        ("unexpected", "written_at"),
    }
    key_columns = ("review_id", "event_id", "written_at")
    assert list(
        row_multiset(
            find_contract_violations(extra_column_df, contracts_df, key_columns),
            "finding",
        )
    ) == [("ok",)]
