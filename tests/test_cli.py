"""Test CLI commands in the order a user would run them."""

import json

import pytest

from lodgelex.cli import main
from lodgelex.operators.column_contracts import load_contract
from lodgelex.schema import FEATURE_COLUMNS
from tests import plain
from tests.helpers import row_multiset, write_delivery
from tests.odd_rows import REVIEW_CSV_HEADER


@pytest.fixture
def run(workspace):
    return lambda *args: main([*map(str, args), "--root", workspace.root])


@pytest.fixture
def raw(tmp_path):
    write_delivery(tmp_path / "raw" / "a.csv", seed=1)
    write_delivery(tmp_path / "raw" / "b.csv", seed=2)
    return tmp_path / "raw"


def test_each_stage_runs_as_separate_command(run, workspace, raw, caplog):
    assert run("vectorize") == 1
    assert "no finished table" in caplog.text
    assert run("load-store") == 1
    for stage in ("build-features", "validate"):
        assert run(stage, "--raw", raw) == 0
    assert run("load-store") == 0
    assert run("load-store", "--mode", "fail") == 1
    assert (
        run("vectorize", "--label", "v2", "--test-size", 15, "--max-features", 7) == 0
    )
    assert run("train", "--label", "v2") == 0
    for message in (
        "wrote 60 rows",
        "placeholder in negative_review",
        "(45, 7)",
        "test accuracy",
    ):
        assert message in caplog.text
    assert workspace.version("v2").load_scorer().vectorizer.n_features == 7
    write_delivery(raw.with_name("later") / "c.csv")
    assert run("stream", "raw-files", "--source", raw.with_name("later")) == 0
    assert workspace.feature_table().head().n_rows == 90


def test_validation_fails_on_invalid_data_or_stricter_contract(
    run, workspace, raw, tmp_path
):
    contract_path = tmp_path / "contract.json"
    contract_path.write_text(
        json.dumps({"columns": {**load_contract(), "language": "string"}})
    )
    assert run("rebuild", "--raw", raw, "--contract", contract_path) == 1
    write_delivery(raw / "c.csv", last_score="1")
    assert run("validate", "--raw", raw) == 1
    assert ("score_below", 1) in row_multiset(
        workspace.validation_report.read(), "check_name", "n_rows"
    )
    assert run("rebuild", "--raw", raw) == 0
    assert workspace.feature_table().head().n_rows == 60
    assert run("quarantine", "--raw", raw) == 0
    assert workspace.feature_table().head().n_rows == 89


def test_validation_fails_on_unexpected_column(run, raw):
    (raw / "c.csv").write_text(f"{REVIEW_CSV_HEADER},channel\n9,good,bad,1,1,web\n")
    assert run("validate", "--raw", raw) == 1


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("rebuild --raw nowhere", "no file or folder nowhere"),
        ("merge-edits --feed nowhere", "no file or folder nowhere"),
        ("validate --raw nowhere --contract none.json", "none.json"),
        ("relabel --neutral-floor 9", "must rise"),
        ("train --label ../elsewhere", "a name is"),
    ],
)
def test_user_error_is_logged_without_traceback(run, caplog, command, message):
    assert run(*command.split()) == 1
    assert message in caplog.text


def test_runs_query_by_name(run, workspace, odd_dir, capsys):
    assert run("query", "sentiment_class_profile", "--data", odd_dir) == 0
    assert workspace.output("sentiment_class_profile").head().n_rows == 3
    assert "NEUTRAL" in capsys.readouterr().out


def test_feature_store_maintenance_commands(run, workspace, odd_dir):
    parquet_args = (
        "--raw",
        f"{odd_dir}/hotel_reviews.parquet",
        "--raw-format",
        "parquet",
    )
    feed_args = ("--feed", f"{odd_dir}/review_feed.parquet")
    commands = [
        ("cut-version", *parquet_args, "--label", "first"),
        ("restore-version", "--label", "first"),
        ("refresh", "--label", "before"),
        ("merge-edits", *feed_args),
        ("refresh", "--label", "after", "--since", "before"),
        ("relabel", "--neutral-floor", 5, "--positive-floor", 7),
        ("vectorize",),
        ("train", "--kind", "logistic"),
        ("classify", *feed_args),
    ]
    assert [run(*command) for command in commands] == [0] * len(commands)
    edited_ids = {event["review_id"] for event in plain.read(odd_dir, "review_feed")}
    n_reviews = len(edited_ids | set(plain.load_review_term_counts(odd_dir)))
    assert workspace.version("after").load_vectorizer().n_documents == n_reviews
    assert workspace.output("predictions").head().n_rows == len(edited_ids)


def test_streams_process_new_data_incrementally(spark, run, workspace, raw, odd_dir):
    assert run("stream", "raw-files", "--source", raw) == 0
    write_delivery(raw / "c.csv")
    assert run("stream", "raw-files", "--source", raw) == 0
    assert workspace.feature_table().read().count() == 90

    source_dir = raw.with_name("inbox")
    feed_df = spark.read.parquet(f"{odd_dir}/review_feed.parquet")
    feed_df.write.parquet(str(source_dir))
    for job in ("features", "daily-quality"):
        assert run("stream", job, "--source", source_dir) == 0
    daily_rows = workspace.output("streamed-daily-quality").read().collect()
    assert (
        sum(row.n_events for row in daily_rows)
        == workspace.output("streamed-features").head().n_rows
    )


def test_rebuilt_table_supports_streaming_and_refresh(
    run, workspace, raw, odd_dir, caplog
):
    assert run("rebuild", "--raw", raw) == run("refresh", "--label", "before") == 0
    write_delivery(raw / "c.csv", seed=3)
    write_delivery(raw / "faulty.csv", last_score="1")
    assert run("stream", "raw-files", "--source", raw) == 0
    assert run("refresh", "--label", "after", "--since", "before", "--vectors") == 0
    assert run("refresh", "--label", "afresh") == run("vectorize", "--label", "v2") == 0
    incremental = workspace.version("after")
    full_refresh = workspace.version("afresh")
    assert (
        incremental.vectorizer.head().fingerprint
        == full_refresh.vectorizer.head().fingerprint
    )
    assert (
        incremental.vectors.head().n_rows
        == workspace.version("v2").vectors.head().n_rows
        == 90
    )
    assert run("merge-edits", "--feed", f"{odd_dir}/review_feed.parquet") == 1
    assert "edits are known by review_id" in caplog.text


def test_parquet_input_supports_header_case_folding_and_custom_rules(
    spark, run, workspace, odd_dir, tmp_path
):
    reviews_df = spark.read.parquet(f"{odd_dir}/hotel_reviews.parquet")
    reviews_df.toDF(*map(str.upper, reviews_df.columns)).write.parquet(
        str(tmp_path / "loud")
    )
    parquet_args = (
        "--raw",
        tmp_path / "loud",
        "--raw-format",
        "parquet",
        "--fold-header-case",
    )
    assert (
        run("quarantine", *parquet_args, "--lowest-score", 9, "--placeholder", "Room")
        == 0
    )
    stored_df = workspace.feature_table().read()
    assert set(stored_df.columns) == {"review_id", *FEATURE_COLUMNS}
    assert stored_df.selectExpr(
        "min(reviewer_score) >= 9", "any(tokens LIKE '%room%')"
    ).first() == (
        True,
        False,
    )
