"""Tests for pipeline stages, end-to-end builds, versioning and incremental refreshes."""

import math
import os
import re
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from lodgelex.errors import DamagedTableError, TableExistsError, VersionMismatchError
from lodgelex.operators.deliveries import accepted_records, validate_deliveries
from lodgelex.operators.features import review_features
from lodgelex.operators.tfidf import fit_tfidf
from lodgelex.operators.validation import all_checks, validation_report
from lodgelex.plans import feature_store
from lodgelex.plans.exports import build_export
from lodgelex.plans.refresh import fit_refreshable, refresh_vectorizer
from lodgelex.plans.releases import create_release, restore_release
from lodgelex.plans.vectorize import (
    load_vectors,
    split_and_fit,
    split_features,
    vectorize,
)
from lodgelex.schema import FEATURE_COLUMNS, SOURCE_COLUMN_NAMES
from lodgelex.settings import (
    BuildSettings,
    LabelThresholds,
    ReviewRules,
    SplitSettings,
    VectorizerSettings,
)
from lodgelex.sources.tables import Table
from tests import plain
from tests.helpers import (
    row_multiset,
    inject_task_failure,
    file_states,
    plan_of,
    random_texts,
    raw_reviews,
)


def _make_raw_reviews(spark, count=60, seed=0):
    texts = random_texts(count, seed)
    return raw_reviews(
        spark, [(text, None, 3.0 + i % 8) for i, text in enumerate(texts)]
    )


def _get_actions(outcomes):
    return [outcome.action for outcome in outcomes]


def _assert_fitted_on_train_only(rows, documents):
    train = [
        pair for pair in zip(rows, documents, strict=True) if pair[0].split == "train"
    ]
    labels = [row.sentiment for row in rows]
    assert Counter(row.sentiment for row, _ in train) == plain.compute_train_sizes(
        labels
    )
    idf = plain.fit(counts for _, counts in train)
    for row, counts in zip(rows, documents, strict=True):
        weights = plain.weights(counts, idf)
        assert (row.n_features, row.n_nonzero) == (len(idf), len(weights))
        assert row.weight_sum == pytest.approx(sum(weights.values()))
    return idf


def test_features_without_a_key_can_be_vectorized(spark, workspace):
    duplicated_df = review_features(
        _make_raw_reviews(spark, 30).union(_make_raw_reviews(spark, 30))
    ).drop("review_id")
    result = vectorize(duplicated_df, workspace.version())
    assert (result.train.count(), result.test.count()) == (48, 12)
    assert (result.n_train, result.n_test) == (48, 12)


def test_split_with_duplicate_and_null_ids_is_written_without_count_action(
    spark, workspace, monkeypatch
):
    raw_df = _make_raw_reviews(spark, 30).selectExpr(
        "nullif(review_id, 7) AS review_id", "* EXCEPT (review_id)"
    )
    features = review_features(raw_df.union(raw_df))
    version = workspace.version()
    monkeypatch.setattr(
        type(features), "count", lambda _: pytest.fail("the rows were counted")
    )
    split_df = split_features(features, version)
    assert row_multiset(version.train_split.read()) == row_multiset(
        split_df.filter("split = 'train'").drop("split")
    )


def test_completed_interim_layer_is_not_rebuilt(spark, workspace):
    assert (
        feature_store.load_interim(workspace, lambda: _make_raw_reviews(spark)).count()
        == 60
    )
    assert feature_store.load_interim(workspace, pytest.fail).count() == 60


def test_releases_are_immutable_and_validated_on_restore(spark, workspace):
    v1 = workspace.version("v1")
    v2 = workspace.version("v2")
    settings = BuildSettings(
        LabelThresholds(5, 7), SplitSettings(0.5, 1), VectorizerSettings(10, 2)
    )
    create_release(v1, _make_raw_reviews(spark))
    original_file_states = file_states(Path(v1.path))
    create_release(v2, _make_raw_reviews(spark, 80, seed=5), settings)
    with pytest.raises(TableExistsError):
        create_release(v1, _make_raw_reviews(spark, 80))
    assert file_states(Path(v1.path)) == original_file_states

    release = restore_release(v2)
    assert (release.features.count(), release.train_split.count()) == (80, 40)
    assert (release.settings, release.vectorizer.n_features) == (settings, 10)
    with pytest.raises(VersionMismatchError):
        v1.check_split(v2.train_split)

    split_features(v2.features.read(), v2, SplitSettings(random_state=7))
    with pytest.raises(VersionMismatchError):
        restore_release(v2)
    largest_file = max(
        Path(v1.train_split.path).rglob("part-*.csv"), key=lambda p: p.stat().st_size
    )
    largest_file.with_name("part-copy.csv").write_bytes(largest_file.read_bytes())
    with pytest.raises(DamagedTableError):
        restore_release(v1)


def test_rejects_vectors_from_stale_vectorizer(spark, workspace):
    features = review_features(_make_raw_reviews(spark))
    version = workspace.version()
    vectorize(features, version)
    raw_tf_settings = VectorizerSettings(sublinear_tf=False)
    split_and_fit(features, version, BuildSettings(vectorizer=raw_tf_settings))
    with pytest.raises(VersionMismatchError):
        load_vectors(version)


def _make_review_feed(spark, rows):
    """Build a review feed DataFrame from ``(event_id, review_id, day_written, text)`` tuples."""
    events = [
        (e, r, day and datetime(2025, 1, day, tzinfo=UTC), text)
        for e, r, day, text in rows
    ]
    schema = "event_id bigint, review_id bigint, written_at timestamp, positive_review string"
    return spark.createDataFrame(events, schema).selectExpr(
        "*",
        "string(NULL) AS negative_review",
        "double(NULL) AS reviewer_score",
        "0L AS review_total_positive_word_counts",
        "0L AS review_total_negative_word_counts",
    )


def test_stale_replayed_and_failed_batches_leave_table_unchanged(spark, workspace):
    table = workspace.feature_table()
    table.save(review_features(_make_raw_reviews(spark)))
    latest_edits = _make_review_feed(
        spark, [(5, 0, 9, "newest"), (6, 1, None, "undated"), (7, 99, 9, "added")]
    )
    feature_store.merge_edits(table, latest_edits)
    merged_rows = row_multiset(table.read())

    feature_store.merge_edits(
        table, _make_review_feed(spark, [(8, 0, 2, "older"), (4, 99, 9, "loses a tie")])
    )
    feature_store.merge_edits(table, latest_edits)
    with pytest.raises(Exception, match="made up for the test"):
        feature_store.merge_edits(
            table,
            inject_task_failure(
                _make_review_feed(spark, [(9, 2, 9, "lost")]), "review_id"
            ),
        )

    assert row_multiset(table.read()) == merged_rows and merged_rows.total() == 61
    upserted_rows = row_multiset(
        table.read().filter("event_id > 0"), "review_id", "clean_review", "sentiment"
    )
    assert set(upserted_rows) == {
        (0, "newest", None),
        (1, "undated", None),
        (99, "added", None),
    }


def test_merge_computes_features_after_shuffling_raw_edits(
    spark, workspace, monkeypatch
):
    table, plans = workspace.feature_table(), []
    table.save(review_features(_make_raw_reviews(spark)))
    original_write = table._write

    def capture_plan_and_write(df, *args, **kwargs):
        plans.append(plan_of(df))
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(table, "_write", capture_plan_and_write)
    feed = _make_review_feed(
        spark, [(1, 0, 1, "Older!"), (2, 0, 2, "Newer!"), (2, 0, 2, "Newer!")]
    )
    assert feature_store.merge_edits(table, feed) == 1

    after_shuffle, before_shuffle = plans[0].split("Exchange")
    assert "clean_review" in after_shuffle and "clean_review" not in before_shuffle
    assert row_multiset(table.read().filter("review_id = 0"), "clean_review") == {
        ("newer",): 1
    }


def test_incremental_refresh_matches_full_fit_and_reads_only_changed_text(
    spark, workspace
):
    table = workspace.feature_table()
    settings = VectorizerSettings(min_df=2)
    v1, v2, v3 = (workspace.version(label) for label in ("v1", "v2", "v3"))
    texts = ["gone", "gone", "rare", "same", *random_texts(40)]
    table.save(
        review_features(raw_reviews(spark, [(text, None, math.nan) for text in texts]))
    )
    v1_vocabulary = row_multiset(fit_refreshable(table, v1, settings).vocabulary)

    feature_store.merge_edits(
        table, _make_review_feed(spark, [(1, 0, 1, "rare"), (2, 3, 1, "Same!")])
    )
    changes_df = table.difference(table.commit(1), table.head(), ["clean_review"])
    assert set(row_multiset(changes_df)) == {(0, "gone", -1), (0, "rare", 1)}
    v2_vocabulary = row_multiset(refresh_vectorizer(table, v1, v2).vocabulary)
    assert v2_vocabulary == row_multiset(fit_tfidf(table.read(), settings).vocabulary)
    assert {row[0] for row in v2_vocabulary} ^ {row[0] for row in v1_vocabulary} == {
        "gone",
        "rare",
    }

    table.save(table.read().filter("review_id < 30"))
    v3_vocabulary = row_multiset(refresh_vectorizer(table, v2, v3).vocabulary)
    assert v3_vocabulary == row_multiset(fit_tfidf(table.read(), settings).vocabulary)
    assert row_multiset(v1.load_vectorizer().vocabulary) == v1_vocabulary

    other_table = workspace.feature_table("other")
    other_table.save(review_features(_make_raw_reviews(spark)))
    with pytest.raises(VersionMismatchError):
        refresh_vectorizer(other_table, v1, workspace.version("v4"))


def test_rejects_path_traversal_in_version_name(workspace):
    with pytest.raises(ValueError, match="name"):
        workspace.version("../elsewhere")


def test_overlapping_phrases_are_removed_in_one_pass(spark):
    rules = ReviewRules(["bc", "ab", "n.a."], ["abd"])
    reviews = review_features(
        raw_reviews(spark, [("xABCx abdx", "n.a. nxax", 9.0)]), rules=rules
    )
    assert reviews.first().clean_review == "x cx x nxax"


def test_table_with_source_column_names_builds_and_validates(
    spark, workspace, tmp_path
):
    raw_df = _make_raw_reviews(spark).selectExpr(
        "*", "'x' AS hotel_address", "1L AS total_number_of_reviews"
    )
    source_df = raw_df.toDF(
        *(SOURCE_COLUMN_NAMES.get(name, name) for name in raw_df.columns)
    )
    assert {"Reviewer_Score", "Total_Number_of_Reviews"} < set(source_df.columns)
    source_df.write.parquet(str(tmp_path / "export"))
    features = build_export(workspace, str(tmp_path / "export"), "parquet").features
    assert set(features.columns[:-2]) == {"review_id", *FEATURE_COLUMNS}
    assert row_multiset(features, "n_unexpected_columns", "passed") == {(0, True): 60}


def test_deleted_review_is_restored_only_by_newer_edit(spark, workspace):
    table = workspace.feature_table()
    table.save(review_features(_make_raw_reviews(spark, 3)))
    deletions = _make_review_feed(
        spark, [(1, 0, 5, "withdrawn"), (2, 1, 5, None), (3, 99, 5, None)]
    )
    feature_store.merge_edits(table, deletions.selectExpr("*", "true AS is_deleted"))
    assert list(row_multiset(table.read(), "review_id")) == [(2,)]

    table.relabel(LabelThresholds(5, 7))
    feature_store.merge_edits(
        table, _make_review_feed(spark, [(4, 0, 4, "too late"), (5, 1, 6, "back")])
    )
    assert set(row_multiset(table.read(), "review_id", "event_id")) == {
        (1, 5),
        (2, None),
    }
    assert (
        table.cuts() == LabelThresholds(5, 7)
        and "is_deleted" not in table.read().columns
    )
