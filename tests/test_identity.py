"""Test fingerprints and content-derived keys."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from lodgelex.operators.fingerprints import (
    compute_delivery_fingerprints,
    compute_table_fingerprint,
)
from lodgelex.queries import identity
from lodgelex.schema import RAW_COLUMNS
from tests import plain
from tests.helpers import row_multiset

SCHEMA = "a string, b string, at timestamp"
NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)
ROWS = [("ab", "c", NOON), (None, "x", None), ("", "", NOON)]


def _compute_fingerprint(df):
    return compute_table_fingerprint(df).first().fingerprint


def test_fingerprint_ignores_order_partitioning_and_time_zone(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    shuffled_df = (
        other_session.createDataFrame(ROWS[::-1], SCHEMA)
        .repartition(5)
        .select("at", "b", "a")
    )
    assert _compute_fingerprint(shuffled_df) == _compute_fingerprint(
        spark.createDataFrame(ROWS, SCHEMA)
    )


def test_fingerprint_detects_content_changes(spark):
    first, second, third = ROWS
    variants = [
        ROWS,
        [],
        [first, second],
        [*ROWS, first],
        [*ROWS, first, first],
        [("a", "bc", NOON), second, third],
        [("AB", "c", NOON), second, third],
        [("ab ", "c", NOON), second, third],
        [("ab", "c", NOON.replace(microsecond=1)), second, third],
        [first, ("", "x", None), third],
        [first, ("x", None, None), third],
        [("ab", "x", NOON), (None, "c", None), third],
    ]
    fingerprints = {
        _compute_fingerprint(spark.createDataFrame(rows, SCHEMA).coalesce(1))
        for rows in variants
    }
    assert len(fingerprints) == len(variants)


def test_table_sizes_match_python_reference(spark, odd_dir):
    for table_stats in identity.fingerprint_tables(spark, odd_dir).collect():
        rows = plain.read(odd_dir, table_stats.table_name)
        values = [value for row in rows for value in row.values()]
        text_bytes = sum(
            len(value.encode()) for value in values if isinstance(value, str)
        )
        assert table_stats[1:4] == (len(rows), values.count(None), text_bytes)


def test_empty_tables_and_features_have_fingerprints(spark, empty_dir, odd_dir):
    sizes = row_multiset(
        identity.fingerprint_tables(spark, empty_dir).drop("table_name")
    )
    assert sizes == Counter({(0, 0, 0, "0:0:0"): 3})
    feature_stats = identity.table_fingerprint(spark, odd_dir).first()
    assert feature_stats.n_rows == len(plain.read(odd_dir, "hotel_reviews"))


def test_deliveries_are_duplicates_iff_header_and_records_match(spark, odd_dir):
    records_by_file = defaultdict(list)
    for row in plain.read(odd_dir, "review_csv_records"):
        records_by_file[row["file_id"]].append((row["record_no"] == 0, row["csv_text"]))
    fingerprints = identity.fingerprint_raw_files(spark, odd_dir).collect()
    assert len(fingerprints) == len(records_by_file)
    for row in fingerprints:
        records = sorted(records_by_file[row.file_id])
        assert row.n_records == len(records)
        assert row.n_bytes == sum(len(text.encode()) + 1 for _, text in records)
        assert row.same_as == min(
            file_id
            for file_id in records_by_file
            if sorted(records_by_file[file_id]) == records
        )


@pytest.mark.usefixtures("as_if_huge")
def test_fingerprint_distinguishes_header_from_records(spark):
    files = {1: "hab", 2: "hba", 3: "ahb", 4: "habb", 5: "habbb"}
    rows = [
        (file_id, record_no, text)
        for file_id in files
        for record_no, text in enumerate(files[file_id])
    ]
    records_df = spark.createDataFrame(
        rows, "file_id bigint, record_no bigint, csv_text string"
    )
    same_as = row_multiset(
        compute_delivery_fingerprints(records_df), "file_id", "same_as"
    )
    assert set(same_as) == {(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)}


def test_review_keys_match_python_reference(spark, odd_dir):
    ids_by_content = defaultdict(list)
    for review in plain.read(odd_dir, "hotel_reviews"):
        ids_by_content[repr([review[column] for column in RAW_COLUMNS])].append(
            review["review_id"]
        )
    expected = {
        (review_id, copy_no, len(ids))
        for ids in ids_by_content.values()
        for copy_no, review_id in enumerate(sorted(ids), start=1)
    }
    rows = identity.derive_review_keys(spark, odd_dir).collect()
    assert {(row.review_id, row.copy_no, row.n_copies) for row in rows} == expected
    assert len({row.review_key for row in rows}) == len(rows) > len(ids_by_content)
