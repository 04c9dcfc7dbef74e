"""Tests for versioned tables, keyed tables and the database store."""

import gzip
import math
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lodgelex.errors import (
    DamagedTableError,
)
from lodgelex.operators import joins
from lodgelex.sources import keyed_table, tables
from lodgelex.sources.formats import Csv
from lodgelex.sources.keyed_table import KeyedTable
from lodgelex.sources.tables import Table
from tests.helpers import row_multiset, file_states, plan_of

JOB_FAILURES = (PySparkException, Py4JJavaError)


class DatabaseTableAdapter:
    """Adapt a database table to the file table interface so both can run the same tests."""

    def __init__(self, store, name):
        self.store, self.name = store, name

    def save(self, rows, mode="replace"):
        return self.store.save(rows, self.name, mode)

    def read(self):
        return self.store.load(self.name, split_by="id")


@pytest.fixture(params=["parquet", "csv", "database"])
def table(request, spark, tmp_path, database):
    if request.param == "database":
        return DatabaseTableAdapter(database, request.function.__name__)
    path = str(tmp_path / "new {folder}" / "table")
    return Table(spark, path, Csv()) if request.param == "csv" else Table(spark, path)


def _make_range_df(spark, start, end):
    return spark.range(start, end, numPartitions=2).selectExpr(
        "id", "string(id) AS name"
    )


def _collect_ids(rows):
    return sorted(row.id for row in rows.collect())


def test_compacts_small_appends_without_rewriting_large_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = Table(spark, str(tmp_path))
    table.save(_make_range_df(spark, 0, 20))
    for row_id in range(20, 26):
        table.save(_make_range_df(spark, row_id, row_id + 1), "append")
    assert _collect_ids(table.read()) == list(range(26))
    assert (
        len(table.verify().parts) == 3
        and table.commit(1).parts[0] in table.head().parts
    )


def test_reads_are_snapshot_isolated(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.save(_make_range_df(spark, 0, 2))
    snapshot_df = table.read()
    table.save(_make_range_df(spark, 5, 6))
    assert (
        _collect_ids(snapshot_df),
        _collect_ids(table.read()),
        _collect_ids(table.read(table.commit(1))),
    ) == (
        [0, 1],
        [5],
        [0, 1],
    )


def test_fingerprint_ignores_file_layout_and_detects_corruption(spark, tmp_path):
    single_part = Table(spark, str(tmp_path / "whole"))
    multi_part = Table(spark, str(tmp_path / "pieces"))
    single_part.save(_make_range_df(spark, 0, 6))
    multi_part.save(_make_range_df(spark, 4, 6))
    multi_part.save(_make_range_df(spark, 0, 4), "append")
    assert single_part.verify().fingerprint == multi_part.verify().fingerprint

    part_file = next((tmp_path / "whole").rglob("part-*.parquet"))
    part_file.with_name("part-copy.parquet").write_bytes(part_file.read_bytes())
    with pytest.raises(DamagedTableError):
        single_part.verify()


def test_verbatim_csv_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "#",
        "é",
        "\t",
        "👍",
        "NA",
        "\0",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(6_000)]
    rows = list(zip(texts[::2], range(3_000), texts[1::2], strict=True))
    table = Table(spark, str(tmp_path), Csv(verbatim_text=True))
    table.save(spark.createDataFrame(rows, "first string, id bigint, last string"))
    assert not set(rows) ^ set(row_multiset(table.read()))


def test_csv_reads_null_markers_and_nan_as_null_and_preserves_infinities(
    spark, tmp_path
):
    rows = [
        (0, "", math.nan),
        (1, "null", math.inf),
        (2, " NA ", -math.inf),
        (3, "na", 1e-300),
    ]
    table = Table(spark, str(tmp_path), Csv())
    table.save(spark.createDataFrame(rows, "id bigint, text string, score double"))
    assert set(row_multiset(table.read())) == {
        (0, None, None),
        (1, None, math.inf),
        *rows[2:],
    }


def _summed(rows):
    return rows.groupBy("key").sum("n").toDF("key", "n")


def _counts(spark, counts):
    return spark.createDataFrame(list(counts.items()), "key string, n bigint").coalesce(
        1
    )


def test_merge_writes_only_its_batch_and_read_shuffles_only_updated_keys(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], _summed)
    initial = Counter({None: 1, **{str(i): 1 for i in range(50)}})
    table.merge(_counts(spark, initial))
    base_dir = Path(table.path, table.head().parts[0].folder)
    files_before = file_states(base_dir)

    updates = Counter({None: 2, "7": 2, "new": 2})
    assert table.merge(_counts(spark, updates)) == 3
    assert row_multiset(table.read()) == Counter((initial + updates).items())
    assert file_states(base_dir) == files_before
    assert "LeftAnti" in plan_of(table.read())
    assert set(
        row_multiset(table.difference(table.commit(1), table.head(), ["n"]))
    ) == {
        (None, 1, -1),
        (None, 3, 1),
        ("7", 1, -1),
        ("7", 3, 1),
        ("new", 2, 1),
    }
    with pytest.raises(TypeError, match="keyed"):
        Table(spark, table.path).read()


@pytest.mark.parametrize(("stored_keys", "rewritten"), [(200, False), (3, True)])
def test_compacts_pending_changes(spark, tmp_path, monkeypatch, stored_keys, rewritten):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_BATCHES", 3)
    table = KeyedTable(spark, str(tmp_path), ["key"], _summed)
    totals = Counter({str(i): 1 for i in range(stored_keys)})
    table.merge(_counts(spark, totals))
    for batch in range(4):
        updates = Counter({"0": 1, f"new {batch}": 1})
        table.merge(_counts(spark, updates))
        totals += updates
        assert len(table.head().changes) < 3
    assert row_multiset(table.read()) == Counter(totals.items())
    assert (table.head().parts != table.commit(1).parts) == rewritten


@pytest.mark.parametrize(
    ("pending", "share", "broadcast_bytes", "parts"),
    [(8, 0.25, 1 << 20, 256), (2, 0, 1 << 20, 256), (2, 9, 0, 256), (8, 9, 0, 2)],
)
def test_preserves_unmerged_duplicates_regardless_of_thresholds(
    spark, tmp_path, monkeypatch, pending, share, broadcast_bytes, parts
):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_BATCHES", pending)
    monkeypatch.setattr(keyed_table, "REWRITE_SHARE", share)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    monkeypatch.setattr(tables, "MAX_PARTS", parts)
    table = KeyedTable(spark, str(tmp_path), ["key"], _summed)
    new_key_counts = dict.fromkeys("stuvwxyz", 1)
    table.save(_counts(spark, {"a": 1, "b": 1, None: 1}))
    table.save(_counts(spark, {"a": 1, "b": 1, None: 1}), "append")
    table.merge(_counts(spark, new_key_counts))
    table.merge(_counts(spark, {"b": 10}))
    table.save(_counts(spark, {"b": 5, "z": 5}), "append")
    table.merge(_counts(spark, {"z": 100}))
    duplicates = [("a", 1), (None, 1)] * 2
    assert row_multiset(table.read()) == Counter(
        [*duplicates, ("b", 12), ("b", 5), *(new_key_counts | {"z": 106}).items()]
    )


@pytest.mark.usefixtures("as_if_huge")
def test_unchanged_rows_skip_shuffle_when_keys_exceed_broadcast_limit(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], _summed)
    initial = Counter({None: 1, **{str(i): 1 for i in range(5_000)}})
    updates = Counter({None: 2, **{str(i): 2 for i in range(4_700, 5_200)}})
    table.merge(_counts(spark, initial))
    table.merge(_counts(spark, updates))
    assert row_multiset(table.read()) == Counter((initial + updates).items())
    assert "LeftAnti, BuildRight" in plan_of(table.read())

    candidates_df, unmatched_df = joins.prefilter_by_keys(
        _counts(spark, initial), _counts(spark, updates), ["key"], 501
    )
    assert 301 <= candidates_df.count() < 450
    assert row_multiset(candidates_df) + row_multiset(unmatched_df) == Counter(
        initial.items()
    )


def test_parquet_parts_are_compressed_with_zstandard(spark, tmp_path):
    Table(spark, str(tmp_path)).save(spark.range(10).coalesce(1))
    (part,) = tmp_path.rglob("part-*.parquet")
    assert pq.read_metadata(part).row_group(0).column(0).compression == "ZSTD"


def _make_updated_features(spark, workspace):
    """Save 100 reviews, merge two updates and two inserts, and return the table and that batch."""
    table = workspace.feature_table()
    table.save(spark.range(100).selectExpr("id AS review_id", "'old' AS clean_review"))
    updates_df = spark.range(98, 102).selectExpr(
        "id AS review_id",
        "'new' AS clean_review",
        "timestamp_seconds(id) AS written_at",
        "id AS event_id",
    )
    table.merge(updates_df)
    return table, updates_df


def test_read_and_diff_scan_base_rows_without_event_metadata_once(spark, workspace):
    table, _ = _make_updated_features(spark, workspace)
    base_dir = table.head().parts[0].folder
    diff_df = table.difference(table.commit(1), table.head(), ["clean_review"])
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        assert [plan_of(df).count(base_dir) for df in (table.read(), diff_df)] == [1, 1]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_upsert_replaces_null_and_duplicate_keys_but_keeps_newer_saved_rows(
    spark, workspace
):
    table = workspace.feature_table()
    base_schema = "review_id bigint, clean_review string"

    def make_events_df(*rows):
        schema = f"{base_schema}, event_id bigint"
        return spark.createDataFrame(rows, schema).selectExpr(
            "*", "timestamp(NULL) AS written_at"
        )

    base_rows = [(None, "old"), (1, "old"), (2, None), (3, "old")]
    table.save(spark.createDataFrame(base_rows * 2, base_schema))
    table.merge(make_events_df((None, "new", 1), (1, None, 2)))
    table.save(make_events_df((3, "appended", 9)), "append")
    table.merge(make_events_df((3, "late", 3)))
    table.merge(make_events_df())
    expected = Counter(
        [(None, "new", 1), (1, None, 2), (3, "appended", 9), *[(2, None, None)] * 2]
    )
    assert row_multiset(table.read().drop("written_at")) == expected

    table.save(table.read())
    table.merge(make_events_df((1, "late", 1)))
    assert row_multiset(table.read().drop("written_at")) == expected


def test_update_with_null_timestamp_and_event_id_is_merged_with_base_row(
    spark, workspace
):
    table, updates_df = _make_updated_features(spark, workspace)
    assert "LeftSemi" not in plan_of(table.read())
    null_ordering_exprs = [
        "1L AS review_id",
        "clean_review",
        "timestamp(NULL)",
        "bigint(NULL)",
    ]
    table.merge(updates_df.selectExpr(*null_ordering_exprs).toDF(*updates_df.columns))
    table.merge(updates_df)
    assert "LeftSemi" in plan_of(table.read())
    assert row_multiset(table.read(), "clean_review") == {("old",): 98, ("new",): 4}


def test_diff_prunes_columns_it_does_not_compare(spark, workspace):
    table, updates_df = _make_updated_features(spark, workspace)
    newer_df = updates_df.selectExpr(
        "* EXCEPT (event_id)", "event_id + 1000 AS event_id"
    )
    table.merge(
        newer_df.selectExpr(
            "*", "'long' AS full_review", "review_id = 101 AS is_deleted"
        )
    )
    diff_df = table.difference(table.commit(1), table.head(), ["clean_review"])
    assert "full_review" not in plan_of(diff_df)
    assert row_multiset(diff_df.filter("delta > 0"), "review_id") == Counter(
        [(98,), (99,), (100,)]
    )


def test_merge_adds_to_saved_event_count(spark, workspace):
    table = workspace.feature_table()
    base_df = spark.sql("SELECT 1L AS review_id, 2L AS n_events")
    table.save(base_df)
    table.merge(
        base_df.selectExpr("*", "timestamp_seconds(1) AS written_at", "1L AS event_id")
    )
    assert row_multiset(table.read(), "n_events") == {(4,): 1}


@pytest.mark.usefixtures("as_if_huge")
def test_reading_retraining_text_after_large_merge_does_not_shuffle_unchanged_rows(
    spark, workspace
):
    texts_df = _make_updated_features(spark, workspace)[0].read().select("clean_review")
    assert "LeftAnti, BuildRight" in plan_of(texts_df)
    assert row_multiset(texts_df) == {("old",): 98, ("new",): 4}


def test_interim_layer_writes_standard_gzipped_csv(spark, workspace):
    workspace.interim.save(
        spark.range(2).selectExpr("id", "'a, b' AS text").coalesce(1)
    )
    (part,) = Path(workspace.interim.path).rglob("part-*.csv.gz")
    assert gzip.decompress(part.read_bytes()) == b'id,text\n0,"a, b"\n1,"a, b"\n'


def test_interim_layer_reads_mixed_compressed_and_uncompressed_parts(spark, workspace):
    df = (
        spark.range(200)
        .selectExpr("id", "repeat('a quiet\\nroom ', 50) AS text")
        .coalesce(1)
    )
    Table(spark, workspace.interim.path, Csv()).save(df)
    workspace.interim.save(df, "append")
    assert row_multiset(workspace.interim.read()) == row_multiset(df.union(df))
    files = Path(workspace.interim.path).rglob("part-*.csv*")
    compressed_size, uncompressed_size = sorted(path.stat().st_size for path in files)
    assert 4 * compressed_size < uncompressed_size


@pytest.mark.usefixtures("as_if_huge")
def test_diff_after_large_merge_uses_prefiltered_rows(spark, workspace):
    table, _ = _make_updated_features(spark, workspace)
    diff_df = table.difference(table.commit(1), table.head(), ["clean_review"])
    assert "LeftSemi, BuildRight" in plan_of(diff_df)
    expected = [
        (98, "old", -1),
        (99, "old", -1),
        *((i, "new", 1) for i in range(98, 102)),
    ]
    assert row_multiset(diff_df) == Counter(expected)


@pytest.mark.usefixtures("as_if_huge")
def test_late_and_replayed_batches_leave_prefiltered_table_unchanged(spark, workspace):
    table, updates_df = _make_updated_features(spark, workspace)
    expected = row_multiset(table.read())
    late_df = updates_df.selectExpr(
        "review_id",
        "'late' AS clean_review",
        "timestamp_seconds(0) AS written_at",
        "event_id",
    )
    table.merge(late_df)
    table.merge(updates_df)
    assert "LeftAnti, BuildRight" in plan_of(table.read())
    assert row_multiset(table.read()) == expected


@pytest.mark.usefixtures("as_if_huge")
def test_diff_after_initial_merges_excludes_unchanged_rows(spark, workspace):
    table, updates_df = _make_updated_features(spark, workspace)
    tombstone_exprs = [
        "* EXCEPT (event_id)",
        "event_id + 1000 AS event_id",
        "true AS is_deleted",
    ]
    table.merge(
        updates_df.filter("review_id IN (99, 100)").selectExpr(*tombstone_exprs)
    )

    diff_df = table.difference(table.commit(1), table.head(), ["clean_review"])
    assert "LeftAnti" not in plan_of(diff_df)
    expected = [(98, "old", -1), (99, "old", -1), (98, "new", 1), (101, "new", 1)]
    assert row_multiset(diff_df) == Counter(expected)
    diff_since_updates_df = table.difference(
        table.commit(2), table.head(), ["clean_review"]
    )
    assert row_multiset(diff_since_updates_df) == Counter(
        [(99, "new", -1), (100, "new", -1)]
    )
