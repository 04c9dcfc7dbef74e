"""Tests for skew handling, partitioning and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc

from lodgelex import session
from lodgelex.errors import InvalidSettingError
from lodgelex.operators import joins, ordering
from lodgelex.sources import formats
from tests.helpers import row_multiset, plan_of


@pytest.fixture
def unadaptive(spark):
    """Return a session with AQE disabled, so shuffle partitions stay uncoalesced as at scale."""
    non_adaptive_session = spark.newSession()
    non_adaptive_session.conf.set("spark.sql.adaptive.enabled", False)
    return non_adaptive_session


def _make_skewed_join_inputs(spark):
    key_expr = "CASE WHEN id < 300 THEN 0 WHEN id < 590 THEN id END AS key"
    df = spark.range(600).selectExpr("id", key_expr)
    return df, spark.range(400).selectExpr("id AS key", "-id AS value")


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    df, lookup_df = _make_skewed_join_inputs(spark)
    assert row_multiset(
        joins.lookup_join(df, lookup_df, ["key"], 1, how)
    ) == row_multiset(df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_key_is_distributed_across_partitions(unadaptive):
    joined_df = joins.lookup_join(
        *_make_skewed_join_inputs(unadaptive), ["key"], n_bytes=1
    )
    assert max(row_multiset(joined_df, "spark_partition_id()").values()) < 120


def test_lookup_table_is_broadcast_only_within_size_limit(spark):
    df, lookup_df = _make_skewed_join_inputs(spark)
    limit = joins.BROADCAST_LIMIT_BYTES
    assert "SortMergeJoin" not in plan_of(
        joins.lookup_join(df, lookup_df, ["key"], limit)
    )
    assert "SortMergeJoin" in plan_of(
        joins.lookup_join(df, lookup_df, ["key"], limit + 1)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_row_numbering_avoids_single_partition_for_large_input(unadaptive):
    df = unadaptive.range(500).repartition(3)
    numbered_df = ordering.number_rows(df, [desc("id")], "place", 500)
    assert set(row_multiset(numbered_df)) == {(i, 499 - i) for i in range(500)}
    assert max(row_multiset(numbered_df, "spark_partition_id()").values()) < 120


@pytest.mark.parametrize("single_task_rows", [1, 200, 500])
def test_top_n_rows_is_exact_with_ties(unadaptive, monkeypatch, single_task_rows):
    monkeypatch.setattr(ordering, "SINGLE_TASK_ROWS", single_task_rows)
    df = (
        unadaptive.range(500)
        .selectExpr("id", "1000 div (id + 1) AS size")
        .repartition(3)
    )
    top_df = ordering.top_n_rows(df, "size", "id", count=123, n_rows=500)
    assert set(row_multiset(top_df, "id")) == {(i,) for i in range(123)}


def test_input_is_repartitioned_only_when_scan_underutilizes_cores(
    spark, odd_dir, monkeypatch
):
    path = f"{odd_dir}/hotel_reviews.parquet"
    assert "Exchange" in plan_of(formats.read_parquet_parallel(spark, path))
    monkeypatch.setattr(formats, "ROW_GROUP_BYTES", 1)
    assert "Exchange" not in plan_of(formats.read_parquet_parallel(spark, path))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(session.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        session.collect_bounded(spark.range(3), 2, "rows")


def _make_mock_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir():
    cluster, checkpoint_dirs = _make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [session.checkpoint_root(cluster)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    with pytest.raises(InvalidSettingError, match="spark.checkpoint.dir"):
        session.checkpoint_root(_make_mock_session("yarn", {})[0])


def test_scratch_folders_are_unique_and_under_checkpoint_root(spark):
    first = session.make_scratch_folder(spark)
    second = session.make_scratch_folder(spark)
    assert first != second
    assert first.startswith(session.checkpoint_root(spark))


def test_size_based_partitioning_is_preserved_after_materialization(spark):
    original_conf = spark.conf.getAll
    df = spark.range(100).selectExpr("id % 50 AS key")
    partitioned_df = joins.repartition_by_key(df, "key", 11 * joins.WORK_BYTES_PER_TASK)
    materialized_df = session.materialize_partitioned(partitioned_df)
    assert materialized_df.rdd.getNumPartitions() == 11
    assert "Exchange" not in plan_of(materialized_df.groupBy("key").count())
    assert spark.conf.getAll == original_conf


def test_salted_join_supports_map_columns(spark):
    df = spark.range(20).selectExpr("1L AS key", "map('n', id) AS extra")
    assert (
        joins.salted_join(df, spark.range(2).toDF("key"), ["key"], "inner", 5).count()
        == 20
    )
