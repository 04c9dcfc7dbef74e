"""Tests that streaming output is unaffected by event order, duplicate deliveries and crashes."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from lodgelex.operators.edits import EDIT_COLUMNS, deduplicate_events, latest_edits
from lodgelex.operators.features import review_features
from lodgelex.plans.training import classify_reviews, train_for_serving
from lodgelex.plans.vectorize import fit_on_corpus
from lodgelex.queries import streams
from lodgelex.sources.tables import Table
from lodgelex.streaming import features, monitors, runner, scoring
from lodgelex.streaming.feed import read_feed, deduplicate_within_batches
from lodgelex.streaming.runner import StreamRun
from tests.helpers import row_multiset, write_delivery

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/review_feed.parquet")


def _crash_at_commit(patch, table, after):
    """Inject a failure just before or just after the next commit to ``table``."""
    original_publish = Table._publish

    def publish_with_failure(self, *args):
        if after or self.path != table.path:
            original_publish(self, *args)
        if self.path == table.path:
            raise OSError("a crash made up for the test")

    patch.setattr(Table, "_publish", publish_with_failure)


@pytest.fixture
def run_roughly(monkeypatch):
    """Run a job over three input batches, restarting it after each injected crash.

    The job crashes just before committing the second batch and just after committing the third.
    """

    def run_with_failures(write_batch, start_query, table):
        for batch_index in range(3):
            write_batch(batch_index)
            if batch_index:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    _crash_at_commit(patch, table, after=batch_index == 2)
                    start_query().awaitTermination()
            start_query().awaitTermination()

    return run_with_failures


@pytest.fixture
def stream_roughly(spark, feed, tmp_path, run_roughly):
    """Stream the feed in random order with injected crashes, then replay the entire feed."""
    input_dir = str(tmp_path / "inbox")
    run = StreamRun(str(tmp_path / "checkpoint"))
    events = feed.toArrow()
    shuffled_indices = random.Random(4).sample(range(len(events)), len(events))

    def write_batch(batch_index):
        batch_df = spark.createDataFrame(
            events.take(shuffled_indices[batch_index::3]), feed.schema
        )
        batch_df.coalesce(2).write.mode("append").parquet(input_dir)

    def run_stream(job, table):
        run_roughly(write_batch, lambda: job(read_feed(spark, input_dir), run), table)
        feed.write.mode("append").parquet(input_dir)
        job(read_feed(spark, input_dir), run).awaitTermination()

    return run_stream


def test_each_event_is_stored_exactly_once(feed, workspace, stream_roughly):
    table = workspace.output("events")
    stream_roughly(
        lambda events, run: features.stream_features(events, table, run), table
    )
    expected = review_features(deduplicate_events(feed).select(*EDIT_COLUMNS))
    assert row_multiset(table.read(), "event_id", "tokens") == row_multiset(
        expected, "event_id", "tokens"
    )


def test_redelivered_events_are_deduplicated_locally_before_shuffle(spark):
    events = spark.range(3_000, numPartitions=2).selectExpr(
        "if(id < 100, id, -1) AS event_id"
    )
    assert row_multiset(deduplicate_within_batches(events)) == {
        (-1,): 2,
        **{(i,): 1 for i in range(100)},
    }


def test_upsert_keeps_latest_edit_per_review(feed, workspace, stream_roughly):
    table = workspace.feature_table()
    stream_roughly(
        lambda events, run: features.stream_latest_features(events, table, run), table
    )
    event_counts = (
        deduplicate_events(feed)
        .groupBy("review_id")
        .count()
        .toDF("review_id", "n_events")
    )
    expected = review_features(latest_edits(feed)).join(event_counts, "review_id")
    columns = ("review_id", "event_id", "n_events", "clean_review", "sentiment")
    assert row_multiset(table.read(), *columns) == row_multiset(expected, *columns)


@pytest.mark.parametrize(
    "kind",
    [monitors.DailyQuality, monitors.WeeklyClassShares, monitors.TermFrequencies],
)
def test_streaming_counts_match_batch_counts(
    spark, feed, tmp_path, stream_roughly, kind
):
    stream_monitor = kind(spark, str(tmp_path / "streamed"))
    batch_monitor = kind(spark, str(tmp_path / "once"))
    stream_roughly(stream_monitor.start, stream_monitor.counts)
    batch_monitor.counts.merge(batch_monitor.count(deduplicate_events(feed)))
    assert row_multiset(stream_monitor.report()) == row_multiset(batch_monitor.report())


def test_streaming_predictions_match_batch_predictions(feed, workspace, stream_roughly):
    version = workspace.version("v7")
    table = workspace.output("predictions")
    reviews = review_features(deduplicate_events(feed))
    train_for_serving(reviews, version)
    stream_roughly(
        lambda events, run: scoring.stream_predictions(events, version, table, run),
        table,
    )
    expected = classify_reviews(version.load_scorer(), reviews, ["event_id"])
    assert row_multiset(table.read(), *expected.columns) == row_multiset(expected)
    assert set(row_multiset(table.read(), "model_version")) == {("v7",)}


def test_streaming_vectors_match_batch_vectors(feed, workspace, stream_roughly):
    version = workspace.version()
    table = workspace.output("vectors")
    reviews = review_features(deduplicate_events(feed))
    vectorizer = fit_on_corpus(reviews, version)
    stream_roughly(
        lambda events, run: scoring.stream_vectors(events, version, table, run), table
    )
    columns = ("event_id", "to_json(features)")
    assert row_multiset(table.read(), *columns) == row_multiset(
        vectorizer.transform(reviews), *columns
    )


def test_each_event_is_in_exactly_one_sink_after_crash_between_commits(
    feed, workspace, stream_roughly
):
    table = workspace.output("sound")
    quarantine = workspace.output("faulty")
    stream_roughly(
        lambda events, run: features.stream_with_quarantine(
            events, table, quarantine, run
        ),
        table,
    )
    valid_ids = row_multiset(table.read(), "event_id")
    quarantined_ids = row_multiset(quarantine.read(), "event_id")
    assert (
        valid_ids
        and quarantined_ids
        and valid_ids + quarantined_ids
        == row_multiset(deduplicate_events(feed), "event_id")
    )
    assert set(quarantine.read().columns) == {*feed.columns, "reasons"}


@pytest.fixture
def untuned_cluster(spark, monkeypatch):
    """Return a session that simulates a cluster with the shuffle partition count unset."""
    monkeypatch.setattr(runner, "is_single_machine", lambda _: False)
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    return session


def test_cluster_stream_derives_state_partitions_unless_configured(
    untuned_cluster, workspace, tmp_path
):
    session = untuned_cluster
    input_dir = str(tmp_path / "inbox")
    session.range(6).selectExpr("id % 3 AS event_id").write.parquet(input_dir)

    def run_and_count_state_partitions(name):
        events = read_feed(session, input_dir).select("event_id").dropDuplicates()
        table = workspace.output(name)
        run = StreamRun(str(tmp_path / name))
        query = runner.append_stream(events, lambda batch_df: batch_df, table, run)
        query.awaitTermination()
        assert row_multiset(table.read()) == {(0,): 1, (1,): 1, (2,): 1}
        return query.lastProgress.stateOperators[0].numShufflePartitions

    assert run_and_count_state_partitions("unset") == max(
        32, session.sparkContext.defaultParallelism
    )
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    session.conf.set(SHUFFLE_PARTITIONS_KEY, 3)
    assert run_and_count_state_partitions("chosen") == 3


def test_stream_disables_rocksdb_disk_preallocation(spark, workspace, tmp_path):
    conf_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
    observed_values = []
    spark.range(3).selectExpr("id AS event_id").write.parquet(str(tmp_path / "inbox"))
    events = (
        read_feed(spark, str(tmp_path / "inbox")).select("event_id").dropDuplicates()
    )

    def capture_conf(batch_df):
        observed_values.append(batch_df.sparkSession.conf.get(conf_key, None))
        return batch_df

    table = workspace.output("events")
    run = StreamRun(str(tmp_path / "checkpoint"))
    runner.append_stream(events, capture_conf, table, run).awaitTermination()
    assert observed_values == ["false"] and spark.conf.get(conf_key, None) is None
    assert table.head().n_rows == 3


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_build_features,
        streams.stream_class_shares,
        streams.stream_document_frequency,
        streams.stream_classify_reviews,
        streams.stream_quarantine_reviews,
        streams.stream_raw_csv_files,
        streams.stream_tfidf_transform,
        streams.stream_upsert_features,
        streams.stream_validation_by_day,
    ],
)
def test_streams_run_on_cluster_with_shuffle_partitions_unset(
    untuned_cluster, odd_dir, query
):
    assert not query(untuned_cluster, odd_dir).isEmpty()


def test_raw_files_and_rejected_records_are_stored_exactly_once(
    spark, workspace, tmp_path, run_roughly
):
    raw_dir = tmp_path / "raw"
    run = StreamRun(str(tmp_path / "checkpoint"))
    table = workspace.feature_table()
    rejects_table = workspace.streamed_rejects
    file_names = ["new.csv", "with [brackets] 5%.csv", "late/dated 1990.csv"]

    def write_batch(batch_index):
        write_delivery(
            raw_dir / file_names[batch_index], last_score="9,a surplus field"
        )
        if batch_index == 2:
            os.utime(raw_dir / file_names[batch_index], (631152000, 631152000))

    def start_query():
        return features.stream_raw_files(spark, str(raw_dir), table, rejects_table, run)

    run_roughly(write_batch, start_query, table)
    assert row_multiset(table.read(), "file_id") == {(name,): 29 for name in file_names}
    assert row_multiset(rejects_table.read(), "file_id") == {
        (name,): 1 for name in file_names
    }


def test_running_stream_limits_batch_size_and_preserves_session_conf(
    spark, feed, tmp_path
):
    feed.repartition(3).write.parquet(str(tmp_path / "inbox"))
    original_conf = spark.conf.getAll
    monitor = monitors.DailyQuality(spark, str(tmp_path / "counts"))
    run = StreamRun(str(tmp_path / "checkpoint"), interval="0 seconds")
    query = monitor.start(read_feed(spark, str(tmp_path / "inbox"), batch_bytes=1), run)
    try:
        assert spark.conf.getAll == original_conf
        query.processAllAvailable()
    finally:
        query.stop()
    assert monitor.counts.head().number == 3
    assert (
        sum(row.n_events for row in monitor.report().collect())
        == deduplicate_events(feed).count()
    )
