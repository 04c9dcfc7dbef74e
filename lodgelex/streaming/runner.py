"""Start streaming queries that write each micro-batch to a table exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lodgelex.session import default_settings, is_single_machine, get_shuffle_partitions
from lodgelex.sources.keyed_table import KeyedTable
from lodgelex.sources.tables import StreamBatch, Table

_PARTITIONS = "spark.sql.shuffle.partitions"

# A cluster may still be scaling up when a stream starts, so its core count alone is unreliable.
FEWEST_CLUSTER_PARTITIONS = 32

# The state includes every event ID ever seen, so store it on disk instead of on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Stop RocksDB preallocating 4 MB of disk per partition on each start, regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query.

    With an ``interval`` such as "1 minute", the query runs until stopped. Otherwise it processes
    the available data and terminates. Restarting with the same ``checkpoint`` resumes the query.
    ``thin_repeats`` deduplicates before the shuffle to handle bursts of redeliveries, at the cost
    of an extra Python step.
    """

    checkpoint: str
    interval: str | None = None
    thin_repeats: bool = True

    @classmethod
    def beside(cls, table: Table, job: str, interval: str | None = None) -> "StreamRun":
        """Create settings that place the job's checkpoint under the target table's directory."""
        return cls(f"{table.path}/_streams/{job}", interval)


def start_stream(
    df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, StreamBatch], object],
    run: StreamRun,
) -> StreamingQuery:
    """Call ``write_batch`` for each micro-batch not yet committed to ``table``.

    ``write_batch`` must commit to ``table`` last and tag the commit with the batch. If Spark stops
    between that commit and its own, it replays the batch and the table detects the duplicate.

    The shuffle partition count is fixed for the lifetime of a stream. Unless set in the session,
    it defaults to one per core, with a minimum of ``FEWEST_CLUSTER_PARTITIONS`` on a cluster.
    """
    spark = df.sparkSession

    def write_idempotent(batch_df: DataFrame, batch_id: int) -> None:
        batch = StreamBatch(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        if table.holds(batch):
            # The batch must still be consumed, or its rows would be missing from the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch)

    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    writer = df.writeStream.foreachBatch(write_idempotent).trigger(**trigger)
    min_partitions = 1 if is_single_machine(spark) else FEWEST_CLUSTER_PARTITIONS
    defaults = {
        **_STATE_DEFAULTS,
        _PARTITIONS: str(max(get_shuffle_partitions(spark), min_partitions)),
    }
    # A streaming query copies the session config when it starts.
    with default_settings(spark, defaults):
        return writer.start(checkpointLocation=run.checkpoint)


def append_stream(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch and append the result to ``table``."""
    return start_stream(
        df,
        table,
        lambda batch_df, batch: table.save(transform(batch_df), "append", batch=batch),
        run,
    )


def merge_stream(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch and merge the result into ``table``."""
    return start_stream(
        df, table, lambda batch_df, batch: table.merge(transform(batch_df), batch), run
    )
