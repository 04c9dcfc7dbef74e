"""Read and deduplicate the stream of incoming reviews and edits."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lodgelex.operators.edits import deduplicate_events
from lodgelex.schema import KEPT_COLUMNS, RAW_COLUMNS
from lodgelex.streaming.runner import StreamRun

FEED_COLUMNS = {
    "event_id": "bigint",
    "review_id": "bigint",
    "written_at": "timestamp",
    "received_at": "timestamp",
    **{name: RAW_COLUMNS[name] for name in ("hotel_name", *KEPT_COLUMNS)},
}

# By default, Spark skips new files modified more than a week before the most recent file.
MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession, folder: str, batch_bytes: int = 8 << 30
) -> DataFrame:
    """Stream new Parquet files under ``folder`` in micro-batches of about ``batch_bytes``."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in FEED_COLUMNS.items()
    )
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(folder, recursiveFileLookup=True)


def deduplicate_stream(feed: DataFrame, run: StreamRun, *columns: str) -> DataFrame:
    """Select ``event_id`` and ``columns``, keeping the first occurrence of each event.

    There is no watermark, because messages can be redelivered at any time and late events must
    never be dropped. The state store holds one ID per event and no text.
    """
    events = feed.selectExpr(*dict.fromkeys(["event_id", *columns]))
    return deduplicate_events(
        deduplicate_within_batches(events) if run.thin_repeats else events
    )


def deduplicate_within_batches(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id`` within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side aggregation, so every copy of a message stuck in
    a retry loop would otherwise be shuffled to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["event_id"]
            yield batch.take(pc.index_in(ids.unique(), value_set=ids))

    return events.mapInArrow(deduplicate, events.schema)
