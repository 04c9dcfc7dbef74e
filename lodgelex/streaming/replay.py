"""Backfill a streaming job from historical data.

The history is moved to the job's input directory in chunks ("waves"). Like a scheduled job, the
query starts and terminates once per wave, so each wave after the first resumes from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodgelex.functions import dates
from lodgelex.functions.sql import literal, literals
from lodgelex.session import make_scratch_folder
from lodgelex.sources import files
from lodgelex.sources.record_archive import export_archive
from lodgelex.streaming.feed import FEED_COLUMNS, read_feed
from lodgelex.streaming.runner import StreamRun

WAVES = 3


def replay_feed(
    history: DataFrame,
    job: Callable[[DataFrame, StreamRun], StreamingQuery],
    n_waves: int = WAVES,
) -> None:
    """Run ``job`` on a stream of historical events in arrival order."""
    spark = history.sparkSession
    folder = make_scratch_folder(history.sparkSession)
    events = history.selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in FEED_COLUMNS.items())
    )
    waves = _with_wave(events, dates.to_epoch_micros("received_at"), n_waves)
    waves.write.partitionBy("wave").parquet(f"{folder}/staged")
    if not files.exists(spark, f"{folder}/staged/wave=0"):
        # Replay an empty history as one empty batch so the job still creates its table.
        events.write.parquet(f"{folder}/staged/wave=0")
    _replay_waves(
        spark, folder, n_waves, lambda path, run: job(read_feed(spark, path), run)
    )


def replay_archive(
    archive: DataFrame,
    job: Callable[[str, StreamRun], StreamingQuery],
    n_waves: int = WAVES,
) -> None:
    """Run ``job`` on a directory that receives the archived deliveries as CSV files."""
    spark = archive.sparkSession
    folder = make_scratch_folder(archive.sparkSession)
    export_archive(
        _with_wave(archive, "file_id", n_waves), f"{folder}/staged", group_by=["wave"]
    )
    if not files.exists(spark, f"{folder}/staged/wave=0"):
        # Replay an empty archive as one blank file so the job still creates its tables.
        files.write_text_atomically(spark, f"{folder}/staged/wave=0/blank.csv", "\n")
    _replay_waves(spark, folder, n_waves, job)


def _with_wave(df: DataFrame, sort_key: str, n_waves: int) -> DataFrame:
    """Add a ``wave`` column that bins rows by approximate quantiles of the integer ``sort_key``."""
    fractions = literals(wave / n_waves for wave in range(1, n_waves + 1))
    bounds = (
        df.selectExpr(f"percentile_approx({sort_key}, array({fractions}))").first()[0]
        or ()
    )
    wave = " + ".join(
        ["0", *(f"if({sort_key} > {literal(bound)}, 1, 0)" for bound in bounds[:-1])]
    )
    return df.selectExpr("*", f"{wave} AS wave")


def _replay_waves(
    spark: SparkSession,
    folder: str,
    n_waves: int,
    job: Callable[[str, StreamRun], StreamingQuery],
) -> None:
    input_dir = f"{folder}/inbox"
    run = StreamRun(f"{folder}/checkpoint")
    for wave in range(n_waves):
        staging_dir = f"{folder}/staged/wave={wave}"
        if files.exists(spark, staging_dir):
            files.move(spark, staging_dir, f"{input_dir}/wave-{wave}")
            job(input_dir, run).awaitTermination()
