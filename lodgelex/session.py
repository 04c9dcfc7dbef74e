"""Spark session setup, shared scratch storage, and helpers to materialize or collect results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from lodgelex.errors import InvalidSettingError, TooLargeError
from lodgelex.functions.sql import to_aliased_columns
from lodgelex.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_ADAPTIVE = "spark.sql.adaptive.enabled"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build reuses more generated stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "500",
    # Artifact isolation is unnecessary with one session per application, and a per-session class
    # loader slows down the compilation of every stage.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column expression takes several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark retains completed plans and tasks for the web UI even when the UI is disabled.
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("lodgelex")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for non-adaptive shuffles: as configured, or one per core."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share the driver's disk and cores."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared directory for checkpoints and scratch tables.

    It must be configured explicitly on a cluster. Only local mode falls back to creating a
    temporary directory, which is removed on exit.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if root is None:
        if not is_single_machine(spark):
            raise InvalidSettingError(
                f"set {CHECKPOINT_SETTING} to a folder that executors share"
            )
        root = files.make_temporary_folder(spark, tempfile.gettempdir())
    if active_dir is None:
        sc.setCheckpointDir(root)
    return root


def make_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary directory in shared storage that is removed when the application exits."""
    return files.make_temporary_folder(spark, checkpoint_root(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, which survives executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_partitioned(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with AQE disabled, since AQE hides partitioning from downstream plans."""
    conf = df.sparkSession.conf
    with default_settings(df.sparkSession, {_ADAPTIVE: "true"}):
        previous_aqe = conf.get(_ADAPTIVE)
        conf.set(_ADAPTIVE, "false")
        try:
            return materialize(df.select("*"))
        finally:
            conf.set(_ADAPTIVE, previous_aqe)


def observe_metrics(
    input_df: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates to be computed during the next action on the returned DataFrame.

    Call this immediately before the action: only a job's final stage counts each partition
    exactly once when tasks are retried.
    """
    observation = Observation(uuid.uuid4().hex)
    return input_df.observe(observation, *to_aliased_columns(aggregates)), observation


def materialize_with_metrics(
    input_df: DataFrame, only: str | None = None, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``input_df`` and compute SQL aggregates in the same pass.

    The optional ``only`` predicate filters the checkpointed rows. Aggregates still cover all rows.
    """
    observed_df, observation = observe_metrics(input_df, **aggregates)
    return (
        materialize(observed_df.filter(only) if only else observed_df),
        observation.get,
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooLargeError(f"expected at most {max_rows:,} {description}")
    return rows
