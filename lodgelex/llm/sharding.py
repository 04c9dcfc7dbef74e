"""Partition a corpus into size-bounded shards using extendible hashing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
)

from lodgelex.llm.corpus import stage_and_count, stage_and_measure
from lodgelex.llm.extendible import MAX_OWNERS, bucket_prefix, grow_directory, hash_key
from lodgelex.operators.joins import ROW_OVERHEAD_BYTES, lookup_join
from lodgelex.sources import files

SHARD_BYTES = 32 << 20


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 text size), ``shard_depth`` and ``shard`` columns.

    A shard is named after its rows' common hash prefix, e.g. ``s0110``. Only shards larger than
    ``max_bytes`` are split on the next bit, so adding documents never reassigns rows from a shard
    that still fits. Output rows are grouped by shard, in a pseudorandom order set by ``seed``.

    Null text counts as zero bytes, and null ids are hashed normally. An oversized document gets its
    own shard and is not split. Rows with the same id and text share a shard; if they alone exceed
    the limit they go to overflow shards, e.g. ``s0110-3-1``. Empty input produces no shards.
    Existing columns with the three output names are replaced.
    """
    keyed_df = docs.drop("n_bytes", "shard_depth", "shard").selectExpr(
        "struct(*) AS document",
        f"{hash_key(f'{seed}L', 'doc_id', 'text')} AS key",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
    )
    key_sizes, totals = stage_and_measure(
        keyed_df.groupBy("key").agg(F.sum("n_bytes").alias("weight")),
        weight="coalesce(sum(weight), 0)",
        overflow=f"coalesce(sum(IF(weight > {max_bytes}, weight, 0)), 0)",
    )
    directory = grow_directory(key_sizes, totals["weight"], max_bytes)
    assigned_df = directory.with_bucket(keyed_df).selectExpr(
        "* EXCEPT (bucket)",
        f"length({bucket_prefix('bucket')}) AS shard_depth",
        f"concat('s', {bucket_prefix('bucket')}) AS shard",
        f"{directory.owner('bucket')} AS task",
    )
    if totals["overflow"]:
        assigned_df = _assign_overflow_shards(assigned_df, key_sizes, max_bytes)
    n_partitions = directory.n_owners + min(totals["overflow"] // max_bytes, MAX_OWNERS)
    return (
        assigned_df.repartitionById(n_partitions, "task")
        .sortWithinPartitions("shard", "key")
        .select("document.*", "n_bytes", "shard_depth", "shard")
    )


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Write one Parquet file per shard to a new ``output_dir`` and read the result back."""
    sharded_df = assign_shards(docs, max_bytes, seed)
    sharded_df.write.partitionBy("shard").parquet(output_dir)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(
        files.escape_glob(output_dir)
    )


def _assign_overflow_shards(
    assigned_df: DataFrame, key_sizes: DataFrame, max_bytes: int
) -> DataFrame:
    """Distribute the rows of keys that exceed ``max_bytes`` across overflow shards.

    Rows are numbered per input partition, so no single task has to process an entire skewed key.
    """
    oversized_keys, n_oversized = stage_and_count(
        key_sizes.filter(f"weight > {max_bytes}").select("key")
    )
    regular_df, overflow_df = (
        lookup_join(
            assigned_df, oversized_keys, ["key"], n_oversized * ROW_OVERHEAD_BYTES, how
        )
        for how in ("left_anti", "left_semi")
    )
    row_index = (
        row_number().over(Window.partitionBy("key", "origin").orderBy("key")) - 1
    )
    shard_index = f"place DIV greatest({max_bytes} DIV n_bytes, 1)"
    reassigned_df = (
        overflow_df.withColumn("origin", spark_partition_id())
        .withColumn("place", row_index)
        .withColumn("shard", expr(f"concat_ws('-', shard, origin, {shard_index})"))
        .withColumn("task", shiftrightunsigned(F.hash("shard"), 1))
    )
    return regular_df.unionByName(reassigned_df.drop("origin", "place"))
