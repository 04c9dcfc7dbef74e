"""Exact deduplication using an extendible hash index on shared storage.

Texts are duplicates if their bytes are equal after lowercasing A-Z. Hashes only identify
candidates. A text with a unique hash key cannot have a duplicate, so only texts that share a key
are shuffled.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    expr,
    lit,
    octet_length,
    when,
)

from lodgelex.functions.sql import to_aliased_columns
from lodgelex.llm.corpus import (
    TEXTS_PER_SALT,
    select_id_and_text,
    stage,
    stage_and_count,
    stage_and_measure,
    with_ids,
    without_ids,
)
from lodgelex.llm.extendible import KEY_BITS, HashDirectory, grow_directory, hash_key
from lodgelex.llm.text_sql import ascii_lower
from lodgelex.operators.joins import ROW_OVERHEAD_BYTES, lookup_join, salted_join
from lodgelex.session import make_scratch_folder

BUCKET_BYTES = 16 << 20


@dataclass(frozen=True)
class ExactIndex:
    """An index of a corpus's documents by text content.

    ``buckets`` has one entry per document: ``bucket``, ``key``, ``link`` (the text's position in
    the key's collision chain), ``doc_id``, ``text_sha256``, ``keep_id`` and ``group_size``.
    Documents with a hot key, one that exceeds the bucket capacity on its own, are stored in
    ``overflow`` instead, and the bucket has one entry with the ``content`` of each distinct text.
    """

    directory: HashDirectory
    buckets: DataFrame
    overflow: DataFrame | None

    def groups(self) -> DataFrame:
        """Return each ``doc_id`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
        columns = (
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )
        inline_docs = self.buckets.filter("content IS NULL").selectExpr(*columns)
        if self.overflow is None:
            return inline_docs
        hot_groups = self.buckets.filter("content IS NOT NULL").drop(
            "doc_id", "text_sha256"
        )
        overflow_docs = salted_join(
            self.overflow, hot_groups, ["key", "content"], "inner", TEXTS_PER_SALT
        )
        return inline_docs.union(overflow_docs.selectExpr(*columns))


def build_index(
    docs: DataFrame,
    folder: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> ExactIndex:
    """Index ``docs`` into ``directory``, ``buckets`` and ``overflow`` in a new or scratch folder.

    The directory doubles until no bucket exceeds ``bucket_bytes``. A bucket is a key range owned by
    one task, which compares texts that collide on a key and chains the distinct ones. Bucket splits
    cannot separate copies of a heavily duplicated text, so those are pre-aggregated before they
    reach that task.

    The largest id in each duplicate group is kept, with null ranking lowest. Null text is treated
    as empty. Rows with the same id and text count as one document. Empty input produces an empty
    index. Other columns are ignored.
    """
    folder = folder or make_scratch_folder(docs.sparkSession)
    texts = select_id_and_text(docs)
    hashed_docs = _add_hash_keys(texts, key_bits).withColumn(
        "n_bytes", octet_length("content")
    )
    keys = stage(hashed_docs.drop("content"))
    key_loads, metrics = stage_and_measure(
        _compute_key_loads(keys, bucket_bytes),
        weight="coalesce(sum(weight), 0)",
        n_hot="count_if(is_hot)",
    )
    directory = grow_directory(key_loads, metrics["weight"], bucket_bytes)
    stage(
        reduce(DataFrame.union, (page.slots for page in directory.pages)),
        f"{folder}/directory",
    )

    duplicate_keys = key_loads.filter("n_rows > 1").select("key")
    candidates = salted_join(
        keys.select("doc_id", "key"), duplicate_keys, ["key"], "left_semi"
    )
    candidate_ids, n_candidates = stage_and_count(
        candidates.select("doc_id").distinct()
    )
    unique_docs = without_ids(
        keys.drop("n_bytes"), candidate_ids, n_candidates
    ).withColumn("content", lit(b""))
    entries = _add_hash_keys(
        with_ids(texts, candidate_ids, n_candidates), key_bits
    ).unionByName(unique_docs)

    overflow = None
    records = entries.withColumn("n_folded", lit(None).cast("bigint"))
    if metrics["n_hot"]:
        hot_keys = key_loads.filter("is_hot").select("key")
        n_bytes = metrics["n_hot"] * ROW_OVERHEAD_BYTES
        hot_entries = lookup_join(entries, hot_keys, ["key"], n_bytes, "left_semi")
        overflow = stage(hot_entries.distinct(), f"{folder}/overflow")
        hot_groups = overflow.groupBy("key", "content", "text_sha256").agg(
            *to_aliased_columns({"doc_id": "max(doc_id)", "n_folded": "count(*)"})
        )
        records = lookup_join(
            records, hot_keys, ["key"], n_bytes, "left_anti"
        ).unionByName(hot_groups)
    return ExactIndex(
        directory,
        stage(_build_hash_chains(records, directory), f"{folder}/buckets"),
        overflow,
    )


def _add_hash_keys(texts: DataFrame, key_bits: int) -> DataFrame:
    return texts.selectExpr(
        "doc_id", f"binary({ascii_lower('text')}) AS content"
    ).selectExpr(
        "*",
        f"{hash_key('content', bits=key_bits)} AS key",
        "sha2(content, 256) AS text_sha256",
    )


def _compute_key_loads(keys: DataFrame, bucket_bytes: int) -> DataFrame:
    """Compute each key's row count, whether it overflows a bucket, and its ``weight`` in bytes."""
    total_bytes = f"{ROW_OVERHEAD_BYTES} * count(*) + IF(count(*) > 1, sum(n_bytes), 0)"
    is_hot = f"count(*) > 1 AND {total_bytes} > {bucket_bytes}"
    weight = f"IF({is_hot}, {ROW_OVERHEAD_BYTES} + max(n_bytes), {total_bytes})"
    aggregates = {"n_rows": "count(*)", "is_hot": is_hot, "weight": weight}
    return keys.groupBy("key").agg(*to_aliased_columns(aggregates))


def _build_hash_chains(records: DataFrame, directory: HashDirectory) -> DataFrame:
    """Build collision chains, sorting each partition once by key and content to group duplicates."""
    partitioned_df = (
        directory.with_bucket(records)
        .withColumn("owner", expr(directory.owner("bucket")))
        .repartitionById(directory.n_owners, "owner")
        .distinct()
    )
    chain_window = Window.partitionBy("owner", "key").orderBy("content")
    content_window = Window.partitionBy("owner", "key", "content")
    return partitioned_df.select(
        "bucket",
        "key",
        (dense_rank().over(chain_window) - 1).alias("link"),
        "doc_id",
        "text_sha256",
        F.max("doc_id").over(content_window).alias("keep_id"),
        F.sum(coalesce("n_folded", lit(1))).over(content_window).alias("group_size"),
        when(col("n_folded").isNotNull(), col("content")).alias("content"),
    )
