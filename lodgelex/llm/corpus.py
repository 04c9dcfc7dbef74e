"""Shared helpers for corpus operators: input normalization, staging and filtering by id."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    conv,
    getbit,
    lit,
    shiftright,
    shiftrightunsigned,
    substr,
    xxhash64,
)

from lodgelex.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    can_broadcast,
    salted_join,
    table_bytes_expr,
)
from lodgelex.session import observe_metrics, make_scratch_folder
from lodgelex.sources import files

# Rows per salt value when splitting a hot key in a join of rows that include document text.
TEXTS_PER_SALT = 20_000

# The Bloom filter is a bitmap of hashed ids, split into pages the size of Spark's built-in bitmaps.
SIEVE_PAGE_BITS = 1 << 15
MAX_SIEVE_PAGES = 8 * BROADCAST_LIMIT_BYTES // SIEVE_PAGE_BITS
# Target and minimum bits per id, giving false positive rates of 6% and 39% respectively.
WANTED_SIEVE_BITS, FEWEST_SIEVE_BITS = 16, 2

# Staged rows can be megabytes wide. Small row groups bound the memory of writers and readers.
_STAGING_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def stage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in a new shared folder so that it survives executor loss.

    Unlike a checkpoint, the table is columnar, so later steps read only the columns they need.
    """
    spark = df.sparkSession
    folder = folder or f"{make_scratch_folder(spark)}/rows"
    df.write.options(**_STAGING_OPTIONS).parquet(folder)
    return spark.read.schema(df.schema).parquet(files.escape_glob(folder))


def stage_and_measure(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``df`` and compute SQL aggregates over it in the same pass."""
    observed_df, observation = observe_metrics(df, **aggregates)
    return stage(observed_df), observation.get


def stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``df`` and count its rows in the same pass."""
    staged_df, metrics = stage_and_measure(df, n="count(*)")
    return staged_df, metrics["n"]


def join_findings(df: DataFrame, findings: DataFrame, key: str) -> DataFrame:
    """Left join rows containing text with ``findings``, which has at most one row per ``key``.

    The measured size of ``findings`` only affects the join strategy: no text is shuffled if it can
    be broadcast.
    """
    json_expr = f"to_json(struct({', '.join(findings.columns)}))"
    # Short fields take up to twice as much space in a hash table as they do in JSON.
    findings, metrics = stage_and_measure(
        findings, n_bytes=f"2 * {table_bytes_expr(json_expr)}"
    )
    if can_broadcast(metrics["n_bytes"]):
        return df.join(broadcast(findings), key, "left")
    return salted_join(df, findings, [key], "left", TEXTS_PER_SALT)


def with_ids(docs: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, using null-safe equality.

    The id count ``n_ids`` only affects the join strategy. No text is shuffled if the ids can be
    broadcast, and little is shuffled if their Bloom filter can.
    """
    if _should_use_bloom_filter(n_ids):
        docs, _ = split_by_bloom_filter(docs, ids, n_ids)
    return _join_on_ids(docs, ids, n_ids, "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids`` (the complement of ``with_ids``)."""
    if not _should_use_bloom_filter(n_ids):
        return _join_on_ids(docs, ids, n_ids, "left_anti")
    candidate_docs, unmatched_docs = split_by_bloom_filter(docs, ids, n_ids)
    return unmatched_docs.union(_join_on_ids(candidate_docs, ids, n_ids, "left_anti"))


def split_by_bloom_filter(
    docs: DataFrame, ids: DataFrame, n_ids: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``, without shuffling them, into possible matches and definite non-matches.

    Each id in ``ids`` sets one bit of a broadcast bitmap, capped at ``MAX_SIEVE_PAGES`` pages.
    """
    n_pages = min(1 + n_ids * WANTED_SIEVE_BITS // SIEVE_PAGE_BITS, MAX_SIEVE_PAGES)

    def get_page_and_bit(doc_id: Column) -> tuple[Column, Column]:
        hashed = xxhash64(doc_id.try_cast("bigint"))
        return shiftrightunsigned(hashed, 32) % n_pages, hashed.bitwiseAND(
            SIEVE_PAGE_BITS - 1
        )

    pages = stage(
        ids.select(*get_page_and_bit(ids["doc_id"]))
        .toDF("page", "bit")
        .repartition("page")
        .groupBy("page")
        .agg(bitmap_construct_agg("bit").alias("bitmap"))
    )
    page, bit = get_page_and_bit(docs["doc_id"])
    byte = conv(F.hex(substr(pages["bitmap"], shiftright(bit, 3) + 1, lit(1))), 16, 10)
    is_set = (page == pages["page"]) & (getbit(byte.cast("int"), bit % 8) == 1)
    bitmap = broadcast(pages)
    return docs.join(bitmap, is_set, "left_semi"), docs.join(
        bitmap, is_set, "left_anti"
    )


def _should_use_bloom_filter(n_ids: int) -> bool:
    fits_in_filter = n_ids * FEWEST_SIEVE_BITS <= MAX_SIEVE_PAGES * SIEVE_PAGE_BITS
    return fits_in_filter and not can_broadcast(n_ids * ROW_OVERHEAD_BYTES)


def _join_on_ids(docs: DataFrame, ids: DataFrame, n_ids: int, how: str) -> DataFrame:
    lookup_df = broadcast_if_small(
        ids.selectExpr("doc_id AS listed"), n_ids * ROW_OVERHEAD_BYTES
    )
    return docs.join(lookup_df, docs["doc_id"].eqNullSafe(lookup_df["listed"]), how)
