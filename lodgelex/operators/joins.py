"""Skew-tolerant lookup joins that choose a strategy based on the measured table size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from lodgelex.functions.sql import array_of, to_aliased_columns, quoted
from lodgelex.session import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 << 20
WORK_BYTES_PER_TASK = 128 << 20

# Estimated size of a row with a few numeric columns in a broadcast hash table, excluding strings.
ROW_OVERHEAD_BYTES = 64

# Target rows per salt bucket. A join key with more rows is split across multiple tasks.
ROWS_PER_SALT = 1_000_000
# Only the hottest keys are salted. Any other key has less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 100_000

# The Bloom filter is a table of pages of 64-bit words. 16 bits per key gives ~1% false positives.
FILTER_PAGE_WORDS = 16
FILTER_PAGE_KEYS = 64
MAX_FILTER_PAGES = BROADCAST_LIMIT_BYTES // (ROW_OVERHEAD_BYTES + 8 * FILTER_PAGE_WORDS)


def can_broadcast(n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the broadcast limit."""
    return n_bytes <= BROADCAST_LIMIT_BYTES


def table_bytes_expr(*text_columns: str, numbers: int = 0) -> str:
    """Build an aggregate expression that estimates the size of a lookup table in bytes.

    The estimate covers row overhead, ``text_columns`` and ``numbers`` extra numeric values per row.
    """
    lengths_expr = "".join(
        f" + coalesce(octet_length({column}), 0)" for column in text_columns
    )
    return f"coalesce(sum({ROW_OVERHEAD_BYTES + 8 * numbers}L{lengths_expr}), 0)"


def broadcast_if_small(table: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``table`` is small enough, otherwise a sort-merge join.

    Intended for join keys that are unique on the other side and therefore cannot be skewed.
    """
    return broadcast(table) if can_broadcast(n_bytes) else table.hint("merge")


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    n_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``table`` of ``n_bytes``, broadcasting if it is small and salting otherwise.

    ``how`` must be inner, left, left_semi or left_anti.
    """
    if can_broadcast(n_bytes):
        return df.join(broadcast(table), list(keys), how)
    return salted_join(df, table, keys, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys in ``df`` and replicates the matching ``table`` rows.

    Salts are derived from row content, so they are deterministic across task retries. Identical
    rows get the same salt, so heavily duplicated rows must be pre-aggregated or carry a unique ID.
    For wide rows, set ``rows_per_salt`` below the default.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys))}) AS _key_hash"
    hot_keys_df = (
        df.selectExpr(key_hash)
        .groupBy("_key_hash")
        .agg(expr(f"ceil(count(*) / {rows_per_salt or ROWS_PER_SALT}) AS _salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
    )

    def with_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = side_df.selectExpr("*", key_hash).join(
            broadcast(hot_keys_df), "_key_hash", "left"
        )
        return joined_df.selectExpr(
            "* EXCEPT (_key_hash, _salts)", f"{salt_expr} AS _salt"
        )

    # Spark does not allow hashing map columns, so cast them to strings.
    hash_inputs = (
        f"string({quoted(c)})" if "map<" in dtype else quoted(c)
        for c, dtype in df.dtypes
    )
    row_hash = f"xxhash64({', '.join(hash_inputs)})"
    salted_df = with_salt(df, f"pmod({row_hash}, coalesce(_salts, 1))")
    replicated_df = with_salt(table, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def prefilter_by_keys(
    df: DataFrame, table: DataFrame, keys: Sequence[str], n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``table`` on ``keys`` and rows that definitely do not.

    The table's ``n_keys`` keys are broadcast as a Bloom filter, so ``df`` is not shuffled. Key
    types must match on both sides. Exceeding the capacity of ``MAX_FILTER_PAGES`` only increases
    the false positive rate.
    """
    n_pages = min(1 + n_keys // FILTER_PAGE_KEYS, MAX_FILTER_PAGES)
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"

    def locate_bloom_bits(hash_expr: str) -> tuple[str, str, str]:
        bits = (
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        return (
            f"shiftrightunsigned({hash_expr}, 32) % {n_pages}",
            f"int(pmod(shiftright({hash_expr}, 18), {FILTER_PAGE_WORDS}))",
            f"({' | '.join(bits)})",
        )

    page, word, mask = locate_bloom_bits("hash")
    words_expr = array_of(
        f"bit_or(if(word = {i}, mask, 0L))" for i in range(FILTER_PAGE_WORDS)
    )
    bloom_df = broadcast(
        table.selectExpr(f"{key_hash} AS hash")
        .selectExpr("hash", f"{page} AS _page")
        .repartition("_page")
        .selectExpr("_page", f"{word} AS word", f"{mask} AS mask")
        .groupBy("_page")
        .agg(*to_aliased_columns({"_words": words_expr}))
    )
    page, word, mask = locate_bloom_bits(key_hash)
    might_contain = expr(f"{page} = _page AND (_words[{word}] & {mask}) = {mask}")
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def repartition_by_key(df: DataFrame, key: str, work_bytes: int) -> DataFrame:
    """Repartition by ``key`` ahead of a step that expands the data to ``work_bytes``.

    Each key should have few rows. The partition count is set explicitly from the expanded size,
    because Spark would otherwise coalesce partitions based on the smaller input size.
    """
    n_partitions = math.ceil(work_bytes / WORK_BYTES_PER_TASK)
    return df.repartition(
        max(n_partitions, get_shuffle_partitions(df.sparkSession)), key
    )


def spread(df: DataFrame, work_bytes: int) -> DataFrame:
    """Repartition round-robin if the expanded size, ``work_bytes``, needs more tasks than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(work_bytes / (WORK_BYTES_PER_TASK * n_cores))
    return df.repartition(n_waves * n_cores) if n_waves > 1 else df
