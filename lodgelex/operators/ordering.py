"""Global row numbering and top-N selection that avoid sorting large inputs in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from lodgelex.functions.sql import literals
from lodgelex.session import materialize

# Maximum number of rows to sort or number in a single task.
SINGLE_TASK_ROWS = 200_000

# Limits a log-scale histogram of 64-bit values to at most 512 buckets.
_STEPS_PER_DOUBLING = 8

Order = Sequence[Column | str]


def number_rows(
    df: DataFrame, order: Order, output_column: str, n_rows: int
) -> DataFrame:
    """Add a zero-based row number following ``order``, which must be a total ordering.

    ``n_rows`` is an upper bound on the row count.
    """
    if n_rows <= SINGLE_TASK_ROWS:
        row_index = row_number().over(Window.orderBy(*order)) - 1
        return df.withColumn(output_column, row_index.cast("bigint"))
    return _number_by_ranges(df, order, output_column)


def top_n_rows(
    df: DataFrame, size: str, tie_breaker: str, count: int, n_rows: int
) -> DataFrame:
    """Return the top ``count`` of ``n_rows`` rows by the ``size`` column, which must be positive."""
    if count >= n_rows:
        return df
    if n_rows > SINGLE_TASK_ROWS:
        df, n_rows = _filter_top_n_candidates(df, size, count)
    order = [desc(size), tie_breaker]
    if n_rows <= SINGLE_TASK_ROWS:
        return df.orderBy(*order).limit(count)
    return (
        _number_by_ranges(df, order, "_rank").filter(f"_rank < {count}").drop("_rank")
    )


def _filter_top_n_candidates(
    df: DataFrame, size: str, count: int
) -> tuple[DataFrame, int]:
    """Prune rows using a histogram of ``size``, returning the top-N candidates and their count.

    Without pruning, each of thousands of partitions would send ``count`` rows to a single task.
    """
    bucket_expr = f"floor({_STEPS_PER_DOUBLING} * log2({size}))"
    n_candidates = 0
    for bucket, n in sorted(
        df.groupBy(expr(bucket_expr)).count().collect(), reverse=True
    ):
        n_candidates += n
        if n_candidates >= count:
            return df.filter(f"{bucket_expr} >= {bucket}"), n_candidates
    return df, n_candidates


def _number_by_ranges(df: DataFrame, order: Order, output_column: str) -> DataFrame:
    """Number rows within sorted range partitions, offset by the sizes of preceding partitions."""
    sorted_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (1 + max((row[0] for row in partition_stats), default=0))
    n_preceding_rows = 0
    for partition_id, first_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = n_preceding_rows - first_id
        n_preceding_rows += n_rows
    row_index_expr = f"_id + array({literals(offsets)})[_range] AS {output_column}"
    return sorted_df.selectExpr("* EXCEPT (_range, _id)", row_index_expr)
