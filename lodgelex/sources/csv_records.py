"""Split CSV files into raw record strings, reading each file in parallel across tasks.

Outside quotes, a record ends at LF, CRLF or CR. Most files have one record per line and are read
without a shuffle. In a multiline file (flagged ``tangled``), a quoted field contains a line break,
so a task cannot know whether its block starts inside quotes. Its records are reassembled with
window functions over each block, and a small lookup table propagates quote state between blocks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from lodgelex.functions import fields
from lodgelex.functions.sql import to_aliased_columns
from lodgelex.operators.joins import lookup_join, table_bytes_expr
from lodgelex.session import materialize_with_metrics

_HAS_RECORD = r"text RLIKE '[^\\r]'"
_QUOTE_PREFIXED_TEXT = """concat('"', text)"""

# Make the CSV reader return whole lines while still skipping each file's header.
# These two characters never occur in files classified as plain (one record per line).
_WHOLE_LINE_OPTIONS = {"sep": "\x01", "quote": "\x00"}


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read LF-delimited lines as ``text``, with the file ``path`` and ``block`` start offset."""
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "value AS text",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
    )


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a ``line`` number, consecutive within each block. Apply directly to the file scan."""
    row_index = (
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    )
    return lines_df.selectExpr("*", f"{row_index} AS line")


def describe_files(lines_df: DataFrame) -> DataFrame:
    """Return ``first_line``, ``tangled``, ``n_blocks`` and ``checksum`` for each ``path``.

    Files without records are omitted. The checksum weights each line's hash by its line number,
    so it is sensitive to content and line order but independent of block boundaries.
    """
    line_hash = "CAST(xxhash64(text) AS decimal(19, 0))"
    block_aggs = {
        "first_line": f"min_by(text, if({_HAS_RECORD}, line, NULL))",
        "tangled": f"any(NOT {fields.is_plain_line('text')})",
        "n_lines": "count(*)",
        "total": f"sum({line_hash})",
        "weighted": f"sum({line_hash} * line) - sum({line_hash}) * (min(line) - 1)",
    }
    file_aggs = {
        "first_line": "min_by(first_line, nvl2(first_line, block, NULL))",
        "tangled": "any(tangled)",
        "n_blocks": "count(*)",
        "checksum": "sum(weighted + total * lines_before)",
    }
    lines_before = (
        "sum(n_lines) OVER (PARTITION BY path ORDER BY block) - n_lines AS lines_before"
    )
    blocks_df = lines_df.groupBy("path", "block").agg(*to_aliased_columns(block_aggs))
    files_df = (
        blocks_df.selectExpr("*", lines_before)
        .groupBy("path")
        .agg(*to_aliased_columns(file_aggs))
    )
    return files_df.filter("first_line IS NOT NULL")


def read_single_line_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read ``path`` and ``text`` from files with one record per line, skipping the headers."""
    lines_df = spark.read.options(**_WHOLE_LINE_OPTIONS).csv(
        paths, "text string", header=True, recursiveFileLookup=True
    )
    return lines_df.selectExpr("_metadata.file_path AS path", "text")


def assemble_multiline_records(
    lines_df: DataFrame, has_multiple_blocks: bool
) -> DataFrame:
    """Assemble lines into non-empty records with ``path``, ``text`` and ``is_header``.

    Expects the output of ``with_line_numbers``. Set ``has_multiple_blocks`` if any file spans more
    than one block; otherwise the cross-block steps are omitted from the plan.
    """
    block_keys = ("path", "block")
    flagged_df = lines_df.selectExpr(
        "*",
        f"{fields.has_unclosed_quote('text')} AS from_outside",
        f"{fields.has_unclosed_quote(_QUOTE_PREFIXED_TEXT)} AS from_inside",
        f"{_HAS_RECORD} AND count_if({_HAS_RECORD}) {_cumulative_window(block_keys, 'line')} = 1 AS is_first",
    )
    quote_state_df = _with_quote_state(flagged_df, block_keys, "line")
    if has_multiple_blocks:
        start_states_df, n_bytes = _block_start_states(quote_state_df)
        quote_state_df = lookup_join(
            quote_state_df, start_states_df, block_keys, n_bytes
        )
    else:
        quote_state_df = quote_state_df.selectExpr(
            "*", "false AS block_starts_inside", "true AS block_is_first"
        )
    resolved_df = quote_state_df.selectExpr(
        "* EXCEPT (is_first)",
        "is_first AND block_is_first AS is_first",
        "if(block_starts_inside, from_inside, from_outside) AS is_open",
    )
    is_continuation = _lag_flag("is_open", block_keys, "line", "block_starts_inside")
    fragments_df = _merge_continuations(
        resolved_df.withColumn("continues", is_continuation), block_keys, "line"
    )
    if has_multiple_blocks:
        cross_block_df = _merge_continuations(
            fragments_df.filter("continues OR is_open"), ("path",), "block, line"
        )
        fragments_df = fragments_df.filter("NOT (continues OR is_open)").unionByName(
            cross_block_df
        )
    records_expr = f"posexplode({fields.records('text')}) AS (place, text)"
    return fragments_df.selectExpr("path", "is_first", records_expr).selectExpr(
        "path", "text", "is_first AND place = 0 AS is_header"
    )


def _cumulative_window(partition_by: tuple[str, ...], order_by: str) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"


def _lag_flag(
    flag_col: str, partition_by: tuple[str, ...], order_by: str, default: str
) -> Column:
    lag_expr = f"lag({flag_col}) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by})"
    return expr(f"coalesce({lag_expr}, {default})")


def _with_quote_state(
    df: DataFrame, partition_by: tuple[str, ...], order_by: str
) -> DataFrame:
    """Compute whether each row ends inside quotes, for both start states of its window partition.

    On input, ``from_outside`` and ``from_inside`` describe each row in isolation. A row preserves,
    toggles or sets the state, so the cumulative state is the last value set, with all subsequent
    toggles applied.
    """
    window = _cumulative_window(partition_by, order_by)
    last_set = f"last(if(from_outside = from_inside, from_outside <> flipped, NULL), true) {window}"
    return (
        df.selectExpr(
            "*", f"count_if(from_outside > from_inside) {window} % 2 = 1 AS flipped"
        )
        .selectExpr("*", f"{last_set} AS last_set")
        .selectExpr(
            "* EXCEPT (from_outside, from_inside, flipped, last_set)",
            "coalesce(last_set, false) <> flipped AS from_outside",
            "coalesce(last_set, true) <> flipped AS from_inside",
        )
    )


def _block_start_states(quote_state_df: DataFrame) -> tuple[DataFrame, int]:
    """Return a lookup table of block start states and its estimated size in bytes.

    Each row says whether the block starts inside quotes and whether it is the first with a record.
    """
    state_aggs = {
        flag: f"max_by({flag}, line)" for flag in ("from_outside", "from_inside")
    }
    blocks_df = quote_state_df.groupBy("path", "block").agg(
        *to_aliased_columns({**state_aggs, "has_record": "any(is_first)"})
    )
    start_states_df, metrics = materialize_with_metrics(
        _with_quote_state(blocks_df, ("path",), "block").select(
            "path",
            "block",
            _lag_flag("from_outside", ("path",), "block", "false").alias(
                "block_starts_inside"
            ),
            expr(
                f"count_if(has_record) {_cumulative_window(('path',), 'block')} = 1 AS block_is_first"
            ),
        ),
        n_bytes=table_bytes_expr("path"),
    )
    return start_states_df, metrics["n_bytes"]


def _merge_continuations(
    df: DataFrame, partition_by: tuple[str, ...], order_by: str
) -> DataFrame:
    """Append each fragment flagged ``continues`` to the previous one in its window partition."""
    fragment_expr = "struct(block, line, text, continues, is_open, is_first)"
    return (
        df.selectExpr(
            "*",
            f"count_if(NOT continues) {_cumulative_window(partition_by, order_by)} AS record_no",
        )
        .groupBy(*partition_by, "record_no")
        .agg(expr(f"sort_array(collect_list({fragment_expr})) AS pieces"))
        .selectExpr(
            "path",
            *(
                f"pieces[0].{name} AS {name}"
                for name in ("block", "line", "continues", "is_first")
            ),
            "element_at(pieces, -1).is_open AS is_open",
            r"array_join(pieces.text, '\n') AS text",
        )
    )
