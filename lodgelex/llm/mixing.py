"""Mix sources according to target weights, where a document may belong to several sources.

Word counts are aggregated by membership pattern, and a min-cost flow allocates each pattern's words
to its sources. A pattern's documents are ordered by a seeded hash and read cyclically. Each source
is assigned the next contiguous segment, so no document repeats until all others have been used.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, shiftright
from pyspark.sql.types import ArrayType

from lodgelex.errors import InvalidSettingError
from lodgelex.functions.sql import literal, quoted
from lodgelex.llm.corpus import stage
from lodgelex.llm.flow import (
    Flows,
    Pattern,
    Source,
    compute_capped_targets,
    route_tokens,
)
from lodgelex.operators.joins import ROW_OVERHEAD_BYTES, lookup_join
from lodgelex.session import collect_bounded

WORD_COUNT_EXPR = (
    f"bigint(coalesce(regexp_count(text, {literal(r'[^\x20\x09-\x0D]+')}), 0))"
)


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    ``source_column`` holds a source name or an array of names. The target size is ``budget`` times
    the corpus word count, and no document appears more than ``max_epochs`` times. The repetition
    cost increases ``cost_steps`` times per epoch. The flow is solved on the driver, so exceeding
    ``max_patterns`` membership patterns raises an error.
    """

    source_column: str = "source"
    budget: float = 1.0
    max_epochs: int = 3
    cost_steps: int = 8
    max_patterns: int = 200_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.budget < math.inf or min(self.max_epochs, self.cost_steps) < 1:
            raise InvalidSettingError(
                "a mix needs a budget from 0, and epochs and steps from 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a source mix.

    ``sources`` lists each ``source`` with its ``source_size``, ``target`` and ``routed`` word
    counts. ``routed`` falls short of the target only when the targets of overlapping sources exceed
    their combined capacity.
    """

    settings: MixSettings
    sources: DataFrame
    sizes: DataFrame
    stretches: DataFrame
    plan_bytes: int

    def selection(self) -> DataFrame:
        """Return ``doc_id``, ``sources``, ``size`` and ``taken_for`` for every input row.

        ``taken_for`` lists the source each copy is attributed to; it is empty for unselected rows.
        """
        return self._with_takers(self.sizes).selectExpr(
            "doc_id",
            "from_json(pattern, 'array<string>') AS sources",
            "size",
            "taken_for",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per planned copy of each document, with all columns unchanged."""
        keyed_docs = docs.selectExpr(
            "struct(*) AS document", *_pattern_and_hash_exprs(docs, self.settings)
        )
        copies = self._with_takers(keyed_docs).select("document", explode("taken_for"))
        return copies.select("document.*")

    def _with_takers(self, keyed_docs: DataFrame) -> DataFrame:
        def cumulative_copies(boundary: str) -> str:
            return f"(coalesce({boundary}.laps, 0) + IF(draw <= {boundary}.last_draw, 1, 0))"

        n_copies = f"{cumulative_copies('stretch')} - {cumulative_copies('get(stretches, i - 1)')}"
        assignments = f"transform(stretches, (stretch, i) -> array_repeat(stretch.source, {n_copies}))"
        joined = lookup_join(
            keyed_docs, self.stretches, ["pattern"], self.plan_bytes, "left"
        )
        return joined.withColumn(
            "taken_for", expr(f"coalesce(flatten({assignments}), array())")
        )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float],
    settings: MixSettings = MixSettings(),
) -> MixPlan:
    """Plan a mix that splits the word budget across sources by ``weights``, minimizing repetition.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed.
    Documents are never split, so each segment boundary is off by at most half a document.

    Words are delimited by ASCII whitespace. Rows with null text are sampled normally and count as
    zero words. Null is a valid source. Sources without a weight get no allocation, and rows with an
    empty source array are never selected. IDs may be null. Rows with the same ID, text and sources
    get the same number of copies. Empty input produces an empty mix. Other columns are ignored.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise InvalidSettingError("source weights must be finite and not negative")
    doc_sizes = stage(
        docs.selectExpr(
            "doc_id",
            f"{WORD_COUNT_EXPR} AS size",
            *_pattern_and_hash_exprs(docs, settings),
        )
    )
    pattern_totals = doc_sizes.groupBy("pattern").agg(
        F.sum("size").alias("size"), count("*").alias("n")
    )
    rows = sorted(
        collect_bounded(pattern_totals, settings.max_patterns, "membership patterns")
    )
    pattern_to_json = {tuple(json.loads(row.pattern)): row.pattern for row in rows}
    capacity = {
        pattern: row.size for pattern, row in zip(pattern_to_json, rows, strict=True)
    }

    source_sizes: Counter[Source] = Counter()
    for pattern, size in capacity.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    caps = {source: settings.max_epochs * size for source, size in source_sizes.items()}
    targets = compute_capped_targets(
        weights, caps, settings.budget * sum(capacity.values())
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flows = route_tokens(capacity, quotas, settings.max_epochs, settings.cost_steps)

    sources = _create_literal_df(
        docs.sparkSession,
        [
            (s, size, targets[s], sum(flows.get(s, {}).values()))
            for s, size in source_sizes.items()
        ],
        {
            "source": "string",
            "source_size": "int64",
            "target": "double",
            "routed": "int64",
        },
    )
    boundaries = [
        (pattern_to_json[pattern], *fields)
        for pattern, *fields in _compute_segment_boundaries(flows, capacity)
    ]
    plan_bytes = sum(
        ROW_OVERHEAD_BYTES + 2 * len(boundary[0].encode()) for boundary in boundaries
    )
    boundary_schema = {
        "pattern": "string",
        "laps": "int32",
        "rest": "int64",
        "source": "string",
    }
    segments = _locate_segment_boundaries(
        doc_sizes.filter("size > 0"),
        _create_literal_df(docs.sparkSession, boundaries, boundary_schema),
        plan_bytes,
        bin_bits=max(sum(row.n for row in rows).bit_length() // 2, 1),
    )
    return MixPlan(settings, sources, doc_sizes, stage(segments), plan_bytes)


def _create_literal_df(
    spark: SparkSession, rows: list[tuple], schema: dict[str, str]
) -> DataFrame:
    """Create a DataFrame via Arrow so executors can read it without starting a Python worker."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(schema)))


def _pattern_and_hash_exprs(docs: DataFrame, settings: MixSettings) -> list[str]:
    """Return SQL expressions for a row's pattern (sorted sources as JSON) and seeded sort hash."""
    column = quoted(settings.source_column)
    if isinstance(docs.select(column).schema[0].dataType, ArrayType):
        sources_expr = f"coalesce(CAST({column} AS array<string>), array(NULL))"
    else:
        sources_expr = f"array(string({column}))"
    return [
        f"to_json(array_sort(array_distinct({sources_expr}))) AS pattern",
        f"xxhash64({settings.seed}L, doc_id, text) AS draw",
    ]


def _compute_segment_boundaries(
    flows: Flows, capacity: Mapping[Pattern, int]
) -> list[tuple]:
    """Return each segment's end as ``(pattern, full epochs, remaining words, source)``."""
    allocated: dict[Pattern, int] = defaultdict(int)
    boundaries = []
    for source, tokens_by_pattern in flows.items():
        for pattern, tokens in tokens_by_pattern.items():
            if tokens:
                allocated[pattern] += tokens
                boundaries.append(
                    (pattern, *divmod(allocated[pattern], capacity[pattern]), source)
                )
    return boundaries


def _locate_segment_boundaries(
    doc_sizes: DataFrame, boundaries: DataFrame, n_bytes: int, bin_bits: int
) -> DataFrame:
    """Return each pattern's ordered segments (``stretches``) with their hash cutoffs.

    The cutoff, ``last_draw``, includes every document whose midpoint precedes the segment's end.
    A histogram of the hashes locates the bin containing each boundary, and only that bin is sorted.
    For n documents, a task therefore processes about sqrt(n) rows regardless of pattern skew.
    """

    def compute_word_offsets(
        df: DataFrame, partition_cols: list[str], order_col: str, output_col: str
    ) -> DataFrame:
        totals = df.groupBy(*partition_cols, order_col).agg(F.sum("size").alias("size"))
        running_total = F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        )
        return totals.withColumn(output_col, running_total - col("size"))

    binned = doc_sizes.withColumn("bin", shiftright("draw", 64 - bin_bits))
    bins = compute_word_offsets(binned, ["pattern"], "bin", "bin_start")
    boundary_bins = (
        lookup_join(bins, boundaries, ["pattern"], n_bytes)
        .filter("rest >= bin_start AND rest < bin_start + size")
        .drop("size")
    )
    boundary_docs = lookup_join(binned, boundary_bins, ["pattern", "bin"], n_bytes)
    is_past_midpoint = "2 * (rest - bin_start - start) > size"
    return (
        compute_word_offsets(
            boundary_docs, [*boundaries.columns, "bin_start"], "draw", "start"
        )
        .filter("rest >= bin_start + start AND rest < bin_start + start + size")
        .withColumn(
            "last_draw",
            expr(f"IF(rest > 0, draw - IF({is_past_midpoint}, 0, 1), NULL)"),
        )
        .groupBy("pattern")
        .agg(
            expr(
                "array_sort(collect_list(struct(laps, rest, last_draw, source))) AS stretches"
            )
        )
    )
