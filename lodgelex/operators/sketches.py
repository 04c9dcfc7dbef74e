"""Estimates from mergeable sketches. Each task scans all its rows but shuffles only a few KB."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lodgelex.functions import text
from lodgelex.functions.sql import (
    literal,
    literals,
    to_aliased_columns,
    quoted,
    unpivot_records,
)
from lodgelex.operators import terms
from lodgelex.operators.class_reports import with_token_count
from lodgelex.schema import SENTIMENTS

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_BITS = 14

# Per-task sketches are first merged in this many groups, so no single task merges them all.
MERGE_GROUPS = 64

# A frequent-items sketch with m slots and a 0.75 load factor has a maximum error of 3.5 / m of
# total occurrences.
_FREQUENT_ITEMS_ERROR = 3.5
_FREQUENT_ITEMS_LOAD = 0.75


def distinct_term_estimates(features_df: DataFrame, ngram_max: int = 2) -> DataFrame:
    """Count exact occurrences and estimate distinct terms by n-gram length, per class and ALL."""
    class_sketches_df = (
        terms.term_occurrences(features_df, "clean_review", ["sentiment"], ngram_max)
        .groupBy("sentiment", "n_words")
        .agg(
            *to_aliased_columns(
                {
                    "n": "count(*)",
                    "sketch": f"hll_sketch_agg(xxhash64(term), {HLL_BITS})",
                }
            )
        )
    )
    group_predicates = {
        **{name: f"sentiment = {literal(name)}" for name in SENTIMENTS},
        "ALL": "TRUE",
    }
    aggs, records = {}, []
    for group, predicate in group_predicates.items():
        for n_words in range(1, ngram_max + 1):
            suffix = f"{group}_{n_words}"
            filter_clause = f"FILTER (WHERE {predicate} AND n_words = {n_words})"
            aggs[f"n_{suffix}"] = f"coalesce(sum(n) {filter_clause}, 0)"
            aggs[f"sketch_{suffix}"] = f"hll_union_agg(sketch) {filter_clause}"
            records.append(
                {
                    "review_group": literal(group),
                    "n_words": literal(n_words),
                    "n_occurrences": f"n_{suffix}",
                    "n_distinct": f"least(hll_sketch_estimate(sketch_{suffix}), n_{suffix})",
                }
            )
    return class_sketches_df.agg(*to_aliased_columns(aggs)).selectExpr(
        unpivot_records(records)
    )


def frequent_term_estimates(
    documents_df: DataFrame,
    inverse_support: int = 10_000,
    ngram_max: int = 2,
    column: str = "clean_review",
) -> DataFrame:
    """Find heavy hitters: terms making up at least ``1 / inverse_support`` of all occurrences.

    ``estimated_cf`` never underestimates, and overestimates by less than half that threshold, so
    terms below half the threshold are never reported. Rare terms are neither counted exactly nor
    shuffled.
    """
    n_slots = 1 << math.ceil(math.log2(2 * inverse_support * _FREQUENT_ITEMS_ERROR))
    max_tracked = int(n_slots * _FREQUENT_ITEMS_LOAD)
    sketch_aggs = {
        "n": "count(term)",
        "sketch": f"approx_top_k_accumulate(term, {max_tracked})",
    }
    merge_aggs = {
        "total_occurrences": "sum(n)",
        "sketch": f"approx_top_k_combine(sketch, {max_tracked})",
    }
    top_k_expr = f"approx_top_k_estimate(sketch, {2 * inverse_support})"
    return (
        documents_df.selectExpr(f"{text.words(column)} AS words")
        .selectExpr(f"explode({text.terms('words', ngram_max)}) AS term")
        .selectExpr(
            "term", f"pmod(spark_partition_id(), {MERGE_GROUPS}) AS merge_group"
        )
        .groupBy("merge_group")
        .agg(*to_aliased_columns(sketch_aggs))
        .groupBy(lit(True).alias("any_terms"))
        .agg(*to_aliased_columns(merge_aggs))
        .selectExpr(
            f"inline({top_k_expr}) AS (term, estimated_cf)", "total_occurrences"
        )
        .filter(f"estimated_cf >= total_occurrences / {inverse_support}")
    )


def length_quantiles(
    features_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate token count quantiles for each class, with a rank error of at most 0.01%."""
    probabilities = literals(percentile / 100 for percentile in percentiles)
    aggs = {
        "n_rows": "count(*)",
        "lengths": f"percentile_approx(n_tokens, array({probabilities}))",
    }
    records = (
        {"pct": literal(percentile), "n_rows": "n_rows", "n_tokens": f"lengths[{i}]"}
        for i, percentile in enumerate(percentiles)
    )
    return (
        with_token_count(features_df.filter("sentiment IS NOT NULL"))
        .groupBy("sentiment")
        .agg(*to_aliased_columns(aggs))
        .selectExpr("sentiment", unpivot_records(records))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Count nulls and NaNs and estimate distinct non-missing values per column in a single scan."""
    aggs, records = {"total": "count(*)"}, []
    for i, (name, data_type) in enumerate(df.dtypes):
        column = quoted(name)
        value_expr = (
            f"nanvl({column}, NULL)" if data_type in ("float", "double") else column
        )
        hash_expr = f"if({value_expr} IS NULL, NULL, xxhash64({column}))"
        aggs[f"present_{i}"] = f"count({value_expr})"
        aggs[f"sketch_{i}"] = f"hll_sketch_agg({hash_expr}, {HLL_BITS})"
        records.append(
            {
                "column_name": literal(name),
                "n_rows": "total",
                "n_missing": f"total - present_{i}",
                "n_distinct": f"least(hll_sketch_estimate(sketch_{i}), present_{i})",
            }
        )
    return df.agg(*to_aliased_columns(aggs)).selectExpr(unpivot_records(records))
