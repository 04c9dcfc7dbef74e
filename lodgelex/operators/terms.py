"""Term extraction from a text column, with per-document and corpus-level counts.

This module always explodes computed arrays with the ``_outer`` generators. For the non-outer ones
Spark infers a non-empty filter, and pushing it down tokenizes every text two more times.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from lodgelex.functions import text
from lodgelex.functions.sql import to_select_exprs, to_aliased_columns, unpivot_records
from lodgelex.operators.term_batches import (
    partial_phrase_statistics,
    partial_statistics,
)

# Sentinel term counted once per document, so its ``df`` equals the corpus size. This lets
# statistics be stored, added and subtracted without a separate document count.
EMPTY_TERM = "''"

# SQL expression for the number of words in ``term``.
TERM_WORDS = text.token_count("term")


def with_terms(
    documents: DataFrame, column: str, ngram_max: int, output_col: str
) -> DataFrame:
    """Add an array of all terms in the text ``column``, including duplicates."""
    return documents.selectExpr("*", f"{text.words(column)} AS _words").selectExpr(
        "* EXCEPT (_words)", f"{text.terms('_words', ngram_max)} AS {output_col}"
    )


def term_occurrences(
    documents: DataFrame, column: str, keep_cols: Sequence[str], ngram_max: int = 2
) -> DataFrame:
    """Return a row per ``term`` occurrence, with its ``n_words`` and start position ``word_no``."""
    word_exprs = [f"get(words, word_no + {offset})" for offset in range(ngram_max)]
    ngram_records = (
        {
            "n_words": f"{n}L",
            "word_no": "bigint(word_no)",
            "term": _concat_words(word_exprs[:n]),
        }
        for n in range(1, ngram_max + 1)
    )
    return (
        documents.selectExpr(*keep_cols, f"{text.words(column)} AS words")
        .selectExpr(*keep_cols, "words", "posexplode_outer(words) AS (word_no, word)")
        .selectExpr(*keep_cols, unpivot_records(ngram_records))
        .filter("term IS NOT NULL")
    )


def document_term_counts(
    documents: DataFrame, column: str, keep_cols: Sequence[str], ngram_max: int = 2
) -> DataFrame:
    """Return a row per document and distinct ``term``, with its term frequency ``tf``.

    Counts are computed by run-length encoding each document's sorted terms, which avoids a shuffle.
    """
    run_ends = "transform(terms, (term, i) -> if(term <=> get(terms, i + 1), -1, i))"
    return (
        with_terms(documents, column, ngram_max, "_terms")
        .selectExpr(*keep_cols, "sort_array(_terms) AS terms")
        .selectExpr("*", f"array_remove({run_ends}, -1) AS ends")
        .selectExpr("*", "posexplode_outer(ends) AS (run, last)")
        .filter("last IS NOT NULL")
        .selectExpr(
            *keep_cols,
            "terms[last] AS term",
            "last - coalesce(get(ends, run - 1), -1L) AS tf",
        )
    )


def term_statistics(
    documents: DataFrame,
    column: str,
    ngram_max: int = 2,
    by: Sequence[str] = (),
    copies: str = "1L",
) -> DataFrame:
    """Compute the document frequency ``df`` and collection frequency ``cf`` of each ``term``.

    The result includes the empty term. Documents are weighted by ``copies``, which may be negative.
    Without grouping columns, counts are pre-aggregated on Arrow batches and then summed by Spark.
    """
    if not by:
        input_exprs = {
            "text": text.to_space_delimited_words(column),
            "copies": f"bigint({copies})",
        }
        partial_counts = documents.selectExpr(*to_select_exprs(input_exprs)).mapInArrow(
            partial(partial_statistics, ngram_max=ngram_max),
            "term string, df bigint, cf bigint",
        )
        return sum_statistics(partial_counts)
    tokenized = documents.selectExpr(
        *by, f"{copies} AS copies", f"{text.words(column)} AS words"
    )
    return word_run_statistics(tokenized, ngram_max, by)


def phrase_statistics(
    documents: DataFrame, column: str, ngram_max: int, words: pa.Array
) -> DataFrame:
    """Compute ``term_statistics`` for the empty term and multi-word phrases made only of ``words``.

    Most phrases are rare, so map-side aggregation would need a hash table that grows with the
    task's input. Per-slice counts are shuffled directly; a common phrase adds one row per slice.
    """
    texts = documents.selectExpr(
        f"{text.to_space_delimited_words(column)} AS text", "1L AS copies"
    )
    partial_counts = texts.mapInArrow(
        partial(partial_phrase_statistics, ngram_max=ngram_max, words=words),
        "term string, df bigint, cf bigint",
    )
    return sum_statistics(partial_counts.repartition("term"))


def word_run_statistics(
    documents: DataFrame, ngram_max: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``term_statistics`` for tokenized documents with ``words`` and ``copies`` columns.

    Only the longest n-gram starting at each word is emitted. Shorter n-grams are prefixes of those
    and are rolled up from the aggregate (Berberich and Bedathur, EDBT 2013). Sorting a document's
    n-grams identifies each prefix's first occurrence, so ``df`` is a plain sum with map-side
    aggregation: no document IDs are shuffled, and a common term produces one row per task.
    """
    lengths = range(ngram_max + 1)
    word_cols = [f"word_{pos}" for pos in range(ngram_max)]
    shifted_words = ", ".join(
        f"slice(words, {pos + 1}, size(words))" for pos in range(ngram_max)
    )
    prefix_changed = ["coalesce(i, 0) = 0"]
    prefix_changed += [
        f"NOT run.`{pos}` <=> get(runs, i - 1).`{pos}`" for pos in range(ngram_max)
    ]
    df_exprs = {
        f"df_{n}": f"if({' OR '.join(prefix_changed[: n + 1])}, copies, 0)"
        for n in lengths
    }
    ngram_counts = (
        documents.selectExpr(
            *by, "copies", f"sort_array(arrays_zip({shifted_words})) AS runs"
        )
        .selectExpr("*", "posexplode_outer(runs) AS (i, run)")
        .selectExpr(
            *by,
            *(f"run.`{pos}` AS {word_col}" for pos, word_col in enumerate(word_cols)),
            *to_select_exprs(df_exprs),
            "copies AS cf",
        )
        .groupBy(*by, *word_cols)
        .agg(*to_aliased_columns({name: f"sum({name})" for name in (*df_exprs, "cf")}))
    )
    prefixes = (
        {
            "term": _concat_words(word_cols[:n]),
            "df": f"df_{n}",
            "cf": "cf" if n else "df_0",
        }
        for n in lengths
    )
    return sum_statistics(
        ngram_counts.selectExpr(*by, unpivot_records(prefixes)).filter(
            "term IS NOT NULL"
        ),
        by,
    )


def sum_statistics(statistics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``df`` and ``cf`` per term, for example to merge the statistics of several corpora."""
    return statistics.groupBy(*by, "term").agg(
        *to_aliased_columns({"df": "sum(df)", "cf": "sum(cf)"})
    )


def is_frequent(min_df: int) -> str:
    """Return a SQL predicate matching non-empty terms found in at least ``min_df`` documents."""
    return f"(term <> {EMPTY_TERM} AND df >= {max(min_df, 1)})"


def corpus_size_expr(corpus_filter: str = "TRUE") -> str:
    """Return a SQL aggregate for the document count of the statistics matching ``corpus_filter``."""
    return f"coalesce(max(if({corpus_filter} AND term = {EMPTY_TERM}, df, NULL)), 0)"


def _concat_words(words: Sequence[str]) -> str:
    """Return a SQL expression joining ``words`` with spaces, which is null if any word is null."""
    return " || ' ' || ".join(words) or EMPTY_TERM
