"""Vectorizer parameter sweeps that scan the text once to fit all candidates and once to apply them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from lodgelex.errors import InvalidSettingError
from lodgelex.functions import vectors
from lodgelex.functions.sql import (
    to_select_exprs,
    literal,
    to_aliased_columns,
    unpivot_records,
)
from lodgelex.operators import joins, terms
from lodgelex.operators.tfidf import most_frequent_terms
from lodgelex.session import materialize_with_metrics
from lodgelex.settings import VectorizerSettings


@dataclass(frozen=True)
class Candidate:
    """A vectorizer configuration to fit on the term statistics matching the ``corpus`` predicate."""

    settings: VectorizerSettings
    corpus: str = "TRUE"

    @property
    def has_term(self) -> str:
        """SQL predicate matching this candidate's terms before pruning."""
        return f"({self.corpus} AND n_words BETWEEN 1 AND {self.settings.ngram_max})"

    @property
    def has_frequent_term(self) -> str:
        """SQL predicate matching this candidate's terms that meet ``min_df``."""
        return f"({self.has_term} AND df >= {self.settings.min_df})"


class FitSize(NamedTuple):
    """A candidate's document count and its term count at each stage of pruning."""

    n_documents: int
    n_terms: int
    n_frequent: int
    n_features: int


class VectorizerGrid:
    """Fitted vectorizers stored as one IDF table, with a row per term and a column per candidate."""

    def __init__(self, statistics: DataFrame, candidates: Sequence[Candidate]):
        self._settings = [candidate.settings for candidate in candidates]
        frequent_terms, self.sizes = _prune_terms(statistics, candidates)
        vocabularies, idf_aggs = [], {}
        for i, (candidate, size) in enumerate(zip(candidates, self.sizes, strict=True)):
            candidate_terms = frequent_terms.filter(candidate.has_frequent_term)
            top_terms = most_frequent_terms(
                candidate_terms, size.n_features, size.n_frequent
            )
            idf = vectors.idf("df", literal(size.n_documents))
            vocabularies.append(
                top_terms.selectExpr("term", f"{i} AS candidate", f"{idf} AS idf")
            )
            idf_aggs[f"idf_{i}"] = f"max(if(candidate = {i}, idf, 0D))"
        self._idf, metrics = materialize_with_metrics(
            reduce(DataFrame.union, vocabularies)
            .groupBy("term")
            .agg(*to_aliased_columns(idf_aggs)),
            n_bytes=joins.table_bytes_expr("term", numbers=len(idf_aggs)),
        )
        self._n_bytes = metrics["n_bytes"]

    def raw_weights(
        self, documents: DataFrame, column: str, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return a row per document and ``term``, for terms in any candidate's vocabulary.

        ``weight_<i>`` is the unnormalized weight for candidate i, or 0 if out of its vocabulary.
        """
        ngram_max = max(settings.ngram_max for settings in self._settings)
        term_counts = terms.document_term_counts(
            documents, column, keep_cols, ngram_max
        )
        weight_exprs = {
            f"weight_{i}": f"{'damped' if settings.sublinear_tf else 'tf'} * idf_{i}"
            for i, settings in enumerate(self._settings)
        }
        return (
            joins.lookup_join(term_counts, self._idf, ["term"], self._n_bytes)
            .selectExpr("*", f"{vectors.sublinear_weight('tf')} AS damped")
            .selectExpr(*keep_cols, "term", *to_select_exprs(weight_exprs))
        )


def _prune_terms(
    statistics: DataFrame, candidates: Sequence[Candidate]
) -> tuple[DataFrame, list[FitSize]]:
    """Materialize terms meeting the lowest ``min_df`` and get per-candidate counts in one pass."""
    metric_exprs = {}
    for i, candidate in enumerate(candidates):
        metric_exprs[f"documents_{i}"] = terms.corpus_size_expr(candidate.corpus)
        metric_exprs[f"terms_{i}"] = f"count_if({candidate.has_term})"
        metric_exprs[f"frequent_{i}"] = f"count_if({candidate.has_frequent_term})"
    frequent_terms, metrics = materialize_with_metrics(
        statistics.selectExpr("*", f"{terms.TERM_WORDS} AS n_words"),
        terms.is_frequent(min(candidate.settings.min_df for candidate in candidates)),
        **metric_exprs,
    )
    sizes = []
    for i, candidate in enumerate(candidates):
        counts = [metrics[f"{name}_{i}"] for name in ("documents", "terms", "frequent")]
        sizes.append(FitSize(*counts, candidate.settings.vocabulary_size(counts[-1])))
    return frequent_terms, sizes


def max_ngram_length(configs: Mapping[str, VectorizerSettings]) -> int:
    """Return the largest ``ngram_max`` across all configurations."""
    if not configs:
        raise InvalidSettingError("there are no vectorizer settings to compare")
    return max(settings.ngram_max for settings in configs.values())


def compare_vectorizers(
    documents: DataFrame,
    key: str,
    configs: Mapping[str, VectorizerSettings],
    column: str = "clean_review",
) -> DataFrame:
    """Return vocabulary sizes and TF-IDF matrix statistics for each named configuration."""
    grid = VectorizerGrid(
        terms.term_statistics(documents, column, max_ngram_length(configs)),
        [Candidate(settings) for settings in configs.values()],
    )
    document_aggs = {}
    corpus_aggs = {}
    summary_records = []
    for i, (name, size) in enumerate(zip(configs, grid.sizes, strict=True)):
        weight = f"weight_{i}"
        document_aggs[f"entries_{i}"] = f"count_if({weight} > 0)"
        document_aggs[f"sum_{i}"] = (
            f"try_divide(sum({weight}), sqrt(sum({weight} * {weight})))"
        )
        corpus_aggs[f"all_entries_{i}"] = f"coalesce(sum(entries_{i}), 0)"
        corpus_aggs[f"used_rows_{i}"] = f"count_if(entries_{i} > 0)"
        corpus_aggs[f"all_weights_{i}"] = f"coalesce(sum(sum_{i}), 0D)"
        summary_records.append(
            {
                "config_name": literal(name),
                "n_terms": literal(size.n_terms),
                "n_frequent": literal(size.n_frequent),
                "n_features": literal(size.n_features),
                "n_nonzero": f"all_entries_{i}",
                "n_zero_rows": f"{size.n_documents} - used_rows_{i}",
                "weight_sum": f"all_weights_{i}",
            }
        )
    document_stats = (
        grid.raw_weights(documents, column, [key])
        .groupBy(key)
        .agg(*to_aliased_columns(document_aggs))
    )
    return document_stats.agg(*to_aliased_columns(corpus_aggs)).selectExpr(
        unpivot_records(summary_records)
    )
