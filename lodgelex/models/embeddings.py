"""Dense review embeddings trained on the review corpus.

Words that occur in similar contexts get similar vectors: the square roots of their co-occurrence
counts are scaled as in canonical correlation analysis and factorized (Stratos, Collins and Hsu, ACL
2015). A review embedding is the TF-IDF weighted sum of its word vectors, so two reviews can be
similar without sharing a word. The text is scanned three times. The iterative step uses only the
co-occurrence matrix, whose size is bounded by the vocabulary limit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lodgelex.functions import text, vectors
from lodgelex.functions.sql import to_aliased_columns
from lodgelex.models.linear import TermMatrix
from lodgelex.models.ml_input import check_model_size
from lodgelex.models.svd import truncated_svd
from lodgelex.operators import joins
from lodgelex.operators.tfidf import TfidfModel, fit_tfidf
from lodgelex.session import materialize, materialize_with_metrics
from lodgelex.settings import VectorizerSettings

# Only the subspace matters here, not the individual singular vectors, so a loose tolerance is fine.
SVD_TOLERANCE = 0.3

# Approximate number of word pairs a task buffers before emitting partial counts.
POOL_PAIRS = 4 << 20


@dataclass(frozen=True)
class EmbeddingModel:
    """A unigram vocabulary and its word vectors."""

    words: TfidfModel
    word_vectors: TermMatrix

    def embed(self, reviews: DataFrame, key: str) -> DataFrame:
        """Return each review's L2-normalized ``embedding``, or zeros if it has no known words."""
        projected = self.word_vectors.project(
            self.words.transform(reviews), key, "sums"
        )
        return projected.selectExpr(key, f"{vectors.l2_normalize('sums')} AS embedding")


def fit_embeddings(
    reviews: DataFrame,
    n_dimensions: int = 64,
    window: int = 5,
    max_words: int = 20_000,
    min_df: int = 5,
) -> EmbeddingModel:
    """Fit word vectors on co-occurrences within ``window`` words in ``clean_review``."""
    tfidf = fit_tfidf(
        reviews, VectorizerSettings(max_words, min_df, ngram_max=1)
    ).require_terms()
    check_model_size(tfidf.n_features, n_dimensions)
    associations = materialize(
        _build_association_vectors(_count_cooccurrences(reviews, tfidf, window), tfidf)
    )
    singular_values, components = truncated_svd(
        associations, tfidf.n_features, n_dimensions, SVD_TOLERANCE
    )
    word_vectors = _normalize_rows(components * np.sqrt(singular_values))
    return EmbeddingModel(
        tfidf, TermMatrix.from_array(reviews.sparkSession, word_vectors)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows, zeroing any that are only rounding noise (words with no neighbours)."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 1e-9)


def _count_cooccurrences(
    reviews: DataFrame, words: TfidfModel, window: int
) -> DataFrame:
    """Return the symmetric co-occurrence count ``n`` per vocabulary ``word`` and ``neighbour``."""
    n_words = words.n_features
    vocabulary = words.vocabulary.select("term_index", "term").toArrow()
    terms = vocabulary.sort_by("term_index")["term"].combine_chunks()
    broadcast_terms = reviews.sparkSession.sparkContext.broadcast(terms)

    def aggregate_pairs(pair_ids: list[np.ndarray]) -> pa.RecordBatch:
        unique_ids, counts = np.unique(np.concatenate(pair_ids), return_counts=True)
        index_columns = (
            indices.astype(np.int32) for indices in np.divmod(unique_ids, n_words)
        )
        return pa.record_batch([*index_columns, counts], ["first", "second", "count"])

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pair_ids = []
        for batch in batches:
            row_indices = batch["words"].value_parent_indices().to_numpy()
            matches = pc.index_in(
                batch["words"].flatten(), value_set=broadcast_terms.value
            )
            term_indices = matches.fill_null(-1).to_numpy().astype(np.int64)
            in_vocab = term_indices >= 0
            for offset in range(1, window + 1):
                is_pair = (
                    (row_indices[:-offset] == row_indices[offset:])
                    & in_vocab[:-offset]
                    & in_vocab[offset:]
                )
                pair_ids.append(
                    (term_indices[:-offset] * n_words + term_indices[offset:])[is_pair]
                )
                if sum(map(len, pair_ids)) >= POOL_PAIRS:
                    yield aggregate_pairs(pair_ids)
                    pair_ids = []
        if pair_ids:
            yield aggregate_pairs(pair_ids)

    pairs = reviews.selectExpr(f"{text.words('clean_review')} AS words").mapInArrow(
        count_partition_pairs, "first int, second int, count bigint"
    )
    return (
        pairs.selectExpr(
            "stack(2, first, second, second, first) AS (word, neighbour)", "count"
        )
        .groupBy("word", "neighbour")
        .agg(*to_aliased_columns({"n": "double(sum(count))"}))
    )


def _build_association_vectors(
    cooccurrences: DataFrame, words: TfidfModel
) -> DataFrame:
    """Build a sparse ``features`` vector of association scores for each word."""
    counts, metrics = materialize_with_metrics(
        cooccurrences, n_bytes=joins.table_bytes_expr()
    )
    totals = counts.groupBy("word").sum("n")
    for join_key in ("word", "neighbour"):
        counts = joins.lookup_join(
            counts,
            totals.toDF(join_key, f"{join_key}_total"),
            [join_key],
            words.n_bytes,
        )
    entry_expr = (
        "struct(neighbour, sqrt(n / sqrt(word_total * neighbour_total)) AS association)"
    )
    vector_expr = vectors.sparse_vector(
        words.n_features, "entries.neighbour", "entries.association"
    )
    return (
        joins.repartition_by_key(counts, "word", metrics["n_bytes"])
        .groupBy("word")
        .agg(
            *to_aliased_columns({"entries": f"sort_array(collect_list({entry_expr}))"})
        )
        .selectExpr(f"{vector_expr} AS features")
    )
