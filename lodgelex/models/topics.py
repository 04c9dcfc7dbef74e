"""Topic modelling of reviews using latent Dirichlet allocation (LDA) on word counts."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from lodgelex.functions.sql import literal, to_aliased_columns, unpivot_records
from lodgelex.models.ml_input import check_model_size
from lodgelex.operators.tfidf import fit_tfidf
from lodgelex.session import materialize
from lodgelex.settings import VectorizerSettings

# Pickle by value: tasks call the helpers below, and executors may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Exponent of the learning rate's power-law decay over passes.
LEARNING_DECAY = 0.51

# A review's mixture has converged when the mean absolute change in topic counts is at most this.
MIXTURE_TOLERANCE = 1e-3

# Approximate number of term-topic pairs that a task buffers, and that it processes per block.
POOL_CELLS = 16 << 20
BLOCK_CELLS = 1 << 20

# Smallest relative tolerance achievable for a count in single precision.
_ROUNDING_TOLERANCE = 1e-5
_EPSILON = 1e-30

# Extrapolation may not converge, so eventually fall back to plain updates, which always do.
_MAX_EXTRAPOLATION_ROUNDS = 100
_MAX_EXTRAPOLATION_STEP = 8


class Topics(NamedTuple):
    """The ``top_words`` of each ``topic_no``, and each review's topic proportions (``shares``)."""

    descriptions: DataFrame
    mixtures: DataFrame


def discover_topics(
    reviews: DataFrame,
    key: str,
    n_topics: int = 10,
    n_words: int = 8,
    settings: VectorizerSettings = VectorizerSettings(ngram_max=1),
    n_passes: int = 20,
    random_state: int = 42,
) -> Topics:
    """Fit topics on ``clean_review`` and infer each review's topic mixture.

    Runs ``n_passes`` full passes of variational Bayes (Hoffman, Blei and Bach, NeurIPS 2010).
    Mixtures are inferred per partition, and Spark sums the expected counts for each term. The
    vocabulary is controlled only by ``settings``. Reviews with no vocabulary terms get a uniform
    mixture.
    """
    tfidf = fit_tfidf(reviews, settings).require_terms()
    check_model_size(tfidf.n_features, n_topics)
    count_vectors = tfidf.count(tfidf.spread(reviews))
    counts = materialize(
        count_vectors.selectExpr(key, "features.indices", "features.values")
    )
    topic_weights = np.random.default_rng(random_state).gamma(
        100, 0.01, (tfidf.n_features, n_topics)
    )
    for pass_no in range(1, n_passes + 1):
        estimate = 1 / n_topics + _compute_expected_counts(
            counts, _compute_affinities(topic_weights)
        )
        topic_weights += (1 + pass_no) ** -LEARNING_DECAY * (estimate - topic_weights)

    records = (
        {
            "topic_no": literal(topic),
            "place": literal(rank),
            "term_index": literal(term_index),
        }
        for topic, ranking in enumerate(_rank_terms(topic_weights))
        for rank, term_index in enumerate(ranking[:n_words].tolist())
    )
    top_terms = reviews.sparkSession.sql(f"SELECT {unpivot_records(records)}")
    top_words_expr = (
        "array_join(sort_array(collect_list(struct(place, term))).term, ', ')"
    )
    return Topics(
        tfidf.with_term(top_terms)
        .groupBy("topic_no")
        .agg(*to_aliased_columns({"top_words": top_words_expr})),
        _infer_topic_mixtures(counts, _compute_affinities(topic_weights)),
    )


def _compute_expected_counts(counts: DataFrame, affinities: np.ndarray) -> np.ndarray:
    """Compute the expected count of each term in each topic over all reviews (the E-step)."""
    n_topics, n_features = affinities.shape
    columns = [f"topic_{k}" for k in range(n_topics)]
    broadcast_affinities = counts.sparkSession.sparkContext.broadcast(affinities)

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_topics, n_features))
        for batch in _coalesce_batches(batches, n_topics):
            for _, term_indices, term_counts in _iter_padded_blocks(batch, n_topics):
                weights = broadcast_affinities.value.take(term_indices, axis=1)
                weights *= _exp_digamma(_infer_topic_counts(weights, term_counts))[
                    :, np.newaxis
                ]
                weights *= term_counts / (weights.sum(axis=0) + _EPSILON)
                for total, expected_counts in zip(totals, weights, strict=True):
                    total += np.bincount(
                        term_indices.ravel(), expected_counts.ravel(), n_features
                    )
        nonzero_terms = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [nonzero_terms, *totals[:, nonzero_terms]], ["term_index", *columns]
        )

    schema = ", ".join(
        ["term_index bigint", *(f"{column} double" for column in columns)]
    )
    try:
        sums = (
            counts.select("indices", "values")
            .mapInArrow(compute_partition_counts, schema)
            .groupBy("term_index")
            .agg(*to_aliased_columns({column: f"sum({column})" for column in columns}))
            .toArrow()
        )
    finally:
        broadcast_affinities.destroy()
    result = np.zeros((n_features, n_topics))
    result[sums["term_index"].to_numpy()] = np.column_stack(
        [sums[column] for column in columns]
    )
    return result


def _infer_topic_mixtures(counts: DataFrame, affinities: np.ndarray) -> DataFrame:
    """Return each review's key (the first column of ``counts``) and topic ``shares``."""
    n_topics = len(affinities)
    key_field = counts.schema[0]
    broadcast_affinities = counts.sparkSession.sparkContext.broadcast(affinities)

    def infer_partition_mixtures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, n_topics):
            mixtures = np.ones((len(batch), n_topics))
            for rows, term_indices, term_counts in _iter_padded_blocks(batch, n_topics):
                mixtures[rows] = _infer_topic_counts(
                    broadcast_affinities.value.take(term_indices, axis=1), term_counts
                ).T
            mixtures /= mixtures.sum(axis=1, keepdims=True)
            offsets = n_topics * np.arange(len(batch) + 1, dtype=np.int32)
            list_array = pa.ListArray.from_arrays(offsets, mixtures.ravel())
            yield pa.record_batch(
                [batch.column(0), list_array], [key_field.name, "shares"]
            )

    schema = StructType([key_field]).add("shares", ArrayType(DoubleType()))
    return counts.mapInArrow(infer_partition_mixtures, schema)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_topics: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches to about ``POOL_CELLS`` so that each length bucket has many reviews."""
    buffer, n_cells = [], 0
    for batch in batches:
        buffer.append(batch)
        n_cells += n_topics * (len(batch) + len(batch["indices"].flatten()))
        if n_cells >= POOL_CELLS:
            yield pa.concat_batches(buffer)
            buffer, n_cells = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_padded_blocks(
    batch: pa.RecordBatch, n_topics: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, term indices and counts for blocks of reviews bucketed by length.

    Each review is one column, with its counts zero-padded to the longest review in the bucket.
    """
    lengths = batch["indices"].value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    term_indices = batch["indices"].flatten().to_numpy().astype(np.intp)
    term_counts = batch["values"].flatten().to_numpy().astype(np.float32)
    buckets = np.ceil(2 * np.log2(1 + lengths))
    for bucket in np.unique(buckets[lengths > 0]):
        bucket_rows = np.flatnonzero(buckets == bucket)
        positions = np.arange(lengths[bucket_rows].max())[:, np.newaxis]
        n_blocks = min(
            1 + len(bucket_rows) * len(positions) * n_topics // BLOCK_CELLS,
            len(bucket_rows),
        )
        for rows in np.array_split(bucket_rows, n_blocks):
            valid_mask = positions < lengths[rows]
            flat_indices = starts[rows] + positions * valid_mask
            yield rows, term_indices[flat_indices], term_counts[
                flat_indices
            ] * valid_mask


def _infer_topic_counts(affinities: np.ndarray, term_counts: np.ndarray) -> np.ndarray:
    """Infer each review's word count per topic, including the prior, iterating to convergence.

    ``affinities`` is indexed by (topic, position, review), ``term_counts`` by (position, review).
    Extrapolating every two updates (SQUAREM; Varadhan and Roland, 2008) saves most iterations.
    """
    n_topics, _, n_reviews = affinities.shape
    result = np.empty((n_topics, n_reviews), np.float32)
    topic_counts, active = _update_topic_counts(
        np.ones_like(result), affinities, term_counts
    ), np.arange(n_reviews)
    tolerance = np.maximum(
        n_topics * MIXTURE_TOLERANCE, _ROUNDING_TOLERANCE * term_counts.sum(axis=0)
    )
    n_rounds = 0
    while len(active):
        update1 = _update_topic_counts(topic_counts, affinities, term_counts)
        update2 = _update_topic_counts(update1, affinities, term_counts)
        n_rounds += 1
        topic_counts = (
            _extrapolate_topic_counts(topic_counts, update1, update2)
            if n_rounds <= _MAX_EXTRAPOLATION_ROUNDS
            else update2
        )
        unconverged = np.abs(update2 - update1).sum(axis=0) > tolerance
        if 2 * np.count_nonzero(unconverged) <= len(active):
            result[:, active] = update2
            affinities, term_counts, topic_counts, tolerance, active = (
                array.compress(unconverged, axis=-1)
                for array in (affinities, term_counts, topic_counts, tolerance, active)
            )
    return result


def _update_topic_counts(
    words: np.ndarray, affinities: np.ndarray, term_counts: np.ndarray
) -> np.ndarray:
    mixture_weights = _exp_digamma(words)
    scale = term_counts / (
        np.einsum("kpr,kr->pr", affinities, mixture_weights) + _EPSILON
    )
    return 1 / len(words) + mixture_weights * np.einsum("kpr,pr->kr", affinities, scale)


def _extrapolate_topic_counts(
    words: np.ndarray, update1: np.ndarray, update2: np.ndarray
) -> np.ndarray:
    first_diff = update1 - words
    second_diff = update2 - update1 - first_diff
    step_size = np.sqrt(
        (first_diff * first_diff).sum(axis=0)
        / ((second_diff * second_diff).sum(axis=0) + 1e-12)
    )
    step_size = step_size.clip(1, _MAX_EXTRAPOLATION_STEP)
    return np.maximum(
        words + step_size * (2 * first_diff + step_size * second_diff),
        (update2 / 2).clip(1 / len(words)),
    )


def _compute_affinities(topic_weights: np.ndarray) -> np.ndarray:
    """Compute exp(E[log p(term)]) with one row per topic, scaled so each term's maximum is 1."""
    exp_log_probs = _exp_digamma(topic_weights) / _exp_digamma(
        topic_weights.sum(axis=0)
    )
    return np.ascontiguousarray(exp_log_probs.T / exp_log_probs.max(axis=1), np.float32)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to five digits.

    Evaluates the asymptotic series at x + 3, then applies the digamma recurrence to get back to x.
    """
    z = x + 2.5
    series = z + (1 / 24 - 37 / 5760 / (z * z)) / z
    return series * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))


def _rank_terms(topic_weights: np.ndarray) -> np.ndarray:
    """Rank each topic's terms by term score (Blei and Lafferty, 2009).

    ``topic_weights`` has one row per term. The score combines a term's probability in the topic
    with how much likelier it is there than in other topics. This downweights words frequent in all
    topics, such as "the", while a common but topical word such as "room" still ranks highly.
    """
    log_probs = np.log(topic_weights / topic_weights.sum(axis=0))
    scores = np.exp(log_probs) * (log_probs - log_probs.mean(axis=1, keepdims=True))
    return np.argsort(-scores.T, axis=1, kind="stable")
