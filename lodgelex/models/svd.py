"""Truncated SVD of a tall sparse matrix using block Krylov iteration.

Each pass over the rows multiplies a block of vectors, so it takes about ten passes where a
single-vector solver needs a hundred (Musco and Musco, NeurIPS 2015). Input rows are never shuffled.
Only dense blocks with one row per term are transferred, and their size is checked.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgelex.errors import NotConvergedError
from lodgelex.functions.sql import to_aliased_columns
from lodgelex.models.ml_input import check_model_size

logger = logging.getLogger(__name__)

N_OVERSAMPLES = 14

# Keep only this many blocks of top components between passes to bound memory use.
RETAINED_BLOCKS = 2

# Components below this magnitude relative to the largest are treated as rounding noise.
_NOISE_THRESHOLD = 1e-10


class Decomposition(NamedTuple):
    """Descending singular values, with unit right singular vectors as columns of ``directions``."""

    singular_values: np.ndarray
    directions: np.ndarray


def truncated_svd(
    vectors: DataFrame,
    n_features: int,
    n_components: int,
    tolerance: float = 0.02,
    random_state: int = 42,
    max_passes: int = 30,
) -> Decomposition:
    """Decompose the uncentered ``features`` matrix, which should be stored or materialized.

    Iteration stops when every component's residual is at most ``tolerance`` times its squared
    singular value, which bounds that value's relative error by ``tolerance / 2``. A lower-rank
    matrix yields fewer components. Raises ``NotConvergedError`` if ``max_passes`` is not enough.
    """
    if not n_features:
        return Decomposition(np.zeros(0), np.zeros((0, 0)))
    block_size = min(n_components + N_OVERSAMPLES, n_features)
    check_model_size(n_features, block_size)
    basis = gram_basis = np.zeros((n_features, 0))
    initial_block = np.random.default_rng(random_state).normal(
        size=(n_features, block_size)
    )
    block = _orthonormalize_block(initial_block, basis)

    for n_passes in range(1, max_passes + 1):
        gram_block = _gram_product(vectors, block)
        basis = np.hstack([basis, block])
        gram_basis = np.hstack([gram_basis, gram_block])
        projected = basis.T @ gram_basis
        eigenvalues, eigenvectors = _top_eigenpairs(projected, n_components)
        components = basis @ eigenvectors
        residuals = np.linalg.norm(
            gram_basis @ eigenvectors - components * eigenvalues, axis=0
        )
        if np.all(residuals <= tolerance * eigenvalues):
            logger.info("the decomposition converged in %d passes", n_passes)
            break
        block = _orthonormalize_block(gram_block, basis)
        if not block.size:
            break
        _, restart_vectors = _top_eigenpairs(projected, RETAINED_BLOCKS * block_size)
        basis = basis @ restart_vectors
        gram_basis = gram_basis @ restart_vectors
    else:
        raise NotConvergedError(
            f"the decomposition did not converge in {max_passes} passes"
        )

    max_abs_rows = np.abs(components).argmax(axis=0)
    signs = np.sign(components[max_abs_rows, np.arange(len(eigenvalues))])
    return Decomposition(np.sqrt(eigenvalues), components * signs)


def _top_eigenpairs(
    symmetric_matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` top eigenvalues above the noise threshold, with their eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    top_indices = np.flatnonzero(eigenvalues > _NOISE_THRESHOLD * eigenvalues[-1])[
        ::-1
    ][:k]
    return eigenvalues[top_indices], eigenvectors[:, top_indices]


def _orthonormalize_block(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``block`` against the orthonormal ``basis``, dropping dependent directions."""
    threshold = _NOISE_THRESHOLD * np.linalg.norm(block)
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    left_vectors, singular_values, _ = np.linalg.svd(block, full_matrices=False)
    return left_vectors[:, singular_values > threshold]


def _gram_product(vectors: DataFrame, block: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ block`` for feature matrix ``A`` by summing per-partition products."""
    n_features, block_size = block.shape
    columns = [f"direction_{k}" for k in range(block_size)]
    broadcast_block = vectors.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(block.T)
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros((block_size, n_features))
        for batch in batches:
            lengths = batch["indices"].value_lengths().to_numpy()
            starts = np.cumsum(lengths) - lengths
            term_indices = batch["indices"].flatten().to_numpy().astype(np.intp)
            weights = batch["values"].flatten().to_numpy()
            scratch = np.empty_like(weights)
            for total, basis_vector in zip(product, broadcast_block.value, strict=True):
                np.multiply(
                    basis_vector.take(term_indices, out=scratch, mode="clip"),
                    weights,
                    out=scratch,
                )
                coordinates = np.add.reduceat(scratch, starts)
                np.multiply(coordinates.repeat(lengths), weights, out=scratch)
                total += np.bincount(term_indices, scratch, n_features)
        nonzero_terms = np.flatnonzero(product.any(axis=0))
        yield pa.record_batch(
            [nonzero_terms, *product[:, nonzero_terms]], ["term_index", *columns]
        )

    schema = ", ".join(
        ["term_index bigint", *(f"{column} double" for column in columns)]
    )
    try:
        sums = (
            vectors.selectExpr("features.indices", "features.values")
            .filter("size(indices) > 0")
            .mapInArrow(multiply_partition, schema)
            .groupBy("term_index")
            .agg(*to_aliased_columns({column: f"sum({column})" for column in columns}))
            .toArrow()
        )
    finally:
        broadcast_block.destroy()
    result = np.zeros_like(block)
    result[sums["term_index"].to_numpy()] = np.column_stack(
        [sums[column] for column in columns]
    )
    return result
