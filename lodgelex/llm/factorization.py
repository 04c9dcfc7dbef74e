"""A second-order factorization machine (Rendle, 2010) over binary term-presence features."""

from dataclasses import dataclass

import numpy as np

from lodgelex.llm.words import Ragged, concat_ranges

BATCH_ROWS = 256
LEARNING_RATE = 0.05


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with per-term weights and pairwise interactions (dot products of factor columns)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, terms: Ragged) -> np.ndarray:
        """Compute logits from each document's distinct term ids, in time linear in their count."""
        return self.logits_and_sums(terms)[0]

    def logits_and_sums(self, terms: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and the sum of each factor over each document's terms."""
        doc_indices = terms.owners
        n_rows = len(terms.counts)
        adjusted_weights = self.weights - 0.5 * (self.factors**2).sum(axis=0)
        term_params = (adjusted_weights, *self.factors)
        sums = np.array(
            [np.bincount(doc_indices, row[terms.values], n_rows) for row in term_params]
        )
        return self.bias + sums[0] + 0.5 * (sums[1:] ** 2).sum(axis=0), sums[1:]


def fit_factorization_machine(
    terms: Ragged,
    labels: np.ndarray,
    prior_weights: np.ndarray,
    rank: int,
    steps: int,
    l2_penalty: float,
    l1_penalty: float,
    seed: int,
) -> FactorizationMachine:
    """Minimize logistic loss with Adam, decaying the learning rate to 0 over ``steps`` mini-batches.

    ``terms`` lists each document's term ids. Weights are regularized towards ``prior_weights`` and
    factors towards 0. The ridge ``l2_penalty`` applies per occurrence, and a lasso penalty holds a
    term at its prior unless its gradient exceeds ``l1_penalty`` times the level expected by chance.
    Otherwise, small noise on thousands of common words would accumulate in long documents. The
    lasso is warmed up gradually, since factors initialized near 0 have no gradient to counteract it.
    """
    rng = np.random.default_rng(seed)
    n_rows = len(labels)
    n_terms = len(prior_weights)
    offsets = terms.offsets
    n_positive = labels.sum()
    bias = np.array(np.log((n_positive + 0.1) / (n_rows - n_positive + 0.9)))
    if n_positive in (0, n_rows):
        return FactorizationMachine(
            float(bias), np.zeros(n_terms), np.zeros((rank, n_terms))
        )

    doc_freqs = np.bincount(terms.values, minlength=n_terms) / n_rows
    ridge = l2_penalty * doc_freqs
    noise = labels.std() * np.sqrt(doc_freqs / n_rows)
    weights = prior_weights.astype(float)
    factors = rng.normal(0, 0.01, (rank, n_terms))
    parameters = (bias, weights, factors)
    first_moments, second_moments = (
        [np.zeros_like(p) for p in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        rows = rng.integers(n_rows, size=BATCH_ROWS)
        term_ids = terms.values[
            concat_ranges(offsets[rows], terms.counts[rows])
        ].astype(np.intp)
        batch = Ragged(term_ids, terms.counts[rows])
        logits, sums = FactorizationMachine(
            float(bias), weights, factors
        ).logits_and_sums(batch)
        errors = (sigmoid(logits) - labels[rows]) / BATCH_ROWS
        term_grads = np.array(
            [
                np.bincount(term_ids, row_grads.repeat(batch.counts), n_terms)
                for row_grads in (errors, *errors * sums)
            ]
        )
        lasso = l1_penalty * noise * min(2 * step / steps, 1) ** 2
        weight_deltas = weights - prior_weights
        factor_norms = np.sqrt((factors**2).sum(axis=0) + 1e-8)
        gradients = (
            errors.sum(),
            term_grads[0] + ridge * weight_deltas + lasso * np.sign(weight_deltas),
            term_grads[1:] + (ridge + lasso / factor_norms - term_grads[0]) * factors,
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 + 1e-8 - v)
            parameter -= step_size * m / np.sqrt(v)
    return FactorizationMachine(float(bias), weights, factors)
