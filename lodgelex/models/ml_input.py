"""Input preparation and checks for iterative algorithms, which keep their model in memory."""

import logging

from pyspark.sql import DataFrame

from lodgelex.errors import NotConvergedError, TooLargeError
from lodgelex.functions.vectors import to_ml_vector
from lodgelex.operators.joins import can_broadcast
from lodgelex.session import materialize

logger = logging.getLogger(__name__)


def check_convergence(model_name: str, iterations: int, max_iterations: int) -> None:
    """Raise ``NotConvergedError`` if a fit took more than ``max_iterations``.

    MLlib does not report why it stopped, so callers allow one extra iteration to detect this.
    """
    if iterations > max_iterations:
        raise NotConvergedError(
            f"{model_name} did not converge in {max_iterations} iterations; raise that or the tolerance"
        )
    logger.info("%s converged in %d iterations", model_name, iterations)


def check_model_size(n_features: int, width: int) -> None:
    """Raise ``TooLargeError`` if a dense model is too large to broadcast on every iteration."""
    if not can_broadcast(8 * n_features * width):
        raise TooLargeError(
            f"a model of {n_features:,} x {width} numbers is too large for an iterative fit; "
            "cap the vocabulary, or use naive Bayes, which has no such limit"
        )


def ml_input(vectors: DataFrame, n_features: int, width: int) -> DataFrame:
    """Convert ``features`` to MLlib vectors for a model with ``width`` coefficients per term.

    The result is checkpointed to avoid re-tokenizing on later passes or after executor loss.
    """
    check_model_size(n_features, width)
    materialized = materialize(vectors.withColumn("features", to_ml_vector("features")))
    return materialized.withMetadata("features", {"ml_attr": {"num_attrs": n_features}})
