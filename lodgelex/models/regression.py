"""Logistic and least-squares regression on TF-IDF vectors, fitted by MLlib's distributed L-BFGS."""

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, stddev_pop

from lodgelex.errors import TooLittleDataError
from lodgelex.functions import labels
from lodgelex.functions.sql import literal, literals
from lodgelex.models.linear import LinearModel, TermMatrix
from lodgelex.models.ml_input import check_convergence, ml_input
from lodgelex.schema import MAX_SCORE, MIN_SCORE, SCORE


def fit_logistic(
    vectors: DataFrame,
    class_sizes: dict[str, int],
    n_features: int,
    penalty: float = 1e-4,
    tolerance: float = 3e-3,
    max_iterations: int = 500,
) -> LinearModel:
    """Fit multinomial logistic regression with L2 regularization.

    The loss is the mean softmax cross-entropy plus ``penalty / 2`` times the squared coefficients.
    ``vectors`` must have ``features`` and ``sentiment``; classes not in ``class_sizes`` are
    ignored. Raises ``NotConvergedError`` if the fit does not converge within ``max_iterations``.
    """
    spark = vectors.sparkSession
    if len(class_sizes) == 1 or not n_features:
        log_priors = [
            math.log(size / sum(class_sizes.values())) for size in class_sizes.values()
        ]
        zero_matrix = TermMatrix.from_array(
            spark, np.zeros((n_features, len(class_sizes)))
        )
        return LinearModel(zero_matrix, list(class_sizes), log_priors)

    label_expr = (
        f"array_position(array({literals(class_sizes)}), sentiment) - 1D AS label"
    )
    examples = vectors.filter(f"sentiment IN ({literals(class_sizes)})").selectExpr(
        "features", label_expr
    )
    model = LogisticRegression(
        family="multinomial",
        regParam=penalty,
        standardization=False,
        tol=tolerance,
        maxIter=max_iterations + 1,
    ).fit(ml_input(examples, n_features, len(class_sizes)))
    check_convergence(
        "logistic regression", model.summary.totalIterations, max_iterations
    )
    matrix = TermMatrix.from_array(spark, model.coefficientMatrix.toArray().T)
    return LinearModel(
        matrix, list(class_sizes), model.interceptVector.toArray().tolist()
    )


def fit_score_model(
    vectors: DataFrame,
    n_features: int,
    alpha: float = 3.0,
    tolerance: float = 1e-3,
    max_iterations: int = 500,
) -> LinearModel:
    """Fit a ridge regression of the valid scores on ``features``.

    The L2 penalty ``alpha`` is relative to the sum of squared errors, so its effect shrinks with
    more reviews. Raises ``NotConvergedError`` if the fit does not converge in ``max_iterations``.
    """
    examples = vectors.selectExpr(
        "features", f"{labels.valid_score(SCORE)} AS label"
    ).dropna(subset="label")
    n_rows, mean, stddev = examples.agg(
        count("*"), avg("label"), stddev_pop("label")
    ).first()
    if not n_rows:
        raise TooLittleDataError("there is no valid score to learn from")
    coefficients = np.zeros(n_features)
    intercept = mean
    if stddev and n_features:
        # Rescale alpha: MLlib divides the penalty by the label stddev and uses the mean error.
        model = LinearRegression(
            regParam=alpha * stddev / n_rows,
            standardization=False,
            solver="l-bfgs",
            tol=tolerance,
            maxIter=max_iterations + 1,
        ).fit(ml_input(examples, n_features, 1))
        check_convergence(
            "score regression", model.summary.totalIterations, max_iterations
        )
        coefficients = model.coefficients.toArray()
        intercept = model.intercept
    matrix = TermMatrix.from_array(vectors.sparkSession, coefficients[:, np.newaxis])
    return LinearModel(matrix, [SCORE], [intercept])


def predict_scores(
    model: LinearModel, weights: DataFrame, keep_cols: list[str]
) -> DataFrame:
    """Return ``keep_cols`` and ``predicted_score``, clipped to the valid score range."""
    clipped_score = (
        f"least(greatest(scores[0], {literal(MIN_SCORE)}), {literal(MAX_SCORE)})"
    )
    return model.score(weights, keep_cols).selectExpr(
        *keep_cols, f"{clipped_score} AS predicted_score"
    )
