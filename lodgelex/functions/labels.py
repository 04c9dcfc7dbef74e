"""Expressions for sentiment labelling and review score validation."""

import math

from lodgelex.functions.sql import literal
from lodgelex.schema import MAX_SCORE, MIN_SCORE, SENTIMENTS
from lodgelex.settings import LabelThresholds


def sentiment(score: str, thresholds: LabelThresholds = LabelThresholds()) -> str:
    """Map a score to its sentiment label, returning null for null, NaN and +infinity.

    Spark orders NaN above +infinity, so the last bound excludes both. Other out-of-range scores
    are still labelled.
    """
    upper_bounds = (thresholds.neutral_floor, thresholds.positive_floor, math.inf)
    branches = (
        f"WHEN {score} < {literal(float(upper_bound))} THEN {literal(label)}"
        for label, upper_bound in zip(SENTIMENTS, upper_bounds, strict=True)
    )
    return f"CASE {' '.join(branches)} END"


def score_missing(score: str) -> str:
    """Check whether the score is null or NaN."""
    return f"({score} IS NULL OR isnan({score}))"


def score_below(score: str, min_score: float = MIN_SCORE) -> str:
    """Check whether the score is below ``min_score``."""
    return f"({score} < {literal(min_score)})"


def score_above(score: str, max_score: float = MAX_SCORE) -> str:
    """Check whether the score is above ``max_score``. NaN counts as missing, not out of range."""
    return f"({score} > {literal(max_score)} AND NOT isnan({score}))"


def valid_score(score: str) -> str:
    """Return the score if it is within the valid range, otherwise null."""
    in_range = f"{score} BETWEEN {literal(MIN_SCORE)} AND {literal(MAX_SCORE)}"
    return f"if({in_range}, {score}, NULL)"


def class_counts(label: str = "sentiment") -> dict[str, str]:
    """Build the ``n_negative``, ``n_neutral`` and ``n_positive`` count aggregates."""
    return {
        f"n_{name.lower()}": f"count_if({label} = {literal(name)})"
        for name in SENTIMENTS
    }
