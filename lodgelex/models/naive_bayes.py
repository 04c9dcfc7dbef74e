"""Naive Bayes on TF-IDF weights. Training is a single aggregation, regardless of corpus size."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lodgelex.errors import InvalidSettingError, TooLittleDataError
from lodgelex.functions import labels
from lodgelex.functions.sql import array_of, literal, to_aliased_columns
from lodgelex.models.linear import LinearModel, TermMatrix
from lodgelex.operators import joins
from lodgelex.schema import SENTIMENTS
from lodgelex.session import materialize_with_metrics


def count_training_classes(reviews: DataFrame) -> dict[str, int]:
    """Return the review count of each non-empty sentiment class, in descending order."""
    counts = reviews.agg(*to_aliased_columns(labels.class_counts())).first()
    class_sizes = {
        name: size for name, size in zip(SENTIMENTS, counts, strict=True) if size
    }
    if not class_sizes:
        raise TooLittleDataError("there is no labelled review to learn from")
    return dict(sorted(class_sizes.items(), key=lambda item: -item[1]))


def add_sample_weights(
    reviews: DataFrame,
    n_reviews: int,
    max_text_share: float | None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the sample weight column ``vote``, which is 1 unless ``max_text_share`` is set.

    If set, the combined weight of a text's duplicates is capped at that fraction of ``n_reviews``,
    or at 1 if that is larger. This limits spam: likelihoods are normalized by total class weight,
    so one heavily duplicated text would make every other term in its class look rare.
    """
    if max_text_share is None:
        return reviews.selectExpr("*", "1D AS vote")
    if not 0 < max_text_share <= 1:
        raise InvalidSettingError(
            f"a share lies above 0 and is at most 1, not {max_text_share}"
        )
    max_weight = literal(max(1.0, n_reviews * max_text_share))
    text_hash = f"xxhash64({', '.join(['clean_review', 'sentiment', *group_cols])})"
    hashed = reviews.selectExpr("*", f"{text_hash} AS _text")
    frequent_texts = (
        hashed.groupBy("_text")
        .agg(expr("count(*) AS _copies"))
        .filter(f"_copies > {max_weight}")
    )
    n_bytes = math.ceil(joins.ROW_OVERHEAD_BYTES / max_text_share)
    return joins.lookup_join(
        hashed, frequent_texts, ["_text"], n_bytes, "left"
    ).selectExpr(
        "* EXCEPT (_text, _copies)", f"coalesce({max_weight} / _copies, 1D) AS vote"
    )


def smoothed_class_weights(
    weight: str, classes: Iterable[str], complement: bool
) -> str:
    """Build an aggregate for an array of add-one smoothed weights per class or its complement."""
    operator = "<>" if complement else "="
    return array_of(
        f"1D + sum(if(sentiment {operator} {literal(name)}, {weight}, 0D))"
        for name in classes
    )


def sum_class_weights(class_weights: str, n_classes: int) -> str:
    """Build an aggregate that sums the class weight arrays element-wise over all terms."""
    return array_of(
        f"coalesce(sum({class_weights}[{k}]), 1D)" for k in range(n_classes)
    )


def term_class_scores(
    class_weights: str, totals: Sequence[float], complement: bool
) -> str:
    """Build an array of a term's per-class log likelihoods, negated if ``complement`` is set."""
    sign = "-" if complement else ""
    return array_of(
        f"{sign}ln({class_weights}[{k}] / {literal(total)})"
        for k, total in enumerate(totals)
    )


def fit_multinomial_bayes(
    weights: DataFrame, class_sizes: dict[str, int], n_features: int
) -> LinearModel:
    """Fit multinomial naive Bayes: coefficients are log likelihoods, intercepts are log priors."""
    log_priors = [
        math.log(size / sum(class_sizes.values())) for size in class_sizes.values()
    ]
    return LinearModel(
        _build_coefficient_matrix(weights, class_sizes, n_features, False),
        list(class_sizes),
        log_priors,
    )


def fit_complement_bayes(
    weights: DataFrame, class_sizes: dict[str, int], n_features: int
) -> LinearModel:
    """Fit complement naive Bayes (Rennie et al., ICML 2003).

    Each class is scored by how poorly the other classes fit the text. This handles class imbalance
    better than the multinomial model, which almost never predicts a class with 10% of the reviews.
    """
    matrix = _build_coefficient_matrix(weights, class_sizes, n_features, True)
    return LinearModel(matrix, list(class_sizes), [0.0] * len(class_sizes))


def _build_coefficient_matrix(
    weights: DataFrame, class_sizes: dict[str, int], n_features: int, complement: bool
) -> TermMatrix:
    observed_terms = weights.filter("term_index IS NOT NULL").selectExpr(
        "term_index", "sentiment", "weight"
    )
    all_terms = weights.sparkSession.range(n_features).selectExpr("id", "NULL", "0D")
    agg_exprs = to_aliased_columns(
        {"masses": smoothed_class_weights("weight", class_sizes, complement)}
    )
    class_weights, metrics = materialize_with_metrics(
        observed_terms.union(all_terms).groupBy("term_index").agg(*agg_exprs),
        totals=sum_class_weights("masses", len(class_sizes)),
    )
    coefficients = (
        f"{term_class_scores('masses', metrics['totals'], complement)} AS coefficients"
    )
    return TermMatrix(
        class_weights.selectExpr("term_index", coefficients),
        n_features,
        len(class_sizes),
    )
