"""Term importance reports per class, hotel or review.

Terms are processed by index and joined to their text at the end. Indices are assigned in
alphabetical order, so they also break ties.
"""

from pyspark.sql import DataFrame

from lodgelex.functions import labels
from lodgelex.functions.sql import to_select_exprs, literal, to_aliased_columns
from lodgelex.operators import joins, terms
from lodgelex.operators.tfidf import TfidfModel

# Round before ranking so that floating-point error from summation order does not affect ranks.
RANKING_DECIMALS = 9


def top_weighted_terms(
    model: TfidfModel,
    reviews: DataFrame,
    group_col: str,
    count: int,
    n_words: int | None = None,
) -> DataFrame:
    """Return the top ``count`` terms per group by total TF-IDF weight.

    If ``n_words`` is set, only n-grams of that length are ranked. Weights are aggregated before
    ranking, so even the largest window partition has at most one row per vocabulary term.
    """
    weights = model.weights(reviews, [group_col]).filter("term_index IS NOT NULL")
    totals = weights.groupBy(group_col, "term_index").agg(
        *to_aliased_columns({"n_reviews": "count(*)", "weight_sum": "sum(weight)"})
    )
    if n_words:
        matching_terms = model.vocabulary.filter(
            f"{terms.TERM_WORDS} = {n_words}"
        ).selectExpr("term_index")
        totals = joins.lookup_join(
            totals, matching_terms, ["term_index"], model.n_bytes, "left_semi"
        )
    order_by = f"round(weight_sum, {RANKING_DECIMALS}) DESC, term_index"
    top_terms = totals.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {group_col} ORDER BY {order_by}) AS place",
    ).filter(f"place <= {count}")
    return model.with_term(top_terms).selectExpr(
        group_col, "term", "bigint(place) AS term_rank", "n_reviews", "weight_sum"
    )


def extract_keywords(
    model: TfidfModel, reviews: DataFrame, key: str, count: int = 5
) -> DataFrame:
    """Return the ``count`` highest-weighted terms per review, ranked within each row."""
    negated_weights = "transform(features.values, weight -> -weight)"
    top_entries = f"slice(sort_array(arrays_zip({negated_weights}, features.indices)), 1, {count})"
    top_terms = (
        model.transform(reviews)
        .selectExpr(key, f"posexplode({top_entries}) AS (place, entry)")
        .selectExpr(
            key, "place", "bigint(entry.indices) AS term_index", "-entry.`0` AS weight"
        )
    )
    return model.with_term(top_terms).selectExpr(
        key, "place + 1L AS term_rank", "term", "weight"
    )


def term_chi_square(model: TfidfModel, reviews: DataFrame) -> DataFrame:
    """Compute per-class document frequencies and Pearson's chi-square for each vocabulary term.

    The statistic uses the contingency table of labelled reviews by class and term presence.
    """
    count_exprs = labels.class_counts()
    labelled_reviews = reviews.filter("sentiment IS NOT NULL")
    class_sizes = (
        labelled_reviews.agg(*to_aliased_columns(count_exprs)).first().asDict()
    )
    doc_frequencies = (
        model.count(labelled_reviews)
        .selectExpr("sentiment", "explode_outer(features.indices) AS term_index")
        .groupBy("term_index")
        .agg(*to_aliased_columns(count_exprs))
    )
    # With two columns (present, absent), each class contributes (observed - expected)^2 / variance.
    presence_rate = (
        f"try_divide({' + '.join(count_exprs)}, {literal(sum(class_sizes.values()))})"
    )
    contributions = (
        f"coalesce(try_divide(pow({n} - {size} * share, 2), {size} * share * (1 - share)), 0D)"
        for n, size in class_sizes.items()
    )
    return (
        joins.lookup_join(
            model.vocabulary, doc_frequencies, ["term_index"], model.n_bytes, "left"
        )
        .selectExpr(
            "term", *to_select_exprs({n: f"coalesce({n}, 0)" for n in count_exprs})
        )
        .selectExpr("*", f"{presence_rate} AS share")
        .selectExpr("term", *count_exprs, f"{' + '.join(contributions)} AS chi_square")
    )
