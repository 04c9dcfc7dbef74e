"""Reports on the distribution of reviews across sentiment classes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lodgelex.functions import dates, labels, text
from lodgelex.functions.sql import (
    literal,
    to_aliased_columns,
    percentage,
    unpivot_records,
)
from lodgelex.operators import terms
from lodgelex.schema import SCORE, SENTIMENTS
from lodgelex.settings import LabelThresholds


def profile_classes(features: DataFrame) -> DataFrame:
    """Compute size, percentage and review length statistics per class, including empty classes."""
    agg_exprs = {"total": "count(*)"}
    for name in SENTIMENTS:
        length_expr = f"if(sentiment = {literal(name)}, n_tokens, NULL)"
        agg_exprs[f"rows_{name}"] = f"count({length_expr})"
        agg_exprs[f"empty_{name}"] = f"count_if({length_expr} = 0)"
        agg_exprs[f"mean_{name}"] = f"avg({length_expr})"
        agg_exprs[f"max_{name}"] = f"max({length_expr})"
    records = (
        {
            "sentiment": literal(name),
            "n_rows": f"rows_{name}",
            "pct": percentage(f"rows_{name}", "total"),
            "n_empty": f"empty_{name}",
            "mean_tokens": f"mean_{name}",
            "max_tokens": f"max_{name}",
        }
        for name in SENTIMENTS
    )
    return (
        with_token_count(features)
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr(unpivot_records(records))
    )


def with_token_count(features: DataFrame) -> DataFrame:
    """Add ``n_tokens``, the token count of ``clean_review``, or 0 if the text is null."""
    return features.selectExpr(
        "*", f"coalesce({text.token_count('clean_review')}, 0) AS n_tokens"
    )


def compute_class_sizes(features: DataFrame, *group_cols: str) -> DataFrame:
    """Count reviews (``n_rows``) and tokens (``n_tokens``) per group and sentiment."""
    agg_exprs = {"n_rows": "count(*)", "n_tokens": "sum(n_tokens)"}
    return (
        with_token_count(features)
        .groupBy(*group_cols, "sentiment")
        .agg(*to_aliased_columns(agg_exprs))
    )


def scheme_comparison(
    reviews: DataFrame, schemes: Mapping[str, LabelThresholds]
) -> DataFrame:
    """Compute class sizes per threshold scheme and count labels that differ from the default.

    A single pass counts the reviews for each label combination. There is at most one combination
    per interval between thresholds, and all other metrics are derived from these counts.
    """
    label_columns = {"usual": labels.sentiment(SCORE)}
    records = []
    for i, (scheme, thresholds) in enumerate(schemes.items()):
        label_columns[f"label_{i}"] = labels.sentiment(SCORE, thresholds)
        records += [
            {
                "scheme_name": literal(scheme),
                "sentiment": literal(name),
                "members": f"if(label_{i} = {literal(name)}, count, 0)",
            }
            for name in SENTIMENTS
        ]
    agg_exprs = {
        "n_rows": "sum(members)",
        "pct": percentage("sum(members)", "sum(count)"),
        "n_changed": "sum(if(usual = sentiment, 0, members))",
    }
    combinations = reviews.groupBy(*to_aliased_columns(label_columns)).count()
    # A zero-count placeholder row ensures every class is listed even if the input is empty.
    placeholder = reviews.sparkSession.sql("SELECT 0L AS count")
    return (
        combinations.unionByName(placeholder, allowMissingColumns=True)
        .selectExpr(
            "usual",
            "count",
            unpivot_records(
                records, "scheme_name string, sentiment string, members bigint"
            ),
        )
        .groupBy("scheme_name", "sentiment")
        .agg(*to_aliased_columns(agg_exprs))
    )


def compute_monthly_class_shares(features: DataFrame) -> DataFrame:
    """Compute class counts per hotel and ``review_month``, which is null for unparseable dates."""
    month = expr(f"trunc({dates.parse_date('review_date')}, 'month') AS review_month")
    return (
        features.groupBy("hotel_name", month)
        .agg(*to_aliased_columns({"n_rows": "count(*)", **labels.class_counts()}))
        .selectExpr("*", f"{percentage('n_negative', 'n_rows')} AS negative_pct")
    )


def compute_token_frequencies(features: DataFrame) -> DataFrame:
    """Compute per-class occurrence counts and document frequencies of the stored ``tokens``."""
    reviews = features.filter("sentiment IS NOT NULL").selectExpr(
        "sentiment", "1L AS copies", f"{text.tokens_from_json('tokens')} AS words"
    )
    return (
        terms.word_run_statistics(reviews, ngram_max=1, by=["sentiment"])
        .filter(terms.is_frequent(min_df=1))
        .selectExpr(
            "sentiment", "term AS token", "cf AS n_occurrences", "df AS n_reviews"
        )
    )
