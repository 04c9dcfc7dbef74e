"""Reports on a fitted vocabulary's coverage of a corpus and on differences between vocabularies."""

from pyspark.sql import DataFrame

from lodgelex.functions import text
from lodgelex.functions.sql import literal, to_aliased_columns
from lodgelex.operators.tfidf import TfidfModel


def matrix_shape(vectors_df: DataFrame, n_features: int) -> DataFrame:
    """Return one row with the shape and sparsity of the matrix of ``features`` vectors."""
    aggs = {
        "n_rows": "count(*)",
        "n_columns": literal(n_features),
        "n_nonzero": "coalesce(sum(entries), 0)",
        "n_zero_rows": "count_if(entries = 0)",
        "mean_nonzero": "avg(entries)",
    }
    return vectors_df.selectExpr("size(features.indices) AS entries").agg(
        *to_aliased_columns(aggs)
    )


def vocabulary_coverage(
    model: TfidfModel, reviews_df: DataFrame, *group_columns: str
) -> DataFrame:
    """Count total and out-of-vocabulary term occurrences for each group."""
    ngram_count_exprs = (
        f"greatest(n_words - {n}, 0)" for n in range(model.settings.ngram_max)
    )
    aggs = {
        "n_rows": "count(*)",
        "n_terms": "sum(n_terms)",
        "n_unknown": "sum(n_terms - n_known)",
        "unknown_pct": "try_divide(100D * sum(n_terms - n_known), sum(n_terms))",
        "n_zero_vectors": "count_if(n_known = 0)",
    }
    return (
        model.count(reviews_df)
        .selectExpr(
            *group_columns,
            "features",
            f"bigint(size({text.words('clean_review')})) AS n_words",
        )
        .selectExpr(
            *group_columns,
            f"{' + '.join(ngram_count_exprs)} AS n_terms",
            "bigint(aggregate(features.values, 0D, (total, n) -> total + n)) AS n_known",
        )
        .groupBy(*group_columns)
        .agg(*to_aliased_columns(aggs))
    )


def vocabulary_changes(old_model: TfidfModel, new_model: TfidfModel) -> DataFrame:
    """Label every term in either model as kept, added or dropped, with its index and IDF in each."""
    old_df = old_model.vocabulary.selectExpr(
        "term", "term_index AS old_index", "idf AS old_idf"
    )
    new_df = new_model.vocabulary.selectExpr(
        "term", "term_index AS new_index", "idf AS new_idf"
    )
    change_type_expr = """CASE WHEN old_index IS NULL THEN 'added'
                     WHEN new_index IS NULL THEN 'dropped'
                     ELSE 'kept' END AS change_type"""
    return old_df.join(new_df, "term", "full").selectExpr(
        "term", change_type_expr, "old_index", "new_index", "old_idf", "new_idf"
    )
