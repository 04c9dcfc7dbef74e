"""Fixed-size TF-IDF using feature hashing, which avoids building or distributing a vocabulary."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend, explode, expr, unwrap_udt

from lodgelex.errors import TooLargeError
from lodgelex.functions import vectors
from lodgelex.functions.sql import literal
from lodgelex.operators import joins, terms, tfidf
from lodgelex.session import materialize_with_metrics

# Sentinel index added to every document, so its document frequency equals the corpus size.
_DOCUMENT_COUNT_INDEX = -1


@dataclass(frozen=True)
class HashedTfidfModel:
    """IDF weights per hash bucket. Model size depends on the bucket count, not on the corpus."""

    idf: np.ndarray
    ngram_max: int

    def transform(
        self, documents_df: DataFrame, column: str = "clean_review"
    ) -> DataFrame:
        """Add ``features`` (a sublinear TF-IDF unit vector) and ``n_terms`` (distinct term count).

        A vector has fewer than ``n_terms`` entries when there are hash collisions.
        """
        counts_df = _hashed_counts(
            documents_df, column, len(self.idf), self.ngram_max
        ).selectExpr(
            "* EXCEPT (_terms)", "bigint(size(array_distinct(_terms))) AS n_terms"
        )
        scaled_df = tfidf.with_scaled_counts(counts_df, tfidf.idf_scaler(self.idf))
        weighted_df = tfidf.with_raw_weights(scaled_df, sublinear_tf=True)
        return tfidf.with_unit_vector(weighted_df, len(self.idf))


def fit_hashed_tfidf(
    documents_df: DataFrame,
    n_features: int = 1 << 20,
    ngram_max: int = 2,
    column: str = "clean_review",
) -> HashedTfidfModel:
    """Fit IDF weights from bucket document frequencies. Only indices and counts are shuffled."""
    if not joins.can_broadcast(8 * n_features):
        raise TooLargeError(f"the idf of {n_features:,} columns is too large to ship")
    indices = array_prepend(
        unwrap_udt("_count_vector").getField("indices"), _DOCUMENT_COUNT_INDEX
    )
    frequencies_df, metrics = materialize_with_metrics(
        _hashed_counts(documents_df, column, n_features, ngram_max)
        .select(explode(indices).alias("index"))
        .groupBy("index")
        .agg(expr("count(*) AS df")),
        n_documents="coalesce(max(df), 0)",
    )
    idf_table = (
        frequencies_df.filter(f"index <> {_DOCUMENT_COUNT_INDEX}")
        .selectExpr(
            "index", f"{vectors.idf('df', literal(metrics['n_documents']))} AS idf"
        )
        .toArrow()
    )
    idf = np.full(n_features, 1 + np.log(1 + metrics["n_documents"]))
    idf[idf_table["index"].to_numpy()] = idf_table["idf"].to_numpy()
    return HashedTfidfModel(idf, ngram_max)


def _hashed_counts(
    documents_df: DataFrame, column: str, n_features: int, ngram_max: int
) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=n_features, inputCol="_terms", outputCol="_count_vector"
    )
    return hashing_tf.transform(
        terms.with_terms(documents_df, column, ngram_max, "_terms")
    )
