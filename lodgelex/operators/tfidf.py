"""Fit a TF-IDF vocabulary and transform text into sparse vectors."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, unwrap_udt

from lodgelex.errors import EmptyVocabularyError
from lodgelex.functions import text, vectors
from lodgelex.functions.sql import literal
from lodgelex.operators import joins, terms
from lodgelex.operators.ordering import top_n_rows, number_rows
from lodgelex.operators.term_batches import factored_vectors
from lodgelex.session import materialize, materialize_with_metrics
from lodgelex.settings import VectorizerSettings

# Estimated size of a materialized sparse vector row: fixed overhead plus bytes per non-zero entry.
VECTOR_ROW_BYTES = 128
VECTOR_ENTRY_BYTES = 12

# Logarithms of counts up to this limit are precomputed in Spark; NumPy's may differ in the last bit.
TABULATED_COUNTS = 1_000


@dataclass(frozen=True)
class TfidfModel:
    """A fitted TF-IDF vectorizer. Its ``vocabulary`` is materialized to prevent accidental refits.

    The vocabulary has columns ``term``, ``df``, ``cf``, ``idf`` and ``term_index`` (0-based, in
    alphabetical order). If ``n_bytes`` is small enough to broadcast, text is vectorized row by row
    without a shuffle. Larger vocabularies fall back to a join, with the same result.
    """

    vocabulary: DataFrame
    settings: VectorizerSettings
    n_documents: int
    n_features: int
    n_bytes: int

    def require_terms(self) -> "TfidfModel":
        """Return this model, or raise ``EmptyVocabularyError`` if its vocabulary is empty."""
        if not self.n_features:
            raise EmptyVocabularyError(
                f"no term of {self.n_documents} documents is kept under {self.settings}"
            )
        return self

    def spread(self, corpus: DataFrame) -> DataFrame:
        """Partition the training ``corpus`` according to the estimated size of its vectors.

        Vectors are much larger than the compressed text Spark used to size the input partitions.
        """
        n_entries = self.vocabulary.selectExpr("coalesce(sum(df), 0)").first()[0]
        n_bytes = VECTOR_ROW_BYTES * self.n_documents + VECTOR_ENTRY_BYTES * n_entries
        return joins.spread(corpus, n_bytes)

    def transform(
        self, documents: DataFrame, column: str = "clean_review", factored: bool = False
    ) -> DataFrame:
        """Add a ``features`` column with each document's L2-normalized TF-IDF vector.

        Out-of-vocabulary terms are ignored, and a document with no known terms gets a zero vector.
        ``factored`` returns the same vectors in the format ``VectorTable`` stores most efficiently.
        That format targets whole corpora, so it is computed on Arrow batches in Python workers.
        """
        if factored and self._fits_in_tasks:
            return documents.withColumn("features", self._factored_in_batches(column))
        weighted_docs = self._weighed(documents, column)
        if not factored:
            return with_unit_vector(weighted_docs, self.n_features)
        vector = vectors.factored_vector(self.n_features, "_indices", "_weights")
        return weighted_docs.selectExpr(
            "* EXCEPT (_indices, _weights)", f"{vector} AS features"
        )

    def count(self, documents: DataFrame, column: str = "clean_review") -> DataFrame:
        """Add a ``features`` column with each document's vector of raw term counts."""
        count_vector = vectors.sparse_vector(self.n_features, "_indices", "_counts")
        return self._counted(documents, column).selectExpr(
            "* EXCEPT (_indices, _counts, _scaled)", f"{count_vector} AS features"
        )

    def weights(
        self,
        documents: DataFrame,
        keep_cols: Sequence[str],
        column: str = "clean_review",
    ) -> DataFrame:
        """Return the TF-IDF matrix in long format.

        The columns are ``keep_cols``, ``term_index``, ``raw_weight`` and ``weight``. A document
        with no known terms produces one row in which the last three are null.
        """
        explode_expr = (
            "inline_outer(arrays_zip(_indices, _weights)) AS (term_index, raw_weight)"
        )
        return (
            self._weighed(documents, column)
            .selectExpr(
                *keep_cols,
                "_indices",
                "_weights",
                f"{vectors.l2_norm('_weights')} AS _norm",
            )
            .selectExpr(*keep_cols, "_norm", explode_expr)
            .selectExpr(
                *keep_cols,
                "bigint(term_index) AS term_index",
                "raw_weight",
                "raw_weight / _norm AS weight",
            )
        )

    def with_term(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the ``term`` column by joining to the vocabulary on ``term_index``."""
        term_lookup = self.vocabulary.selectExpr("term_index", "term")
        return joins.lookup_join(df, term_lookup, ["term_index"], self.n_bytes, how)

    def _weighed(self, documents: DataFrame, column: str) -> DataFrame:
        return with_raw_weights(
            self._counted(documents, column), self.settings.sublinear_tf
        )

    def _counted(self, documents: DataFrame, column: str) -> DataFrame:
        if not self._fits_in_tasks:
            return self._counted_by_join(documents, column)
        vectorizer, scaler = self._row_stages
        tokenized = terms.with_terms(
            documents, column, self.settings.ngram_max, "_terms"
        )
        return with_scaled_counts(
            vectorizer.transform(tokenized).drop("_terms"), scaler
        )

    def _factored_in_batches(self, column: str) -> Column:
        vocabulary, ngram_max, log_table = (
            self._local_vocabulary,
            self.settings.ngram_max,
            None,
        )
        if self.settings.sublinear_tf:
            log_query = (
                f"SELECT transform(sequence(1, {TABULATED_COUNTS}), tf -> ln(tf))"
            )
            log_table = np.array(self.vocabulary.sparkSession.sql(log_query).first()[0])

        @arrow_udf(vectors.FACTORED_TYPE)
        def vectorize_batch(texts: pa.Array) -> pa.Array:
            return factored_vectors(texts, vocabulary, ngram_max, log_table)

        return vectorize_batch(expr(text.to_space_delimited_words(column)))

    @property
    def _fits_in_tasks(self) -> bool:
        return self.n_features > 0 and joins.can_broadcast(self.n_bytes)

    @cached_property
    def _local_vocabulary(self) -> pa.Table:
        return (
            self.vocabulary.select("term_index", "term", "idf")
            .toArrow()
            .sort_by("term_index")
        )

    @cached_property
    def _row_stages(self) -> tuple[CountVectorizerModel, ElementwiseProduct]:
        vocabulary = self._local_vocabulary
        # Avoid ``from_vocabulary``: it makes one JVM call per term, which takes many seconds.
        jvm = self.vocabulary.sparkSession._jvm
        newline_pattern = getattr(jvm, "java.util.regex.Pattern").compile("\n")
        java_terms = newline_pattern.split("\n".join(vocabulary["term"].to_pylist()))
        model = getattr(jvm, "org.apache.spark.ml.feature.CountVectorizerModel")(
            java_terms
        )
        vectorizer = (
            CountVectorizerModel(model)
            .setInputCol("_terms")
            .setOutputCol("_count_vector")
        )
        return vectorizer, idf_scaler(vocabulary["idf"].to_numpy())

    def _counted_by_join(self, documents: DataFrame, column: str) -> DataFrame:
        indexed_docs = materialize(
            documents.selectExpr("*", "monotonically_increasing_id() AS _row")
        )
        counts = terms.document_term_counts(
            indexed_docs, column, ["_row"], self.settings.ngram_max
        )
        idf_lookup = self.vocabulary.selectExpr(
            "term", "int(term_index) AS term_index", "idf"
        )
        entry_expr = "struct(term_index, double(tf) AS tf, tf * idf AS scaled)"
        entries = (
            joins.lookup_join(counts, idf_lookup, ["term"], self.n_bytes)
            .groupBy("_row")
            .agg(expr(f"sort_array(collect_list({entry_expr})) AS _entries"))
        )
        return indexed_docs.join(entries.hint("merge"), "_row", "left").selectExpr(
            "* EXCEPT (_row, _entries)",
            "coalesce(_entries.term_index, array()) AS _indices",
            "coalesce(_entries.tf, array()) AS _counts",
            "coalesce(_entries.scaled, array()) AS _scaled",
        )


def fit_tfidf(
    documents: DataFrame,
    settings: VectorizerSettings = VectorizerSettings(),
    column: str = "clean_review",
) -> TfidfModel:
    """Fit a TF-IDF model on all ``documents``, including empty ones, in one pass over the text."""
    return fit_statistics(
        terms.term_statistics(documents, column, settings.ngram_max), settings
    )


def fit_tfidf_words_first(
    documents: DataFrame,
    settings: VectorizerSettings = VectorizerSettings(),
    column: str = "clean_review",
) -> TfidfModel:
    """Fit the same model as ``fit_tfidf`` in two passes, for text whose phrases exceed task memory.

    A phrase cannot be more frequent than any of its words. The first pass counts unigrams, and the
    second counts only phrases whose words are all frequent enough to be in the vocabulary.
    """
    unigram_model = fit_tfidf(
        documents, replace(settings, ngram_max=1, max_features=None), column
    )
    top_words = most_frequent_terms(
        unigram_model.vocabulary,
        settings.vocabulary_size(unigram_model.n_features),
        unigram_model.n_features,
    )
    # Keep words tied at the cutoff, since a phrase containing them could win the tiebreak.
    min_cf = top_words.selectExpr("coalesce(min(cf), 0)").first()[0]
    candidate_words, metrics = materialize_with_metrics(
        unigram_model.vocabulary.filter(f"cf >= {min_cf}").select("term", "df", "cf"),
        n_bytes=joins.table_bytes_expr("term"),
    )
    if not joins.can_broadcast(metrics["n_bytes"]):
        return fit_tfidf(documents, settings, column)
    allowed_words = candidate_words.select("term").toArrow()["term"].combine_chunks()
    phrases = terms.phrase_statistics(
        documents, column, settings.ngram_max, allowed_words
    )
    return fit_statistics(candidate_words.unionByName(phrases), settings)


def fit_statistics(statistics: DataFrame, settings: VectorizerSettings) -> TfidfModel:
    """Fit a TF-IDF model from the unpruned term statistics of a corpus."""
    is_frequent = terms.is_frequent(settings.min_df)
    frequent_terms, corpus_metrics = materialize_with_metrics(
        statistics,
        is_frequent,
        n_documents=terms.corpus_size_expr(),
        n_frequent=f"count_if({is_frequent})",
    )
    n_features = settings.vocabulary_size(corpus_metrics["n_frequent"])
    top_terms = most_frequent_terms(
        frequent_terms, n_features, corpus_metrics["n_frequent"]
    )
    idf = vectors.idf("df", literal(corpus_metrics["n_documents"]))
    indexed_terms = number_rows(top_terms, ["term"], "term_index", n_features)
    vocabulary, vocab_metrics = materialize_with_metrics(
        indexed_terms.selectExpr("term", "term_index", "df", "cf", f"{idf} AS idf"),
        n_bytes=joins.table_bytes_expr("term"),
    )
    return TfidfModel(
        vocabulary,
        settings,
        corpus_metrics["n_documents"],
        n_features,
        vocab_metrics["n_bytes"],
    )


def most_frequent_terms(statistics: DataFrame, count: int, n_terms: int) -> DataFrame:
    """Return the top ``count`` of ``n_terms`` terms by ``cf``, breaking ties alphabetically."""
    return top_n_rows(statistics, "cf", "term", count, n_terms)


def idf_scaler(idf: np.ndarray) -> ElementwiseProduct:
    """Build a transformer that multiplies each count in ``_count_vector`` by its term's IDF."""
    return ElementwiseProduct(
        scalingVec=Vectors.dense(idf),
        inputCol="_count_vector",
        outputCol="_scaled_vector",
    )


def with_scaled_counts(df: DataFrame, scaler: ElementwiseProduct) -> DataFrame:
    """Replace MLlib's ``_count_vector`` with ``_indices``, ``_counts`` and ``_scaled`` arrays."""
    unwrapped_cols = {
        name: unwrap_udt(name) for name in ("_count_vector", "_scaled_vector")
    }
    return (
        scaler.transform(df)
        .withColumns(unwrapped_cols)
        .selectExpr(
            "* EXCEPT (_count_vector, _scaled_vector)",
            "_count_vector.indices AS _indices",
            "_count_vector.values AS _counts",
            "_scaled_vector.values AS _scaled",
        )
    )


def with_raw_weights(df: DataFrame, sublinear_tf: bool) -> DataFrame:
    """Replace ``_counts`` and ``_scaled`` with unnormalized TF-IDF ``_weights``."""
    sublinear_expr = (
        "zip_with(_scaled, _counts, (x, tf) -> if(tf = 1D, x, x / tf * (1D + ln(tf))))"
    )
    weights_expr = sublinear_expr if sublinear_tf else "_scaled"
    return df.selectExpr("* EXCEPT (_counts, _scaled)", f"{weights_expr} AS _weights")


def with_unit_vector(df: DataFrame, n_features: int) -> DataFrame:
    """Replace ``_indices`` and ``_weights`` with ``features``, an L2-normalized sparse vector."""
    vector = vectors.sparse_vector(
        n_features, "_indices", vectors.l2_normalize("_weights")
    )
    return df.selectExpr("* EXCEPT (_indices, _weights)", f"{vector} AS features")
