"""Build a train split, a fitted vectorizer and model-ready vectors from stored features."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame

from lodgelex.functions.hashing import table_fingerprint
from lodgelex.operators.features import filter_labelled, select_text_and_label
from lodgelex.operators.keys import with_review_keys
from lodgelex.operators.split import (
    ShuffledClasses,
    allocate_train_counts,
    with_stratified_split,
)
from lodgelex.operators.tfidf import TfidfModel, fit_tfidf
from lodgelex.plans.version import Version
from lodgelex.schema import REVIEW_KEYS
from lodgelex.session import materialize, materialize_with_metrics
from lodgelex.settings import BuildSettings, SplitSettings, VectorizerSettings

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Vectorized:
    """Stored ``vectors`` with key, ``clean_review``, ``sentiment``, ``split`` and ``features``."""

    vectors: DataFrame
    key: str
    vectorizer: TfidfModel
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        """The rows that the vectorizer was fitted on."""
        return self.vectors.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The held-out rows."""
        return self.vectors.filter("split = 'test'")


def split_features(
    features: DataFrame,
    version: Version,
    settings: SplitSettings = SplitSettings(),
    properties: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Return the labelled reviews with a ``split`` column, and write the train split as CSV."""
    id_columns = [
        column for column in (*REVIEW_KEYS, "file_id") if column in features.columns
    ]
    reviews = select_text_and_label(filter_labelled(features), *id_columns)
    if not set(REVIEW_KEYS) & set(id_columns):
        reviews = materialize(
            with_review_keys(reviews, reviews.columns).drop("copy_no", "n_copies")
        )
    key = _get_key_column(reviews)
    classes = ShuffledClasses(reviews, key, "sentiment", settings.random_state)
    split_reviews = with_stratified_split(reviews, key, settings, classes=classes)
    train = split_reviews.filter("split = 'train'").drop("split")
    n_train = sum(allocate_train_counts(classes.sizes, settings).values())
    version.save_split(
        train, {"split": asdict(settings), **(properties or {})}, n_train
    )
    return split_reviews


def split_and_fit(
    features: DataFrame,
    version: Version,
    settings: BuildSettings = BuildSettings(),
    properties: Mapping[str, Any] | None = None,
) -> tuple[DataFrame, TfidfModel]:
    """Save a train split and a vectorizer fitted only on it; return both splits and the model."""
    split_properties = {"rules": asdict(settings.rules), **(properties or {})}
    split_reviews = split_features(features, version, settings.split, split_properties)
    model = fit_tfidf(split_reviews.filter("split = 'train'"), settings.vectorizer)
    version.save_vectorizer(model, version.train_split.head().fingerprint, properties)
    return split_reviews, model


def vectorize(
    features: DataFrame,
    version: Version,
    settings: BuildSettings = BuildSettings(),
    properties: Mapping[str, Any] | None = None,
) -> Vectorized:
    """Split stored features, fit on the train split, and save the vectors for both splits."""
    split_reviews, model = split_and_fit(features, version, settings, properties)
    vector_properties = {**version.lineage(), **(properties or {})}
    version.vectors.save(
        model.transform(split_reviews, factored=True), properties=vector_properties
    )
    result = load_vectors(version)
    logger.info(
        "train matrix %s, test matrix %s, vocabulary of %d terms",
        (result.n_train, model.n_features),
        (result.n_test, model.n_features),
        model.n_features,
    )
    return result


def load_vectors(version: Version) -> Vectorized:
    """Load the ``vectorize`` output, verifying the lineage of the split, vectorizer and vectors."""
    version.check_split()
    commit, vectorizer = version.check_lineage(version.vectors)
    vectors = version.vectors.read(commit)
    n_train = vectorizer.n_documents
    return Vectorized(
        vectors, _get_key_column(vectors), vectorizer, n_train, commit.n_rows - n_train
    )


def fit_on_corpus(
    documents: DataFrame,
    version: Version,
    settings: VectorizerSettings = VectorizerSettings(),
) -> TfidfModel:
    """Fit a vectorizer on all of ``clean_review`` with no holdout, and return the saved model."""
    return fit_and_checkpoint_corpus(
        documents.select("clean_review"), version, settings
    )[1]


def fit_and_checkpoint_corpus(
    documents: DataFrame,
    version: Version,
    settings: VectorizerSettings = VectorizerSettings(),
) -> tuple[DataFrame, TfidfModel]:
    """Like ``fit_on_corpus``, but also return the materialized corpus so it is cleaned only once."""
    corpus, metrics = materialize_with_metrics(
        documents, fingerprint=table_fingerprint(["clean_review"])
    )
    version.save_vectorizer(fit_tfidf(corpus, settings), metrics["fingerprint"])
    return corpus, version.load_vectorizer()


def _get_key_column(df: DataFrame) -> str:
    return next(key for key in REVIEW_KEYS if key in df.columns)
