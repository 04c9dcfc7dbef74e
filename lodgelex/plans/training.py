"""Train and evaluate the sentiment classifier, and use it to score reviews."""

import logging
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame

from lodgelex.errors import InvalidSettingError
from lodgelex.functions.sql import literal
from lodgelex.models.cross_validation import cross_validate, rank_configs
from lodgelex.models.evaluation import classification_report
from lodgelex.models.linear import LinearModel, explode_vector_weights
from lodgelex.models.naive_bayes import (
    fit_complement_bayes,
    count_training_classes,
    add_sample_weights,
)
from lodgelex.models.regression import fit_logistic
from lodgelex.operators.edits import EDIT_COLUMNS, latest_edits
from lodgelex.operators.features import (
    filter_labelled,
    review_features,
    select_text_and_label,
)
from lodgelex.plans.vectorize import Vectorized, fit_and_checkpoint_corpus, load_vectors
from lodgelex.plans.version import Scorer, Version
from lodgelex.session import collect_bounded
from lodgelex.settings import VectorizerSettings
from lodgelex.sources.tables import Table

logger = logging.getLogger(__name__)

ClassifierKind = Literal["bayes", "logistic"]
CLASSIFIER_KINDS = ("bayes", "logistic")


def fit_classifier(
    vectors: DataFrame,
    n_features: int,
    kind: ClassifierKind = "bayes",
    max_text_share: float | None = None,
) -> LinearModel:
    """Fit a classifier that predicts ``sentiment`` from the ``features`` of each ``clean_review``.

    Complement naive Bayes makes one pass over the vectors. Logistic regression makes dozens, but
    gains a few points of accuracy and gives calibrated probabilities. Reviews are weighted equally
    unless ``max_text_share`` is set for naive Bayes (see ``add_sample_weights``).
    """
    if kind not in CLASSIFIER_KINDS:
        raise InvalidSettingError(
            f"a classifier is one of {CLASSIFIER_KINDS}, not {kind!r}"
        )
    examples = filter_labelled(vectors)
    class_counts = count_training_classes(examples)
    if kind == "logistic":
        return fit_logistic(examples, class_counts, n_features)
    weighted_examples = add_sample_weights(
        examples, sum(class_counts.values()), max_text_share
    )
    entries = explode_vector_weights(weighted_examples, ["sentiment", "vote"])
    weights = entries.selectExpr("sentiment", "term_index", "vote * weight AS weight")
    return fit_complement_bayes(weights, class_counts, n_features)


def train_classifier(
    version: Version,
    dataset: Vectorized,
    kind: ClassifierKind = "bayes",
    max_text_share: float | None = None,
) -> LinearModel:
    """Fit a classifier on the train split and save it to ``version``."""
    model = fit_classifier(
        dataset.train, dataset.vectorizer.n_features, kind, max_text_share
    )
    version.save_model(model)
    return model


def train_and_test(
    version: Version,
    kind: ClassifierKind = "bayes",
    max_text_share: float | None = None,
) -> DataFrame:
    """Fit and save a classifier on a version's train split; return predictions for both splits.

    Test metrics are logged and saved to the version's ``test_report`` table.
    """
    dataset = load_vectors(version)
    model = train_classifier(version, dataset, kind, max_text_share)

    passthrough_columns = [dataset.key, "sentiment", "split"]
    predictions = version.table("predictions")
    report = version.table("test_report")
    predictions.save(
        model.classify(
            explode_vector_weights(dataset.vectors, passthrough_columns),
            passthrough_columns,
        )
    )
    report.save(
        classification_report(predictions.read().filter("split = 'test'"), "sentiment")
    )
    class_metrics = report.read().collect()
    f1_summary = ", ".join(f"{row.sentiment} {row.f1:.3f}" for row in class_metrics)
    logger.info("test accuracy %.3f; F1 %s", class_metrics[0].accuracy, f1_summary)
    return predictions.read()


def train_for_serving(
    features: DataFrame, version: Version, kind: ClassifierKind = "bayes"
) -> None:
    """Fit a vectorizer on all reviews and a classifier on the labelled ones, and save both."""
    corpus, vectorizer = fit_and_checkpoint_corpus(
        select_text_and_label(features), version
    )
    corpus = vectorizer.spread(corpus) if kind == "logistic" else corpus
    version.save_model(
        fit_classifier(vectorizer.transform(corpus), vectorizer.n_features, kind)
    )


def classify_reviews(
    scorer: Scorer, reviews: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Predict from ``clean_review`` only. ``passthrough_columns`` must uniquely identify a row."""
    predictions = scorer.model.classify(
        scorer.vectorizer.weights(reviews, passthrough_columns), passthrough_columns
    )
    return predictions.selectExpr(
        "*", f"{literal(scorer.version_label)} AS model_version"
    )


def classify_backlog(version: Version, change_feed: DataFrame, table: Table) -> int:
    """Overwrite ``table`` with predictions for the latest state of each review in the feed."""
    backlog = review_features(
        latest_edits(change_feed.selectExpr(*EDIT_COLUMNS)), rules=version.rules()
    )
    passthrough_columns = ["review_id", "event_id", "sentiment"]
    n_reviews = table.save(
        classify_reviews(version.load_scorer(), backlog, passthrough_columns)
    )
    logger.info("classified %d reviews with the models of %s", n_reviews, version.label)
    return n_reviews


def select_best_config(
    texts: DataFrame, key: str, configs: Mapping[str, VectorizerSettings], table: Table
) -> str | None:
    """Cross-validate ``configs``, save and log the scores, and return the best config's name."""
    table.save(cross_validate(texts, key, configs))
    ranking = collect_bounded(rank_configs(table.read()), len(configs), "settings")
    for config in ranking:
        logger.info("config %s: mean F1 %.3f", config.config_name, config.mean_f1)
    best_name = ranking[0].config_name if ranking else None
    logger.info("the best config is %s", best_name)
    return best_name
