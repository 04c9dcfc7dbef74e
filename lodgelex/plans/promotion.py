"""Retrain the model and promote the best version to serving."""

import logging

from pyspark.sql import DataFrame

from lodgelex.errors import TableExistsError
from lodgelex.functions.sql import literal, unpivot_records
from lodgelex.models.evaluation import classification_report
from lodgelex.operators.validation import is_known_label
from lodgelex.plans.training import ClassifierKind, classify_reviews, train_classifier
from lodgelex.plans.vectorize import vectorize
from lodgelex.plans.version import Version
from lodgelex.plans.workspace import Workspace
from lodgelex.settings import BuildSettings

logger = logging.getLogger(__name__)

TRIAL_PREDICTIONS = "trial_predictions"


def retrain_and_promote(
    workspace: Workspace,
    features: DataFrame,
    version_label: str,
    holdout_texts: DataFrame,
    settings: BuildSettings = BuildSettings(),
    kind: ClassifierKind = "bayes",
) -> Version:
    """Train a candidate on ``features``, promote it if better, and return the serving version.

    ``holdout_texts`` has ``text_id``, ``clean_review`` and ``given_label``, and is used only for
    evaluation. The candidate replaces the serving version only if its mean F1 on those texts is
    higher. The scores and selection are written last, in one commit to ``workspace.serving``, so an
    interrupted run leaves the previous version serving. The version not selected remains loadable.
    """
    baseline_versions = (
        [workspace.serving_version()] if workspace.serving.exists() else []
    )
    if any(version.label == version_label for version in baseline_versions):
        raise TableExistsError(
            f"the version {version_label} is serving; choose a new label"
        )
    candidate = workspace.version(version_label)
    train_classifier(candidate, vectorize(features, candidate, settings), kind)

    scores = {
        version.label: _evaluate_version(version, holdout_texts)
        for version in (*baseline_versions, candidate)
    }
    best_label = max(scores, key=scores.get)
    records = (
        {
            "version_label": literal(name),
            "mean_f1": literal(f1),
            "serving": literal(name == best_label),
        }
        for name, f1 in scores.items()
    )
    results = workspace.spark.sql(f"SELECT {unpivot_records(records)}")
    workspace.serving.save(results, properties={"label": best_label})
    logger.info("mean F1 by version: %s; %s serves", scores, best_label)
    return workspace.version(best_label)


def _evaluate_version(version: Version, texts: DataFrame) -> float:
    """Score ``texts`` with a version's saved models, save the predictions and return mean F1."""
    labelled_texts = texts.filter(is_known_label("given_label"))
    predictions = version.table(TRIAL_PREDICTIONS)
    predictions.save(
        classify_reviews(
            version.load_scorer(), labelled_texts, ["text_id", "given_label"]
        )
    )
    return classification_report(predictions.read(), "given_label").first().mean_f1
