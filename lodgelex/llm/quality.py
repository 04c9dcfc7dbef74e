"""Train a quality classifier from few labels using co-training (Blum and Mitchell, 1998).

One logistic regression uses only text features and another only metadata. In each round both score
all unlabelled documents, and each trains on the other's high-confidence pseudo-labels. Both are
calibrated on held-out labels, and their log-odds are combined into the final score.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    greatest,
    lit,
    struct,
    xxhash64,
)

from lodgelex.errors import InvalidSettingError
from lodgelex.llm.corpus import stage, without_ids
from lodgelex.llm.factorization import sigmoid
from lodgelex.llm.quality_views import VIEWS, build_view_columns, to_view_matrix
from lodgelex.llm.samples import bounded_sample, sample_labels

# Labelled documents are split into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class CoTrainingSettings:
    """Configuration for co-training.

    ``metadata`` lists the columns of the metadata view. The models are fitted on seeded samples: up
    to ``max_train_rows`` labelled documents, plus up to ``pseudo_rows`` in each of ``rounds`` for
    which a view's calibrated probability reaches ``confidence``. Pseudo-labels have sample weight
    ``pseudo_weight``; real labels have weight 1.
    """

    metadata: Sequence[str] = ("source", "lang", "n_chars")
    rounds: int = 3
    confidence: float = 0.95
    pseudo_weight: float = 0.3
    max_train_rows: int = 20_000
    pseudo_rows: int = 5_000
    seed: int = 0

    def __post_init__(self) -> None:
        sizes_valid = (
            min(self.max_train_rows, self.pseudo_rows, len(self.metadata)) >= 1
        )
        if not (sizes_valid and 0.5 < self.confidence < 1 and self.pseudo_weight > 0):
            raise InvalidSettingError(f"these settings make no sense: {self}")


@dataclass(frozen=True)
class QualityScores:
    """The result of co-training.

    For every row, ``scores`` has ``doc_id``, the calibrated ``content_score`` and
    ``metadata_score``, and the combined ``score``: the probability that the document is high
    quality. ``pseudo_labels`` counts the pseudo-labels each view received from the other.
    """

    scores: DataFrame
    pseudo_labels: dict[str, int]


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityScores:
    """Score all ``docs``, given ``labels`` with a 0/1 ``label`` by ``doc_id`` for a subset.

    Null text is treated as empty, and null metadata as its own category. Null labels and IDs are
    not used as labelled examples. Duplicate rows count once in training but are each scored. If the
    labels contain only one class, every document gets that class; with no labels, all scores are
    0.5. Empty input produces empty output. Other columns are ignored.
    """
    features = stage(
        docs.select("doc_id", *build_view_columns(docs, settings.metadata))
    )
    label_sample = stage(
        sample_labels(features, labels, settings.max_train_rows, settings.seed)
    )
    labelled = (
        features.join(broadcast(label_sample), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max(struct(*VIEWS)).alias("views"))
        .select("draw", "label", "views.*")
        .toArrow()
        .sort_by("draw")
    )
    is_holdout = labelled["draw"].to_numpy() % CALIBRATION_FOLDS == 0
    calibration = labelled.filter(is_holdout)
    training = labelled.filter(~is_holdout)
    prior = _logit((labelled["label"].to_numpy().sum() + 0.5) / (len(labelled) + 1))
    learners = [_Learner.start(view, prior, training, calibration) for view in VIEWS]

    unlabelled = without_ids(features, label_sample, len(labelled))
    for round_idx in range(settings.rounds):
        rows = _sample_confident_rows(unlabelled, learners, settings, round_idx)
        learners = [
            student.taught(
                rows, teacher.logits(rows[teacher.view]), calibration, settings
            )
            for student, teacher in zip(learners, reversed(learners), strict=True)
        ]

    scores = features.select(
        "doc_id", *(learner.column() for learner in learners)
    ).select(
        "doc_id",
        *(_sigmoid(col(view)).alias(f"{view}_score") for view in VIEWS),
        _sigmoid(sum(map(col, VIEWS)) - prior).alias("score"),
    )
    return QualityScores(
        scores,
        {learner.view: len(learner.labels) - len(training) for learner in learners},
    )


@dataclass(frozen=True)
class _Learner:
    """A calibrated linear model for one view, with its accumulated training examples."""

    view: str
    prior: float
    examples: np.ndarray
    labels: np.ndarray
    importance: np.ndarray
    coefficients: np.ndarray | None = None

    @classmethod
    def start(
        cls, view: str, prior: float, training: pa.Table, calibration: pa.Table
    ) -> "_Learner":
        examples = to_view_matrix(view, training[view])
        labels = training["label"].to_numpy()
        return cls(view, prior, examples, labels, np.ones(len(labels)))._fitted(
            calibration
        )

    def taught(
        self,
        rows: pa.Table,
        teacher_logits: np.ndarray,
        calibration: pa.Table,
        settings: CoTrainingSettings,
    ) -> "_Learner":
        is_confident = np.abs(teacher_logits) >= _logit(settings.confidence)
        if not is_confident.any():
            return self
        return _Learner(
            self.view,
            self.prior,
            np.vstack(
                [
                    self.examples,
                    to_view_matrix(self.view, rows[self.view])[is_confident],
                ]
            ),
            np.append(self.labels, teacher_logits[is_confident] > 0),
            np.append(
                self.importance, np.full(is_confident.sum(), settings.pseudo_weight)
            ),
        )._fitted(calibration)

    def logits(self, values: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return _predict_logits(to_view_matrix(self.view, values), self.coefficients)

    def column(self) -> Column:
        view, coefficients = self.view, self.coefficients

        def predict_batch(values: pa.Array) -> pa.Array:
            return pa.array(_predict_logits(to_view_matrix(view, values), coefficients))

        return arrow_udf(predict_batch, "double")(view).alias(view)

    def _fitted(self, calibration: pa.Table) -> "_Learner":
        """Fit the model and apply Platt scaling, which stays near the identity with few labels."""
        prior_mean = np.append(self.prior, np.zeros(self.examples.shape[1]))
        raw_coefficients = _fit_logistic(
            self.examples, self.labels, self.importance, prior_mean
        )
        logits = _predict_logits(
            to_view_matrix(self.view, calibration[self.view]), raw_coefficients
        )
        shift, scale = _fit_logistic(
            logits[:, None],
            calibration["label"].to_numpy(),
            importance=np.ones(len(logits)),
            prior=np.array([0.0, 1.0]),
        )
        coefficients = scale * raw_coefficients
        coefficients[0] += shift
        return replace(self, coefficients=coefficients)


def _sample_confident_rows(
    unlabelled: DataFrame,
    learners: list[_Learner],
    settings: CoTrainingSettings,
    round_idx: int,
) -> pa.Table:
    """Score all unlabelled rows and sample those where either view meets the confidence threshold."""
    max_abs_logit = greatest(*(F.abs(learner.column()) for learner in learners))
    confident = unlabelled.filter(
        max_abs_logit >= _logit(settings.confidence)
    ).withColumn("draw", xxhash64("doc_id", lit(settings.seed), lit(round_idx)))
    return bounded_sample(confident, confident.count(), settings.pseudo_rows).toArrow()


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _predict_logits(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return coefficients[0] + features @ coefficients[1:]


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, importance: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps and return the intercept and weights.

    ``importance`` holds the sample weights, and ``prior`` is the mean of a unit-variance Gaussian
    prior. The loss is strictly convex and decreases at every step, so the loop converges to its
    minimum.
    """
    design_matrix = np.hstack([np.ones((len(features), 1)), features])

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = design_matrix @ coefficients
        log_loss = importance @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + 0.5 * ((coefficients - prior) ** 2).sum()

    params = prior
    while True:
        probabilities = sigmoid(design_matrix @ params)
        gradient = (
            (importance * (probabilities - labels)) @ design_matrix + params - prior
        )
        sqrt_weights = np.sqrt(importance * probabilities * (1 - probabilities))[
            :, None
        ]
        weighted_design = np.multiply(design_matrix, sqrt_weights, dtype=np.float32)
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.eye(len(prior)), gradient
        )
        prev_loss = compute_loss(params)
        while (new_loss := compute_loss(params - step)) > prev_loss:
            step /= 2
        params = params - step
        if prev_loss - new_loss < 1e-4:
            return params
