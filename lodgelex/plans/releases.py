"""Create and restore reproducible dataset releases."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from lodgelex.errors import TableExistsError, VersionMismatchError
from lodgelex.operators.features import review_features
from lodgelex.operators.tfidf import TfidfModel
from lodgelex.plans.vectorize import split_and_fit
from lodgelex.plans.version import Version
from lodgelex.settings import BuildSettings, LabelThresholds, SplitSettings


@dataclass(frozen=True)
class Release:
    """The artifacts and settings of a restored dataset version."""

    features: DataFrame
    train_split: DataFrame
    vectorizer: TfidfModel
    settings: BuildSettings


def create_release(
    version: Version, raw: DataFrame, settings: BuildSettings = BuildSettings()
) -> None:
    """Save the features, train split and vectorizer built from ``raw`` as a new version.

    The vectorizer is written last, so an interrupted run can safely be retried.
    """
    if version.vectorizer.exists():
        raise TableExistsError(
            f"the version {version.label} exists; choose a new label"
        )
    features = review_features(raw, settings.cuts, rules=settings.rules)
    version.features.save(features, properties={"cuts": asdict(settings.cuts)})
    commit = version.features.head()
    split_and_fit(
        version.features.read(commit), version, settings, {"source": commit.fingerprint}
    )


def restore_release(version: Version) -> Release:
    """Verify a version's files against their fingerprints and load it without rebuilding."""
    features_commit = version.features.verify()
    split_commit = version.train_split.verify()
    version.vectorizer.verify()
    version.check_split()
    if split_commit.properties.get("source") != features_commit.fingerprint:
        raise VersionMismatchError(
            f"the train split of {version.label} is not from its features"
        )
    vectorizer = version.load_vectorizer()
    settings = BuildSettings(
        LabelThresholds(**features_commit.properties["cuts"]),
        SplitSettings(**split_commit.properties["split"]),
        vectorizer.settings,
        version.rules(),
    )
    return Release(
        version.features.read(features_commit),
        version.train_split.read(split_commit),
        vectorizer,
        settings,
    )
