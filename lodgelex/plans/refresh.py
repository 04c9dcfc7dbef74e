"""Incrementally refresh a vectorizer as its feature table changes.

A version stores the counts of all terms, including pruned ones, and the number of the table commit
they were computed from. A refresh subtracts the counts for text updated or deleted since that
commit and adds the counts for new text.
"""

from pyspark.sql import DataFrame

from lodgelex.errors import TableExistsError, VersionMismatchError
from lodgelex.functions.sql import literal
from lodgelex.operators import terms
from lodgelex.operators.features import select_text_and_label
from lodgelex.operators.tfidf import TfidfModel, fit_statistics
from lodgelex.plans.feature_store import merge_backlog
from lodgelex.plans.feature_table import FeatureTable
from lodgelex.plans.version import Version
from lodgelex.settings import LabelThresholds, ReviewRules, VectorizerSettings
from lodgelex.sources.keyed_table import KeyedTable
from lodgelex.sources.tables import Commit


def fit_refreshable(
    table: KeyedTable,
    version: Version,
    settings: VectorizerSettings = VectorizerSettings(),
) -> TfidfModel:
    """Fit a vectorizer on the full feature table and save the statistics needed to refresh it."""
    commit = table.head()
    statistics = terms.term_statistics(
        table.read(commit), "clean_review", settings.ngram_max
    )
    return _fit_and_store(statistics, commit, version, settings)


def refresh_vectorizer(
    table: KeyedTable, old_version: Version, new_version: Version
) -> TfidfModel:
    """Save the equivalent of a full refit as ``new_version``, tokenizing only the changed rows."""
    properties = old_version.vectorizer.head().properties
    if "table_commit" not in properties:
        raise VersionMismatchError(
            f"the version {old_version.label} kept no counts to refresh"
        )
    base_commit = table.commit(properties["table_commit"])
    head_commit = table.head()
    if base_commit.fingerprint != properties["corpus_fingerprint"]:
        raise VersionMismatchError(
            f"the version {old_version.label} was not fitted on {table.path}"
        )

    settings = VectorizerSettings(**properties["settings"])
    changed_rows = table.difference(base_commit, head_commit, ["clean_review"])
    term_deltas = terms.term_statistics(
        changed_rows, "clean_review", settings.ngram_max, copies="delta"
    )
    statistics = terms.sum_statistics(
        old_version.term_statistics.read().unionByName(term_deltas)
    )
    return _fit_and_store(
        statistics.filter("df > 0"), head_commit, new_version, settings
    )


def store_vectors(table: KeyedTable, version: Version) -> DataFrame:
    """Save and return a vector for each review in the table snapshot the version was fitted on."""
    commit = table.commit(version.vectorizer.head().properties["table_commit"])
    reviews = table.read(table.narrowed(commit, ["clean_review", "sentiment"]))
    id_columns = [
        name for name in (*table.keys_of(commit), "event_id") if name in reviews.columns
    ]
    vectors = version.load_vectorizer().transform(
        select_text_and_label(reviews, *id_columns), factored=True
    )
    versioned_vectors = vectors.selectExpr(
        "*", f"{literal(version.label)} AS model_version"
    )
    version.vectors.save(versioned_vectors, properties=version.lineage())
    return version.vectors.read()


def apply_feed(
    table: FeatureTable,
    change_feed: DataFrame,
    old_version: Version,
    new_version: Version,
    thresholds: LabelThresholds = LabelThresholds(),
    rules: ReviewRules = ReviewRules(),
) -> DataFrame:
    """Merge a change feed into the table, refresh the vectorizer and rebuild the vectors."""
    merge_backlog(table, change_feed, thresholds, rules)
    refresh_vectorizer(table, old_version, new_version)
    return store_vectors(table, new_version)


def _fit_and_store(
    statistics: DataFrame,
    commit: Commit,
    version: Version,
    settings: VectorizerSettings,
) -> TfidfModel:
    if version.vectorizer.exists():
        raise TableExistsError(
            f"the version {version.label} exists; choose a new label"
        )
    version.term_statistics.save(statistics)
    model = fit_statistics(version.term_statistics.read(), settings)
    version.save_vectorizer(model, commit.fingerprint, {"table_commit": commit.number})
    return version.load_vectorizer()
