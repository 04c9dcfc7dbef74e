"""A model version: a train split and the vectorizer and models fitted on it.

Term indices are only valid for their vocabulary, and a vocabulary is only valid for the split it
was fitted on. Each stored artifact therefore records the fingerprint of its upstream artifact,
and loading fails on a mismatch.
"""

from collections.abc import Mapping
from dataclasses import asdict, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lodgelex.errors import VersionMismatchError
from lodgelex.models.linear import LinearModel, TermMatrix
from lodgelex.operators.tfidf import TfidfModel
from lodgelex.settings import ReviewRules, VectorizerSettings
from lodgelex.sources.formats import Csv
from lodgelex.sources.tables import Commit, Table
from lodgelex.sources.vector_table import VectorTable

CLASSIFIER = "classifier"

# Train splits up to this many rows are left uncompressed for manual inspection.
MAX_PLAIN_SPLIT_ROWS = 100_000


class Scorer(NamedTuple):
    """A linear model and the vectorizer that produced its training features."""

    version_label: str
    vectorizer: TfidfModel
    model: LinearModel


class Version:
    """The tables stored under one version label."""

    def __init__(self, spark: SparkSession, path: str, label: str):
        self.spark = spark
        self.path = path
        self.label = label
        self.features = self.table("features")
        self.train_split = Table(spark, f"{path}/train_split", Csv(verbatim_text=True))
        self.term_statistics = self.table("term_statistics")
        self.vectorizer = self.table("vectorizer")
        self.vectors = VectorTable(spark, f"{path}/vectors")

    def table(self, name: str) -> Table:
        """Return the named table of this version."""
        return Table(self.spark, f"{self.path}/{name}")

    def rules(self) -> ReviewRules:
        """Return the rules saved with the train split, used to clean new text for inference."""
        return ReviewRules(
            **(self.train_split.latest() or Commit()).properties.get("rules", {})
        )

    def save_split(
        self, train: DataFrame, properties: Mapping[str, Any], n_rows: int
    ) -> None:
        """Save the train split as CSV, gzipped if ``n_rows`` exceeds ``MAX_PLAIN_SPLIT_ROWS``."""
        should_compress = n_rows > MAX_PLAIN_SPLIT_ROWS
        file_format = replace(self.train_split.file_format, gzipped=should_compress)
        Table(self.spark, self.train_split.path, file_format).save(
            train, properties=properties
        )

    def save_vectorizer(
        self,
        model: TfidfModel,
        corpus_fingerprint: str,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Save the vocabulary with its settings and the fingerprint of its training corpus."""
        metadata = {
            "settings": asdict(model.settings),
            "n_documents": model.n_documents,
            "n_bytes": model.n_bytes,
            "corpus_fingerprint": corpus_fingerprint,
        }
        vocabulary = model.require_terms().vocabulary
        self.vectorizer.save(vocabulary, properties={**metadata, **(properties or {})})

    def load_vectorizer(self) -> TfidfModel:
        """Load the vectorizer from its latest commit."""
        return self._vectorizer_at(self.vectorizer.head())

    def check_split(self, train_split: Table | None = None) -> None:
        """Raise if the vectorizer was not fitted on ``train_split`` (default: this version's)."""
        train_split = train_split or self.train_split
        expected_fingerprint = self.vectorizer.head().properties["corpus_fingerprint"]
        if train_split.head().fingerprint != expected_fingerprint:
            raise VersionMismatchError(
                f"the vectorizer of {self.label} was not fitted on {train_split.path}"
            )

    def lineage(self) -> dict[str, Any]:
        """Return the lineage properties identifying the current vectorizer and its corpus."""
        return self._lineage(self.vectorizer.head())

    def check_lineage(self, table: Table) -> tuple[Commit, TfidfModel]:
        """Return the table's latest commit and this vectorizer, raising on a lineage mismatch."""
        commit = table.head()
        vectorizer = self.vectorizer.head()
        if (
            commit.properties.get("vectorizer")
            != self._lineage(vectorizer)["vectorizer"]
        ):
            raise VersionMismatchError(
                f"{table.path} was not made with the present vectorizer of {self.label}"
            )
        return commit, self._vectorizer_at(vectorizer)

    def save_model(self, model: LinearModel, name: str = CLASSIFIER) -> None:
        """Save a model that was trained on vectors from this version's vectorizer."""
        metadata = {
            "outputs": list(model.outputs),
            "intercepts": list(model.intercepts),
        }
        self.table(name).save(
            model.matrix.rows, properties={**metadata, **self.lineage()}
        )

    def load_scorer(
        self, name: str = CLASSIFIER, model_from: "Version | None" = None
    ) -> Scorer:
        """Load this version's vectorizer and a model, which must have been trained with it."""
        table = (model_from or self).table(name)
        commit, vectorizer = self.check_lineage(table)
        outputs = commit.properties["outputs"]
        intercepts = commit.properties["intercepts"]
        matrix = TermMatrix(table.read(commit), commit.n_rows, len(outputs))
        return Scorer(self.label, vectorizer, LinearModel(matrix, outputs, intercepts))

    def _lineage(self, vectorizer: Commit) -> dict[str, Any]:
        return {
            "vectorizer": {
                "version": self.label,
                "fingerprint": vectorizer.fingerprint,
                "settings": vectorizer.properties["settings"],
                "corpus_fingerprint": vectorizer.properties["corpus_fingerprint"],
            }
        }

    def _vectorizer_at(self, commit: Commit) -> TfidfModel:
        return TfidfModel(
            vocabulary=self.vectorizer.read(commit),
            settings=VectorizerSettings(**commit.properties["settings"]),
            n_documents=commit.properties["n_documents"],
            n_features=commit.n_rows,
            n_bytes=commit.properties["n_bytes"],
        )
