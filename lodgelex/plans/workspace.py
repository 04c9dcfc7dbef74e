"""Storage layout of the data layers under a root directory."""

import re

from pyspark.sql import SparkSession

from lodgelex.errors import InvalidSettingError
from lodgelex.plans.feature_table import FeatureTable
from lodgelex.plans.version import Version
from lodgelex.sources.formats import Csv
from lodgelex.sources.tables import Table

FEATURE_TABLE = "hotel_review_features"
FIRST_VERSION = "v1"


class Workspace:
    """The tables that the jobs build. Raw input is stored separately and is read-only."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landed_headers = self._table("landing/headers")
        self.landed_records = self._table("landing/records")
        self.interim = Table(spark, f"{self.root}/interim/features", Csv(gzipped=True))
        self.typed_interim = self._table("interim/typed_features")
        self.quarantine = self._table("quarantine")
        self.serving = self._table("serving")
        self.rejected_records = self._table("reports/rejected_records")
        self.streamed_rejects = self._table("reports/streamed_rejects")
        self.streamed_verdicts = self._table("reports/streamed_verdicts")
        self.file_verdicts = self._table("reports/file_verdicts")
        self.validation_report = self._table("reports/validation")

    def feature_table(self, name: str = FEATURE_TABLE) -> FeatureTable:
        """Return the named feature store table."""
        return FeatureTable(
            self.spark, f"{self.root}/feature_store/{_validate_name(name)}"
        )

    def version(self, label: str = FIRST_VERSION) -> Version:
        """Return the version (train split and models) with the given label."""
        return Version(
            self.spark, f"{self.root}/versions/{_validate_name(label)}", label
        )

    def serving_version(self) -> Version:
        """Return the version selected for serving by the latest retraining run."""
        return self.version(self.serving.head().properties["label"])

    def output(self, name: str) -> Table:
        """Return the named output table, such as predictions."""
        return self._table(f"outputs/{_validate_name(name)}")

    def _table(self, path: str) -> Table:
        return Table(self.spark, f"{self.root}/{path}")


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise InvalidSettingError(
            f"a name is letters, digits, '_', '.' and '-', not {name!r}"
        )
    return name
