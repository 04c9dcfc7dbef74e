"""The review feature table, with support for appends, upserts and deletes."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lodgelex.errors import KeyMismatchError
from lodgelex.operators.edits import DELETED, EDIT_ORDER, latest_edits
from lodgelex.operators.features import with_sentiment
from lodgelex.schema import REVIEW_KEYS
from lodgelex.session import observe_metrics
from lodgelex.settings import LabelThresholds
from lodgelex.sources.keyed_table import KeyedTable
from lodgelex.sources.tables import Commit, Part, SaveMode, StreamBatch

# Columns that are summed on merge; all others are overwritten.
_TOTALS = ("n_events",)

# Trait that records the first commit whose saved rows might take precedence over an edit.
_CONTESTED_FROM = "contested_from"


class FeatureTable(KeyedTable):
    """A feature table whose key column is recorded when it is first saved.

    Reviews from raw files are keyed by ``review_key`` and those from typed tables by ``review_id``.
    Only the latter support edits, where the latest wins. Deleting a review leaves a tombstone
    without text, which is hidden from reads and stops a late-arriving older edit from restoring it.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, ["review_id"], partial(latest_edits, totals=_TOTALS)
        )

    def keys_of(self, commit: Commit) -> Sequence[str]:
        """Return the commit's recorded key columns (possibly empty), or the default if unset."""
        return commit.traits.get("keys", self.keys)

    def narrowed(self, commit: Commit, columns: Sequence[str]) -> Commit:
        """Prune the commit's schema to ``columns`` plus the key, ordering and tombstone columns.

        Edits are merged as whole rows, so Spark cannot prune the columns automatically.
        """
        required_columns = (
            *columns,
            *self.keys,
            *self.keys_of(commit),
            *EDIT_ORDER,
            DELETED,
        )
        fields = [
            field
            for field in commit.schema
            if field.name.lower() in map(str.lower, required_columns)
        ]
        return replace(commit, columns=StructType(fields).jsonValue())

    def cuts(self) -> LabelThresholds | None:
        """Return the thresholds used to label the table, or None if they were not recorded."""
        thresholds = self.head().traits.get("cuts")
        return LabelThresholds(**thresholds) if thresholds else None

    def require_key(self, key: str, source_description: str) -> None:
        """Raise ``KeyMismatchError`` if the table exists and is not keyed by ``key``."""
        commit = self.latest()
        if commit and key not in self.keys_of(commit):
            stored_keys = " and ".join(self.keys_of(commit)) or "no key"
            raise KeyMismatchError(
                f"{source_description} are known by {key}, but the reviews in {self.path} by {stored_keys}; "
                "keep them in a table of their own"
            )

    def save(
        self,
        df: DataFrame,
        mode: SaveMode = "replace",
        properties: Mapping[str, Any] | None = None,
        batch: StreamBatch | None = None,
        traits: Mapping[str, Any] | None = None,
    ) -> int:
        """Save ``df``, recording its key column if the table is new."""
        keys = [key for key in REVIEW_KEYS if key in df.columns][:1]
        df = self._with_marker_column(df) if mode == "append" else df
        return super().save(
            df, mode, properties, batch, {"keys": keys, **(traits or {})}
        )

    def merge(self, df: DataFrame, batch: StreamBatch | None = None) -> int:
        """Upsert edits into the table. Rows flagged ``is_deleted`` delete the matching review."""
        self.require_key("review_id", "edits")
        return super().merge(self._with_marker_column(df), batch)

    def relabel(self, thresholds: LabelThresholds) -> int:
        """Overwrite the table with recomputed sentiment labels, without rereading raw data."""
        commit = self.head()
        traits = {**commit.traits, "cuts": asdict(thresholds)}
        return self.save(
            with_sentiment(self._merged(commit), thresholds), traits=traits
        )

    def _with_changes(self, previous: Commit, changes: DataFrame) -> Commit:
        """Apply ``changes`` and track which rows were saved before the table had event columns.

        Any edit supersedes those rows, unless it has neither timestamp nor ID and ties with them.
        """
        is_unordered = " AND ".join(f"{column} IS NULL" for column in EDIT_ORDER)
        observed, observation = observe_metrics(
            changes, n_unordered=f"count_if({is_unordered})"
        )
        commit = super()._with_changes(previous, observed)
        traits = dict(commit.traits)
        if observation.get["n_unordered"]:
            traits.pop(_CONTESTED_FROM, None)
        elif {*EDIT_ORDER, *_TOTALS}.isdisjoint(map(str.lower, previous.schema.names)):
            traits[_CONTESTED_FROM] = previous.number + 1
        return replace(commit, traits=traits)

    def _yields_to_changes(self, part: Part, commit: Commit) -> bool:
        return part.commit < commit.traits.get(_CONTESTED_FROM, 0)

    def _shown(self, merged: DataFrame) -> DataFrame:
        """Filter out deleted reviews and drop the tombstone column."""
        if DELETED not in merged.columns:
            return merged
        return merged.filter(f"{DELETED} IS NOT TRUE").drop(DELETED)

    def _with_marker_column(self, df: DataFrame) -> DataFrame:
        commit = self.latest()
        if commit and DELETED in commit.schema.names and DELETED not in df.columns:
            return df.withColumn(DELETED, lit(False))
        return df
