"""Merge-on-read tables that support upserts without a full rewrite for each batch."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from lodgelex.errors import ColumnMismatchError
from lodgelex.functions.sql import quoted
from lodgelex.operators.joins import can_broadcast, prefilter_by_keys, table_bytes_expr
from lodgelex.sources.tables import Commit, Part, StreamBatch, Table, column_types

# Number of pending change batches that triggers compaction.
MAX_PENDING_BATCHES = 8
# Compaction rewrites the whole table once the changes reach this fraction of its rows.
REWRITE_SHARE = 0.25


class KeyedTable(Table):
    """A merge-on-read table that upserts rows by key.

    ``combine`` reduces rows to one per key, for example by keeping the latest or summing counts.
    It must give the same result whether applied once or incrementally. A merge writes only its
    batch, and a read combines the pending batches with only the earlier rows that share their keys.
    All other rows are returned as saved, including duplicate keys. Data size affects the join
    strategy and compaction timing, but never the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path)
        self.keys = keys
        self.combine = combine

    def merge(self, df: DataFrame, batch: StreamBatch | None = None) -> int:
        """Upsert ``df`` and return its number of distinct keys.

        New columns are added to the schema and are null for existing rows.
        """
        previous = self.latest()
        if previous is None:
            return self.save(self.combine(df), batch=batch)
        table_types = column_types(previous.schema)
        input_types = column_types(df.schema)
        if not table_types.items() <= input_types.items():
            raise ColumnMismatchError(
                f"{self.path} has columns {table_types}, not {input_types}"
            )
        snapshot = self._with_changes(previous, self.combine(df))
        snapshot, part = (
            replace(snapshot, columns=df.schema.jsonValue()),
            snapshot.changes[-1],
        )
        if len(snapshot.changes) >= MAX_PENDING_BATCHES:
            snapshot = self._compacted(snapshot)
        self._publish(snapshot, None, batch)
        return part.n_rows

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table at ``commit`` (default: latest) with pending changes applied."""
        return self._shown(self._merged(commit or self.head()))

    def keys_of(self, commit: Commit) -> Sequence[str]:
        """Return the key columns for ``commit``."""
        return self.keys

    def narrowed(self, commit: Commit, columns: Sequence[str]) -> Commit:
        """Return a snapshot for reading the keys and ``columns``.

        No columns are pruned, because ``combine`` may use any of them.
        """
        return commit

    def difference(self, old: Commit, new: Commit, columns: Sequence[str]) -> DataFrame:
        """Diff two snapshots on ``columns``. ``delta`` is +1 for an added row, -1 if removed.

        If there were only appends, only the new parts are read. If there were only merges, only the
        merged keys are compared.
        """
        diff_cols = [
            *(key for key in self.keys_of(new) if key in self.keys_of(old)),
            *columns,
        ]
        old, new = self.narrowed(old, columns), self.narrowed(new, columns)
        old_df, new_df = self.read(old), self.read(new)
        new_parts = tuple(part for part in new.parts if part not in old.parts)
        new_changes = [part for part in new.changes if part not in old.changes]
        if (
            new_parts
            and new.changes == old.changes
            and set(old.parts) <= set(new.parts)
        ):
            old_df, new_df = old_df.limit(0), self.read(
                replace(new, parts=new_parts, changes=())
            )
        elif new_changes and new.parts == old.parts:
            old_df = self._match_keys(old_df, new_changes, new, "left_semi")
            if old.changes:
                new_df = self._match_keys(new_df, new_changes, new, "left_semi")
            else:
                new_df = self._shown(self._merged(new, only_changed=True))
        removed_df, added_df = (
            df.select(*diff_cols, lit(sign).alias("delta"))
            for df, sign in ((old_df, -1), (new_df, 1))
        )
        diff_df = (
            removed_df.union(added_df)
            .groupBy(*diff_cols)
            .agg(expr("sum(delta) AS delta"))
        )
        return diff_df.filter("delta <> 0")

    def _with_changes(self, previous: Commit, changes: DataFrame) -> Commit:
        """Write a batch with one row per key and append it to the pending changes."""
        key_bytes = table_bytes_expr(*(f"string({quoted(key)})" for key in self.keys))
        part = self._write(changes, previous.number + 1, key_bytes=key_bytes)
        return replace(previous, changes=(*previous.changes, part))

    def _yields_to_changes(self, part: Part, commit: Commit) -> bool:
        """Return whether changes are known to overwrite rows in ``part`` without combining."""
        return False

    def _shown(self, merged_df: DataFrame) -> DataFrame:
        """Return the view of the merged rows that is exposed to readers."""
        return merged_df

    def _merged(self, commit: Commit, only_changed: bool = False) -> DataFrame:
        if not commit.changes:
            return self._scan(commit.parts, commit)
        parts_by_changes: dict[tuple[Part, ...], list[Part]] = {}
        for part in commit.parts:
            later_changes = tuple(
                change for change in commit.changes if change.commit >= part.commit
            )
            parts_by_changes.setdefault(later_changes, []).append(part)
        unchanged_dfs = []
        dfs_to_combine = [self._scan(commit.changes, commit)]
        for later_changes, parts in parts_by_changes.items():
            base_df = self._scan(parts, commit)
            if later_changes:
                if not all(self._yields_to_changes(part, commit) for part in parts):
                    dfs_to_combine.append(
                        self._match_keys(base_df, later_changes, commit, "left_semi")
                    )
                base_df = self._match_keys(base_df, later_changes, commit, "left_anti")
            unchanged_dfs.append(base_df)
        combined_df = self.combine(reduce(DataFrame.unionByName, dfs_to_combine))
        return (
            combined_df
            if only_changed
            else reduce(DataFrame.unionByName, [*unchanged_dfs, combined_df])
        )

    def _match_keys(
        self, df: DataFrame, changes: Sequence[Part], commit: Commit, how: str
    ) -> DataFrame:
        """Apply a null-safe semi or anti join against the keys of ``changes``.

        If the keys are too large to broadcast, prefilter so that few unmatched rows are shuffled.
        """
        changes_df = self._scan(changes, commit)
        keys_df = changes_df.selectExpr(
            *(f"{quoted(key)} AS _touched_{i}" for i, key in enumerate(self.keys))
        )
        join_expr = " AND ".join(
            f"{quoted(key)} <=> _touched_{i}" for i, key in enumerate(self.keys)
        )
        if can_broadcast(sum(part.key_bytes for part in changes)):
            return df.join(broadcast(keys_df), expr(join_expr), how)
        candidates_df, unmatched_df = prefilter_by_keys(
            df, changes_df, self.keys, sum(part.n_rows for part in changes)
        )
        joined_df = candidates_df.join(keys_df.hint("merge"), expr(join_expr), how)
        return unmatched_df.union(joined_df) if how == "left_anti" else joined_df

    def _compacted(self, snapshot: Commit) -> Commit:
        """Compact the pending changes into one batch.

        Rewrite the whole table instead if the changes are large or interleaved with appends.
        """
        n_changed = sum(part.n_rows for part in snapshot.changes)
        interleaved = (
            max(part.commit for part in snapshot.parts) > snapshot.changes[0].commit
        )
        if interleaved or n_changed >= REWRITE_SHARE * snapshot.n_rows:
            return self._rewritten(snapshot)
        compacted_part = self._write(
            self.combine(self._scan(snapshot.changes, snapshot)), snapshot.number + 1
        )
        key_bytes = sum(part.key_bytes for part in snapshot.changes)
        return replace(
            snapshot, changes=(replace(compacted_part, key_bytes=key_bytes),)
        )

    def _consolidated(self, snapshot: Commit) -> Commit:
        return (
            self._rewritten(snapshot)
            if snapshot.changes
            else super()._consolidated(snapshot)
        )

    def _rewritten(self, snapshot: Commit) -> Commit:
        part = self._write(self._merged(snapshot), snapshot.number + 1)
        return replace(snapshot, parts=(part,), changes=())
