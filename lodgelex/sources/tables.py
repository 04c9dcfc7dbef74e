"""Tables with atomic writes, backed by a commit log.

Spark's overwrite mode clears a directory before writing, so the table is lost if the job fails or
reads the table it is replacing. Here each write goes to a new directory, and a small numbered
commit file then lists the directories that make up the table::

    <table>/part-<id>/                 immutable Parquet or CSV files
    <table>/_commits/0000000007.json   schema, parts with row counts and fingerprints, properties

Files are never deleted, so a DataFrame keeps reading the snapshot it was created from. Concurrent
writers are not supported.
"""

import json
import sys
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgelex.errors import (
    ColumnMismatchError,
    DamagedTableError,
    InvalidSettingError,
    MissingTableError,
    TableExistsError,
)
from lodgelex.functions.hashing import combine_fingerprints, table_fingerprint
from lodgelex.functions.sql import quoted
from lodgelex.session import observe_metrics
from lodgelex.sources import files
from lodgelex.sources.formats import Csv, Parquet

SaveMode = Literal["replace", "append", "fail"]
SAVE_MODES = ("replace", "append", "fail")

# Streaming appends one part per micro-batch. Above this limit, small parts are compacted.
MAX_PARTS = 256


class StreamBatch(NamedTuple):
    """A streaming micro-batch identifier. Tables track the last committed batch per query."""

    query_id: str
    batch_id: int


@dataclass(frozen=True)
class Part:
    """Metadata for one data directory, including the ``commit`` it was written for.

    For change batches, ``key_bytes`` is the estimated broadcast size of the keys.
    """

    folder: str
    n_rows: int
    fingerprint: str
    commit: int = 0
    key_bytes: int = sys.maxsize


@dataclass(frozen=True)
class Commit:
    """A table snapshot. ``changes`` holds a keyed table's pending change batches.

    ``properties`` apply only to this snapshot; ``traits`` persist until the table is replaced.
    """

    number: int = 0
    columns: Mapping[str, Any] = field(default_factory=dict)
    parts: tuple[Part, ...] = ()
    changes: tuple[Part, ...] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)
    traits: Mapping[str, Any] = field(default_factory=dict)
    last_batches: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> "Commit":
        """Deserialize a commit from JSON."""
        payload = json.loads(text)
        for key in ("parts", "changes"):
            payload[key] = tuple(Part(**part) for part in payload[key])
        return cls(**payload)

    @property
    def schema(self) -> StructType:
        """The table schema at this commit."""
        return StructType.fromJson(self.columns)

    @property
    def n_rows(self) -> int:
        """The number of stored rows, including pending changes."""
        return sum(part.n_rows for part in self.parts + self.changes)

    @property
    def fingerprint(self) -> str:
        """A content fingerprint of the stored rows, independent of file layout."""
        return combine_fingerprints(
            part.fingerprint for part in self.parts + self.changes
        )


def check_mode(mode: str) -> None:
    """Raise ``InvalidSettingError`` if the save mode is not supported."""
    if mode not in SAVE_MODES:
        raise InvalidSettingError(f"the save mode is one of {SAVE_MODES}, not {mode!r}")


def column_types(schema: StructType) -> dict[str, str]:
    """Map each column name to its data type, ignoring nullability."""
    return {column.name: column.dataType.simpleString() for column in schema}


class Table:
    """A directory of Parquet or CSV parts with a commit log."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: Parquet | Csv = Parquet()
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format

    def latest(self) -> Commit | None:
        """Return the latest commit, or ``None`` if nothing has been committed."""
        file_name = files.last_match(self.spark, f"{self.path}/_commits", "*.json")
        return self.commit(int(file_name.removesuffix(".json"))) if file_name else None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.latest() is not None

    def head(self) -> Commit:
        """Return the latest commit, or raise ``MissingTableError`` if there is none."""
        commit = self.latest()
        if commit is None:
            raise MissingTableError(f"there is no finished table at {self.path}")
        return commit

    def commit(self, number: int) -> Commit:
        """Load a commit by its number."""
        return Commit.parse(files.read_text(self.spark, self._commit_path(number)))

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table at ``commit`` (default: latest)."""
        commit = commit or self.head()
        if commit.changes:
            raise TypeError(f"{self.path} has merged changes; open it as a keyed table")
        return self._scan(commit.parts, commit)

    def holds(self, batch: StreamBatch) -> bool:
        """Return whether this micro-batch has already been committed."""
        last_batches = (self.latest() or Commit()).last_batches
        return last_batches.get(batch.query_id, -1) >= batch.batch_id

    def save(
        self,
        df: DataFrame,
        mode: SaveMode = "replace",
        properties: Mapping[str, Any] | None = None,
        batch: StreamBatch | None = None,
        traits: Mapping[str, Any] | None = None,
    ) -> int:
        """Write ``df`` and return its row count. ``df`` may safely read from this same table.

        ``properties`` and ``traits`` must be JSON-serializable. Appends keep the existing traits.
        """
        check_mode(mode)
        previous = self.latest() or Commit()
        if previous.number and mode == "fail":
            raise TableExistsError(f"the table at {self.path} exists")
        if previous.number and mode == "append":
            table_types = column_types(previous.schema)
            input_types = column_types(df.schema)
            if table_types != input_types:
                raise ColumnMismatchError(
                    f"{self.path} has columns {table_types}, not {input_types}"
                )
            part = self._write(
                df.selectExpr(*map(quoted, table_types)), previous.number + 1
            )
            snapshot = replace(previous, parts=(*previous.parts, part))
            if len(snapshot.parts) > MAX_PARTS:
                snapshot = self._consolidated(snapshot)
        else:
            part = self._write(df, previous.number + 1)
            schema_json = df.schema.jsonValue()
            snapshot = replace(
                previous,
                columns=schema_json,
                parts=(part,),
                changes=(),
                traits=traits or {},
            )
        self._publish(snapshot, properties, batch)
        return part.n_rows

    def verify(self) -> Commit:
        """Validate the data files against the latest commit's fingerprint and return the commit."""
        commit = self.head()
        stored_df = self._scan(commit.parts + commit.changes, commit)
        actual_fingerprint = stored_df.selectExpr(
            table_fingerprint(stored_df.columns)
        ).first()[0]
        if actual_fingerprint != commit.fingerprint:
            raise DamagedTableError(
                f"{self.path} holds {actual_fingerprint}, not {commit.fingerprint}"
            )
        return commit

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number:010d}.json"

    def _scan(self, parts: Iterable[Part], commit: Commit) -> DataFrame:
        folders = [files.escape_glob(f"{self.path}/{part.folder}") for part in parts]
        return self.file_format.read(self.spark, folders, commit.schema)

    def _write(self, df: DataFrame, commit: int, **metrics: str) -> Part:
        folder = f"part-{uuid.uuid4().hex}"
        observed_df, observation = observe_metrics(
            df, n_rows="count(*)", fingerprint=table_fingerprint(df.columns), **metrics
        )
        self.file_format.write(observed_df, f"{self.path}/{folder}")
        return Part(folder, commit=commit, **observation.get)

    def _consolidated(self, snapshot: Commit) -> Commit:
        """Compact the smaller half of the parts into one, leaving the larger parts unchanged."""
        sorted_parts = sorted(snapshot.parts, key=lambda part: part.n_rows)
        midpoint = len(snapshot.parts) // 2
        compacted_part = self._write(
            self._scan(sorted_parts[:midpoint], snapshot), snapshot.number + 1
        )
        return replace(snapshot, parts=(*sorted_parts[midpoint:], compacted_part))

    def _publish(
        self,
        snapshot: Commit,
        properties: Mapping[str, Any] | None,
        batch: StreamBatch | None,
    ) -> None:
        commit = replace(
            snapshot,
            number=snapshot.number + 1,
            properties=dict(properties or {}),
            last_batches={**snapshot.last_batches, **dict([batch] if batch else [])},
        )
        commit_json = json.dumps(asdict(commit), indent=1)
        files.write_text_atomically(
            self.spark, self._commit_path(commit.number), commit_json
        )


def all_built_from(source: object, tables: Iterable[Table]) -> bool:
    """Return whether every table has a latest commit with a matching ``source`` property."""
    normalized_source = json.loads(json.dumps(source))
    commits = (table.latest() or Commit() for table in tables)
    return all(
        commit.properties.get("source") == normalized_source for commit in commits
    )
