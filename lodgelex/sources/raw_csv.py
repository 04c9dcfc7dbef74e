"""Read deliveries of raw review CSV files, resolving columns from each file's own header.

Spark applies a CSV schema by position and assumes that all files share it, but deliveries may
reorder, omit or add columns. Every record is therefore parsed to the width of the widest header and
joined to its file's header, so a single query plan handles any mix of layouts.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lodgelex.functions.fields import (
    has_unclosed_quote,
    field_count,
    overflows,
    records,
    typed,
)
from lodgelex.functions.hashing import table_fingerprint
from lodgelex.functions.sql import to_select_exprs, array_of, literal, literals
from lodgelex.operators.joins import lookup_join, table_bytes_expr
from lodgelex.schema import RAW_COLUMNS
from lodgelex.session import default_settings, materialize_with_metrics
from lodgelex.sources import csv_records, files
from lodgelex.sources.formats import CSV_DIALECT

# Spark does not distinguish empty fields from missing ones, but it keeps the raw text of any record
# whose field count differs from the schema. Only those records need their fields counted.
_READ_OPTIONS = {
    **CSV_DIALECT,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "ragged",
}

# Approximate size of a parsed header relative to its raw text.
_HEADER_GROWTH = 3

# Select up to this many files with a path filter, so that the scan can prune the others.
MAX_NAMED_FILES = 5_000

# Which header names to lowercase: all, none, or only the given ones.
CaseFolding = bool | Collection[str]


def with_fields(df: DataFrame, text: str, width: int) -> DataFrame:
    """Parse CSV column ``text``, adding its first ``width`` ``fields`` and actual ``n_fields``."""
    field_names = [f"field_{i}" for i in range(width)]
    schema = ", ".join(f"{name} string" for name in (*field_names, "ragged"))
    options = literals(item for pair in _READ_OPTIONS.items() for item in pair)
    parsed_df = df.selectExpr(
        "*", f"from_csv({text}, '{schema}', map({options})) AS _record"
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_record)",
        f"{array_of(f'_record.{name}' for name in field_names)} AS fields",
        f"coalesce({field_count('_record.ragged')}, {width}) AS n_fields",
    )


def header_aggregates(key: str) -> dict[str, str]:
    """Return aggregates over ``header_text``: maximum ``width`` and estimated total ``n_bytes``."""
    return {
        "width": f"coalesce(max({field_count('header_text')}), 1)",
        "n_bytes": table_bytes_expr("header_text", f"string({key})"),
    }


class Deliveries:
    """The parsed headers and non-empty data records of a set of raw files.

    ``headers_df`` has ``file_id`` and ``header_text``, and ``size`` holds the results of its
    ``header_aggregates``. ``records_df`` has each record's ``text``. ``key`` is their join key.
    """

    def __init__(
        self,
        headers_df: DataFrame,
        size: Mapping[str, int],
        records_df: DataFrame,
        key: str,
        fold_header_case: CaseFolding = False,
    ):
        name_expr = "lower(name)" if fold_header_case else "name"
        if fold_header_case and not isinstance(fold_header_case, bool):
            name_expr = f"if(name IN ({literals(fold_header_case)}), {name_expr}, name)"
        header_expr = f"transform(slice(fields, 1, n_fields), name -> coalesce({name_expr}, '')) AS header"
        parsed_df = with_fields(headers_df, "header_text", size["width"])
        self._headers = parsed_df.selectExpr(
            *dict.fromkeys(["file_id", key]), header_expr
        )
        self._header_bytes = _HEADER_GROWTH * size["n_bytes"]
        self._records = with_fields(records_df, "text", size["width"])
        self._key = key

    @property
    def headers(self) -> DataFrame:
        """The ``file_id``, join key and ``header`` array of each file."""
        return self._headers

    def records(self, *header_exprs: str) -> DataFrame:
        """Return records with ``file_id``, ``fields`` and the given expressions over ``header``.

        A record is flagged ``rejected`` if it has more fields than its header (``n_names``).
        """
        id_cols = dict.fromkeys([self._key, "file_id"])
        headers_df = self._headers.selectExpr(
            *id_cols, "size(header) AS n_names", *header_exprs
        )
        joined_df = lookup_join(
            self._records, headers_df, [self._key], self._header_bytes
        )
        return joined_df.selectExpr("*", "n_fields > n_names AS rejected")

    def typed(self, columns: Mapping[str, str] = RAW_COLUMNS) -> DataFrame:
        """Return all records with ``file_id``, ``rejected`` and ``columns`` cast to their types.

        Absent columns and missing or unparseable values are null. ``overflowed`` lists the integer
        columns that are null due to overflow, and ``rejected_text`` is a rejected record's raw text.
        """
        positions_expr = array_of(
            f"int(array_position(header, {literal(name)})) - 1" for name in columns
        )
        selected_df = self.records(f"{positions_expr} AS places").selectExpr(
            "file_id",
            "rejected",
            "if(rejected, text, NULL) AS rejected_text",
            *(f"get(fields, places[{i}]) AS field_{i}" for i in range(len(columns))),
        )
        cast_exprs = {
            name: typed(f"field_{i}", columns[name]) for i, name in enumerate(columns)
        }
        overflow_names = array_of(
            f"if({overflows(f'field_{i}')}, {literal(name)}, NULL)"
            for i, name in enumerate(columns)
            if columns[name] == "bigint"
        )
        overflow_expr = (
            f"array_join(CAST({overflow_names} AS array<string>), ',') AS overflowed"
        )
        return selected_df.selectExpr(
            *selected_df.columns[:3], overflow_expr, *to_select_exprs(cast_exprs)
        )


class RawFiles:
    """Raw CSV input at ``root`` (a file or directory), optionally limited to the ``only`` paths.

    A single distributed scan extracts each file's header, detects multiline files and computes a
    ``fingerprint`` of all paths and contents. A delivery's ``file_id`` is its path relative to
    ``root``. Files under ``file_id=<name>`` directories form one delivery of that name, and each
    has its own header.
    """

    def __init__(
        self, spark: SparkSession, root: str, only: Sequence[str] | None = None
    ):
        self._paths = [files.escape_glob(path) for path in only or [root]]
        self._lines = csv_records.read_lines(spark, self._paths)
        self._files, self._found = materialize_with_metrics(
            csv_records.describe_files(
                csv_records.with_line_numbers(self._lines)
            ).selectExpr(
                "*",
                f"{_file_id('path', files.absolute_path(spark, root))} AS file_id",
                f"{records('first_line')}[0] AS header_text",
            ),
            **header_aggregates("path"),
            fingerprint=table_fingerprint(["path", "checksum"]),
            n_plain="count_if(NOT tangled)",
            n_tangled="count_if(tangled)",
            n_split_tangled="count_if(tangled AND n_blocks > 1)",
            n_tangled_headers=f"count_if({has_unclosed_quote('header_text')})",
        )
        self.fingerprint: str = self._found["fingerprint"]

    def deliveries(self, fold_header_case: CaseFolding = False) -> Deliveries:
        """Parse the files. Each file's rows depend only on its own content."""
        file_metrics = self._found
        headers_df = self._files
        header_metrics = self._found
        record_dfs = []
        if file_metrics["n_plain"] or not file_metrics["n_tangled"]:
            lines_df = csv_records.read_single_line_records(
                self._lines.sparkSession, self._paths
            )
            record_dfs.append(
                self._of_files(lines_df, "NOT tangled", file_metrics["n_plain"]).drop(
                    "line"
                )
            )
        if file_metrics["n_tangled"]:
            lines_df = self._of_files(self._lines, "tangled", file_metrics["n_tangled"])
            assembled_df = csv_records.assemble_multiline_records(
                lines_df, file_metrics["n_split_tangled"] > 0
            )
            record_dfs.append(assembled_df.filter("NOT is_header").drop("is_header"))
            if file_metrics["n_tangled_headers"]:
                full_headers_df = headers_df.join(
                    assembled_df.filter("is_header"), "path", "left"
                ).selectExpr(
                    "path", "file_id", "coalesce(text, header_text) AS header_text"
                )
                headers_df, header_metrics = materialize_with_metrics(
                    full_headers_df, **header_aggregates("path")
                )
        records_df = reduce(DataFrame.unionByName, record_dfs)
        return Deliveries(
            headers_df, header_metrics, records_df, "path", fold_header_case
        )

    def _of_files(self, lines_df: DataFrame, condition: str, n_files: int) -> DataFrame:
        """Return the numbered lines of the ``n_files`` files that match ``condition``."""
        if n_files == self._found["n_plain"] + self._found["n_tangled"]:
            return csv_records.with_line_numbers(lines_df)
        paths_df = self._files.filter(condition).select("path")
        if n_files <= MAX_NAMED_FILES:
            path_literals = literals(row.path for row in paths_df.collect())
            return csv_records.with_line_numbers(
                lines_df.filter(f"path IN ({path_literals})")
            )
        n_bytes = self._found["n_bytes"]
        return lookup_join(
            csv_records.with_line_numbers(lines_df),
            paths_df,
            ["path"],
            n_bytes,
            "left_semi",
        )


def read_deliveries(
    spark: SparkSession,
    root: str,
    fold_header_case: CaseFolding = False,
    only: Sequence[str] | None = None,
) -> Deliveries:
    """Parse ``RawFiles``. Set ``fold_header_case`` to accept headers such as ``Reviewer_Score``."""
    return RawFiles(spark, root, only).deliveries(fold_header_case)


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark to list and read many files of skewed sizes.

    By default, Spark lists each directory in a separate task. It also adds a 4 MB open cost per
    file, which packs all the largest files into the first task when most files are small.
    """
    n_cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_cores),
        "spark.sql.files.openCostInBytes": "128k",
    }
    return default_settings(spark, settings)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List each file's unencoded ``location``, ``path`` URI and ``file_id`` without reading it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(files.escape_glob(root))
    return files_df.selectExpr(
        "path AS location", "_metadata.file_path AS path"
    ).selectExpr(
        "*", f"{_file_id('path', files.absolute_path(spark, root))} AS file_id"
    )


def _file_id(uri_col: str, root: str) -> str:
    path = f"url_decode(replace({uri_col}, '+', '%2B'))"
    pattern = literal(rf"\A[^/]*(?://[^/]*)?{re.escape(root.rstrip('/'))}/(.+)")
    file_name = f"substring_index({path}, '/', -1)"
    relative_path = (
        f"coalesce(nullif(regexp_extract({path}, {pattern}), ''), {file_name})"
    )
    return f"regexp_replace({relative_path}, '^(?:.*/)?file_id=([^/]+)/.*', '$1')"
