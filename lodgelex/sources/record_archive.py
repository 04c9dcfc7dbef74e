"""Raw deliveries archived as ``(file_id, record_no, csv_text)`` rows. Record 0 is the header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, expr

from lodgelex.session import materialize_with_metrics, get_shuffle_partitions
from lodgelex.sources.formats import CSV_FILE_RECORDS
from lodgelex.sources.raw_csv import Deliveries, header_aggregates

# Size parts so that each task gets several, which balances the load.
PARTS_PER_TASK = 8
MIN_PART_RECORDS = 2_000

# Placeholder for a missing header. It names no columns, so the delivery is reported rather than
# silently dropped.
_BLANK_HEADER = """'""'"""


def parse_archive(archive_df: DataFrame) -> Deliveries:
    """Parse records directly from the archive, with the same result as reading them from files."""
    data_df = archive_df.filter("record_no <> 0 AND csv_text <> ''")
    headers_df, header_metrics = materialize_with_metrics(
        _header_lines(archive_df), **header_aggregates("file_id")
    )
    records_df = data_df.selectExpr("file_id", "csv_text AS text")
    return Deliveries(headers_df, header_metrics, records_df, key="file_id")


def export_archive(
    archive_df: DataFrame,
    output_dir: str,
    group_by: Sequence[str] = (),
    file_records: int | None = None,
) -> None:
    """Export archived records as CSV files under ``output_dir``, which must not already exist.

    Large deliveries are split into parts of ``file_records`` records, each with a copy of the
    header, so that no task has to write or read a whole one. Output is partitioned by the
    ``group_by`` columns, followed by ``part=<number>/file_id=<id>``.
    """
    n_partitions = get_shuffle_partitions(archive_df.sparkSession)
    if file_records is None:
        records_per_part = archive_df.count() // (PARTS_PER_TASK * n_partitions)
        file_records = min(max(records_per_part, MIN_PART_RECORDS), CSV_FILE_RECORDS)
    partition_cols = [*group_by, "part", "file_id"]
    records_df = archive_df.selectExpr(
        "*", f"greatest(record_no - 1, 0) div {file_records} AS part"
    )
    part_headers_df = (
        records_df.selectExpr(*partition_cols)
        .distinct()
        .join(_header_lines(archive_df), "file_id")
        .selectExpr(
            *partition_cols, "bigint(NULL) AS record_no", "header_text AS csv_text"
        )
    )
    data_df = records_df.filter("record_no <> 0").selectExpr(
        *partition_cols, "record_no", "csv_text"
    )
    (
        part_headers_df.union(data_df)
        .repartition(n_partitions, *partition_cols)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("record_no"))
        .drop("record_no")
        .write.partitionBy(*partition_cols)
        .text(output_dir, lineSep="\n")
    )


def _header_lines(archive_df: DataFrame) -> DataFrame:
    candidates_df = archive_df.selectExpr(
        "file_id", "if(record_no = 0 AND csv_text <> '', csv_text, NULL) AS header_text"
    )
    header_agg = expr(f"coalesce(max(header_text), {_BLANK_HEADER}) AS header_text")
    return candidates_df.groupBy("file_id").agg(header_agg)
