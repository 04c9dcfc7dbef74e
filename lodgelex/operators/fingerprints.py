"""Content fingerprints for tables and raw deliveries."""

from pyspark.sql import DataFrame

from lodgelex.functions.hashing import fingerprint, table_fingerprint
from lodgelex.functions.sql import to_aliased_columns, quoted
from lodgelex.operators.joins import lookup_join, table_bytes_expr
from lodgelex.session import materialize_with_metrics


def compute_table_fingerprint(df: DataFrame) -> DataFrame:
    """Summarize a table in one row: ``n_rows``, ``n_nulls``, ``text_bytes`` and ``fingerprint``."""
    null_exprs = [f"int(isnull({quoted(name)}))" for name in df.columns]
    length_exprs = [
        f"coalesce(octet_length({quoted(name)}), 0)"
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    aggs = {
        "n_rows": "count(*)",
        "n_nulls": f"coalesce(sum({' + '.join(['0L', *null_exprs])}), 0)",
        "text_bytes": f"coalesce(sum({' + '.join(['0L', *length_exprs])}), 0)",
        "fingerprint": table_fingerprint(df.columns),
    }
    return df.agg(*to_aliased_columns(aggs))


def compute_delivery_fingerprints(archive_df: DataFrame) -> DataFrame:
    """Compute the size and fingerprint of each archived file, and identify duplicate files.

    Files are duplicates if they have the same header and the same records, in any order.
    ``same_as`` is the lowest ``file_id`` with the same fingerprint.
    """
    aggs = {
        "n_records": "count(*)",
        "n_bytes": "sum(octet_length(csv_text) + 1L)",
        "fingerprint": fingerprint(["record_no = 0", "csv_text"]),
    }
    fingerprints_df, metrics = materialize_with_metrics(
        archive_df.groupBy("file_id").agg(*to_aliased_columns(aggs)),
        n_bytes=table_bytes_expr("fingerprint"),
    )
    canonical_df = fingerprints_df.groupBy("fingerprint").agg(
        *to_aliased_columns({"same_as": "min(file_id)"})
    )
    matched_df = lookup_join(
        fingerprints_df, canonical_df, ["fingerprint"], metrics["n_bytes"]
    )
    return matched_df.selectExpr("file_id", *aggs, "same_as")
