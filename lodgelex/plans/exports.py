"""Build and validate features from review source exports (typed tables or CSV files)."""

from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from lodgelex.errors import InvalidSettingError
from lodgelex.functions.sql import literal
from lodgelex.operators import joins
from lodgelex.plans import ingest
from lodgelex.plans.workspace import Workspace
from lodgelex.schema import SOURCE_COLUMN_NAMES
from lodgelex.settings import BuildSettings
from lodgelex.sources import files
from lodgelex.sources.formats import read_parquet_parallel

ExportFormat = Literal["csv", "parquet"]
EXPORT_FORMATS = ("csv", "parquet")


class BuiltExport(NamedTuple):
    """The validation ``report`` and all ``features``, including rows that failed validation.

    Each row carries the ``n_unexpected_columns`` and ``passed`` values of its source table or file.
    """

    features: DataFrame
    report: DataFrame


def build_export(
    workspace: Workspace,
    path: str,
    export_format: ExportFormat,
    settings: BuildSettings = BuildSettings(),
) -> BuiltExport:
    """Load an export into the interim layer and save its validation report.

    Raw columns may use the source's names, such as ``Reviewer_Score``. A typed table is validated
    as a whole and CSV files individually; rejected records are reported in the workspace.
    """
    if export_format not in EXPORT_FORMATS:
        raise InvalidSettingError(
            f"an export is one of {EXPORT_FORMATS}, not {export_format!r}"
        )
    files.require_exists(workspace.spark, path)
    if export_format == "csv":
        source_columns = sorted(SOURCE_COLUMN_NAMES.values())
        raw = ingest.land_raw_files(workspace, path, source_columns)
        key = "file_id"
    else:
        raw = read_parquet_parallel(workspace.spark, path)
        key = "review_id"
    features = ingest.build_interim(workspace, raw, settings.cuts, rules=settings.rules)
    findings = ingest.report_validation(
        workspace, features, rules=settings.rules, keys=[key]
    )

    if export_format == "csv":
        ingest.report_verdicts(workspace, settings.rules)
        columns = ("file_id", "n_unexpected_columns", "passed")
        file_results = workspace.file_verdicts.read().select(*columns)
        n_bytes = file_results.selectExpr(joins.table_bytes_expr("file_id")).first()[0]
        features_with_status = joins.lookup_join(
            features, file_results, ["file_id"], n_bytes
        )
    else:
        n_unexpected = sum(
            finding.check_name == "unexpected_column" for finding in findings
        )
        features_with_status = features.selectExpr(
            "*",
            f"{literal(n_unexpected)} AS n_unexpected_columns",
            f"{literal(all(finding.passed for finding in findings))} AS passed",
        )
    return BuiltExport(features_with_status, workspace.validation_report.read())
