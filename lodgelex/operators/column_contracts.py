"""Column contracts: JSON documents that say which columns the feature table has, of which kind."""

import json
from collections.abc import Collection, Mapping
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StructType

from lodgelex.errors import InvalidSettingError
from lodgelex.functions.sql import literal, literals, quoted, unpivot_records
from lodgelex.session import collect_bounded

LOGICAL_TYPES = ("string", "integer", "float")
MAX_CONTRACTS = 1_000

# The columns that contracts leave alone, unless a caller names other keys.
DEFAULT_KEYS = ("review_id",)

Contract = Mapping[str, str]


def parse_contract(text: str) -> Contract:
    """The kind of each column in ``{"columns": {name: kind}}``. Anything else is refused."""
    try:
        document = json.loads(text)
    except json.JSONDecodeError as error:
        raise InvalidSettingError(
            f"the column contract is not JSON: {error}"
        ) from error
    columns = document.get("columns") if isinstance(document, dict) else None
    if not isinstance(columns, dict):
        raise InvalidSettingError(
            "a column contract is a JSON object with a 'columns' object"
        )
    unknown = {
        name: kind for name, kind in columns.items() if kind not in LOGICAL_TYPES
    }
    if unknown:
        raise InvalidSettingError(
            f"a column's kind is one of {LOGICAL_TYPES}, unlike in {unknown}"
        )
    return columns


def load_contract(path: str | None = None) -> Contract:
    """Read a contract file; by default the packaged contract of the nine feature columns."""
    source = (
        Path(path) if path else resources.files(__package__) / "feature_contract.json"
    )
    return parse_contract(source.read_text(encoding="utf-8"))


def get_declared_types(schema: StructType) -> dict[str, str]:
    """The kind of each column by its type alone. A type of no kind stands for itself."""

    def kind(data_type: DataType) -> str:
        if isinstance(data_type, IntegralType):
            return "integer"
        if isinstance(data_type, FloatType | DoubleType):
            return "float"
        return data_type.simpleString()

    return {column.name: kind(column.dataType) for column in schema}


def exclude_key_columns(kinds: Contract, keys: Collection[str]) -> dict[str, str]:
    """The kinds of all columns but the keys, which are exempt from contracts."""
    return {name: kind for name, kind in kinds.items() if name not in keys}


def find_contract_violations(
    features: DataFrame, contracts: DataFrame, keys: Collection[str] = DEFAULT_KEYS
) -> DataFrame:
    """Check the features against every ``(contract_name, contract_json)``, in one scan.

    A contract gets a row for each column that is ``missing``, ``unexpected`` or of the
    ``wrong_type``, or else the single finding ``ok`` or ``invalid_contract``. An integer column
    that holds a null counts as float, since that is what a CSV or pandas reader makes of it.
    """
    documents = collect_bounded(contracts, MAX_CONTRACTS, "column contracts")
    parsed = (
        {
            "contract_name": literal(row.contract_name),
            "expected": _build_type_map(row.contract_json, keys),
        }
        for row in documents
    )
    expected = unpivot_records(
        parsed, "contract_name string, expected map<string, string>"
    )
    actual = ", ".join(
        f"{literal(name)}, {_infer_logical_type(name, kind)}"
        for name, kind in exclude_key_columns(
            get_declared_types(features.schema), keys
        ).items()
    )
    paired = (
        "map_zip_with(expected, actual, (name, wanted, found) -> array(wanted, found))"
    )
    faults = f"map_filter({paired}, (name, kinds) -> NOT kinds[0] <=> kinds[1])"
    return (
        features.selectExpr(
            "count(*)", f"CAST(map({actual}) AS map<string, string>) AS actual"
        )
        .selectExpr("actual", expected)
        .selectExpr(
            "contract_name",
            "expected",
            f"explode_outer({faults}) AS (column_name, kinds)",
        )
        .selectExpr(
            "contract_name",
            """CASE WHEN expected IS NULL THEN 'invalid_contract'
                    WHEN column_name IS NULL THEN 'ok'
                    WHEN kinds[1] IS NULL THEN 'missing'
                    WHEN kinds[0] IS NULL THEN 'unexpected'
                    ELSE 'wrong_type' END AS finding""",
            "column_name",
            "kinds[0] AS expected_kind",
            "kinds[1] AS actual_kind",
        )
    )


def _infer_logical_type(column: str, declared: str) -> str:
    if declared == "integer":
        return f"if(count({quoted(column)}) < count(*), 'float', 'integer')"
    return literal(declared)


def _build_type_map(contract_json: str, keys: Collection[str]) -> str:
    try:
        kinds = exclude_key_columns(parse_contract(contract_json), keys)
        entries = f"map({literals(item for pair in kinds.items() for item in pair)})"
    except InvalidSettingError:
        entries = "NULL"
    return f"CAST({entries} AS map<string, string>)"
