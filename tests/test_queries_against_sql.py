"""Test that every query with a DuckDB reference statement matches the reference result."""

import inspect
import math

import duckdb
import pytest

from lodgelex.queries.catalog import all_queries
from tests import odd_rows

STATEMENTS = {
    name: (query, statement)
    for name, query in all_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

QUERIES_WITH_LARGE_DATA_PATH = [
    "class_separating_terms",
    "diff_feature_versions",
    "hotel_top_complaints",
    "naive_bayes_baseline",
    "read_raw_csv",
    "split_sizes_by_config",
    "tfidf_transform",
    "validate_raw_files",
    "vectorizer_config_sweep",
]


def _sorted_rows(table):
    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.6f}" for value in row if isinstance(value, float)
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _assert_query_matches_sql(spark, data_dir, name):
    query, statement = STATEMENTS[name]
    with duckdb.connect() as conn:
        for table in odd_rows.ROWS_BY_TABLE:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(statement).to_arrow_table()
    actual = query(spark, data_dir).toArrow()

    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
    return actual.num_rows


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert _assert_query_matches_sql(spark, odd_dir, name) > 0


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_DATA_PATH)
def test_query_matches_sql_on_large_data_code_path(spark, odd_dir, name):
    _assert_query_matches_sql(spark, odd_dir, name)
