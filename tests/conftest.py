"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lodgelex.operators import joins, ordering, split
from lodgelex.plans.workspace import Workspace
from lodgelex.session import build_session
from tests import odd_rows


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow a failed task to be retried, as it would be on a cluster.
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    """Path to a dataset with enough reviews to train a model."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Path to a copy of the smallest dataset with edge-case rows appended."""
    folder = tmp_path_factory.mktemp("odd")
    for name, extra_rows in odd_rows.ROWS_BY_TABLE.items():
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        pq.write_table(combined, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    """Path to a dataset with the config tables intact and all other tables empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name in odd_rows.ROWS_BY_TABLE:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        is_config_table = name in (
            "schema_contracts",
            "label_schemes",
            "vectorizer_configs",
        )
        pq.write_table(
            table if is_config_table else table[:0], folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "work space [1]"))


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size thresholds so small inputs exercise the code paths for large datasets."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(ordering, "SINGLE_TASK_ROWS", 1)
    monkeypatch.setattr(split, "BITS_PER_PASS", 3)
    monkeypatch.setattr(split, "SORTED_ROWS", 4)
