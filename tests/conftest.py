"""Shared pytest fixtures for the Spark session and test datasets."""

import os
import time
from pathlib import Path

import pytest

from bidwright.operators import catalogue, graph, joins, tiles
from bidwright.session import get_session
from bidwright.storage.tables import KeyedTable
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a non-UTC time zone to expose time zone bugs. Rows are collected in UTC."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Return a function mapping a dataset name (`awkward`, `empty` or one under TEST_DATA_DIR) to its directory."""
    generated_dirs = {
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    return lambda name: generated_dirs.get(name) or str(
        Path(os.environ["TEST_DATA_DIR"]) / name
    )


@pytest.fixture
def awkward(folder_of):
    return folder_of("awkward")


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower all size thresholds so small datasets exercise the code paths for data too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 25)
    monkeypatch.setattr(catalogue, "BROADCAST_ITEMS", 0)
    monkeypatch.setattr(tiles, "TILE_ROWS", 8)
    monkeypatch.setattr(graph, "LINKS_PER_CONTRACTION", 1)
    monkeypatch.setattr(KeyedTable, "REWRITE_BYTES", 0)
    monkeypatch.setattr(KeyedTable, "MAX_CHANGE_SETS", 2)


@pytest.fixture
def data(request, folder_of):
    """Return the directory of the parametrized dataset. `huge` is `awkward` with `as_if_huge` applied."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
        return folder_of("awkward")
    return folder_of(request.param)


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    """Run the test with and without `as_if_huge`."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
