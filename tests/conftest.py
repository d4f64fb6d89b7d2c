"""Shared Spark session and dataset fixtures for the test suite."""

import os
from pathlib import Path

import pytest

from priceproof.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, Dataset, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.01,awkward",
        help="comma-separated: folders in TEST_DATA_DIR, 'empty', 'awkward' or 'awkward-<seed>'",
    )
    parser.addoption(
        "--like-a-cluster",
        action="store_true",
        help="shuffle every join and split skewed partitions",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        metafunc.parametrize(
            "dataset",
            metafunc.config.getoption("datasets").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(pytestconfig, tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.crossJoin.enabled": "false",
            # Deliberately far from UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            **(CLUSTER_LIKE_CONF if pytestconfig.getoption("like_a_cluster") else {}),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> Dataset:
    return Dataset(data_root / "sf0.001")


@pytest.fixture(scope="session")
def dataset(request, data_root, tmp_path_factory) -> Dataset:
    name, _, seed = request.param.partition("-")
    if name == "awkward":
        return write_tables(
            tmp_path_factory.mktemp(name), **generate_edge_case_tables(int(seed or 0))
        )
    if name == "empty":
        return write_tables(tmp_path_factory.mktemp(name))
    return Dataset(data_root / request.param)
