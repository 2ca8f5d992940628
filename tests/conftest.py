"""Shared pytest fixtures: a local Spark session and small bank datasets."""

import pytest

from ledgermart.session import build_session
from ledgermart.sources.warehouse import Warehouse
from tests import banks


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Disable the optimising JIT compiler, which never pays off for the tests' tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "catalog"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def write_bank(tmp_path_factory):
    """Return a function that writes tables to a new temporary directory and returns its path."""
    return lambda tables: banks.write_tables(tmp_path_factory.mktemp("bank"), tables)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return banks.write_tables(
        tmp_path_factory.mktemp("odd"), banks.make_dirty_bank(seed=1)
    )


@pytest.fixture(scope="session")
def clean_dir(tmp_path_factory):
    return banks.write_tables(tmp_path_factory.mktemp("clean"), banks.make_clean_bank())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return banks.write_tables(tmp_path_factory.mktemp("empty"), {})
