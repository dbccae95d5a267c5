from __future__ import annotations

import os
import random
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from basketcast.session import build_session
from basketcast.sources.raw import RawTables
from basketcast.sources.warehouse import Warehouse
from tests import samples

pytest.register_assert_rewrite("tests.compare")

# The test inputs are too small to benefit from the JVM's optimising compiler.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "3",
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_JIT_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def store_dir(data_root: Path) -> str:
    """Path to two years of data for a small store, enough to train models on."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def chain_dir(data_root: Path) -> str:
    """Path to a dataset 10x the size of ``store_dir``, for testing estimates and rare outcomes."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small synthetic tables with many nulls, duplicates and edge cases."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def broad_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a high-cardinality dataset: 100 households and 20,000 commodities (30 popular)."""
    products = [samples.product(i, f"C{i}") for i in range(20_000)]
    transactions = [samples.line(1, i % 100, product_id=i) for i in range(30, 20_000)]
    for household in range(100):
        popular_ids = random.Random(household).sample(range(30), 15)
        days = [1] * 10 + [31] * 5
        transactions += [
            samples.line(day, household, product_id=i)
            for day, i in zip(days, popular_ids)
        ]
    tmp_dir = tmp_path_factory.mktemp("broad")
    return samples.write_tables(
        tmp_dir, transaction_data=transactions, product=products
    )


@pytest.fixture(scope="session")
def odd(spark: SparkSession, odd_dir: str) -> RawTables:
    return RawTables(spark, odd_dir)
