"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from runlens.session import SESSION_DEFAULTS, TASK_ROWS_SETTING, settings
from runlens.sinks.warehouse import Warehouse
from tests.odd_archive import write_fuzzed_archive

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local SparkSession in a non-UTC time zone, to catch results that depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_DEFAULTS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root directory of the sample archives."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample archives", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """A sample archive of a few hundred applications."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small fuzzed archive with many nulls, ties, duplicates and malformed lines."""
    archive_dir = tmp_path_factory.mktemp("odd")
    write_fuzzed_archive(archive_dir, seed=1)
    return str(archive_dir)


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[int]:
    """Lower the rows-per-task limit so that keys with more than a few rows count as hot keys."""
    with settings(spark, {TASK_ROWS_SETTING: "12"}):
        yield 12


@pytest.fixture(params=["whole keys", "split keys"])
def any_task_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default task size, and with one that forces hot-key splitting."""
    if request.param == "split keys":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Empty metric tables in an isolated namespace."""
    return Warehouse(spark, f"test_{uuid4().hex}", str(tmp_path / "tables")).create()
