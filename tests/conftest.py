"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("cartwheel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartwheel-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(DATA_ROOT / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(DATA_ROOT / "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cartwheel-test-")
