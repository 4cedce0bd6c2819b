"""Shared fixtures: one local session and the folders of test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the small
folder of awkward rows comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from codetrawl.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="codetrawl-tests-")
    session = build_session(
        app_name="codetrawl-tests",
        master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def counted(spark):
    """Wraps a text column so that the returned accumulator counts how often its values are read."""
    def wrap(df, column):
        reads = spark.sparkContext.accumulator(0)

        def read(text):
            reads.add(1)
            return text
        return df.withColumn(column, F.udf(read)(column)), reads
    return wrap
