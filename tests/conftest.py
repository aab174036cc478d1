"""Shared Spark session for the tests.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR. A
checkpoint folder is set only when the session has none.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("vitrine-tests")
               .config("spark.sql.shuffle.partitions", "8").config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="vitrine-test-")


def rows(df):
    return [tuple(r) for r in df.collect()]
