"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.sql_checks import duck_for, scale_dir


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("commitlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="commitlens-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck():
    return duck_for(scale_dir("sf0.01"))
