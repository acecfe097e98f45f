"""Readers for the three inputs stored as columnar tables in one folder.

``data_dir`` holds ``accounts.parquet``, ``world_cities.parquet`` and
``account_refresh.parquet``. Reading with the declared schemas keeps nested
pruning: a report that needs ``repo_list.language`` reads only that leaf.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitlens import schemas
from commitlens.sources.gazetteer import positional


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account dump: one row per record, repositories and commits nested."""
    return spark.read.schema(schemas.ACCOUNT).parquet(table_path(data_dir, "accounts"))


def read_world_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw gazetteer read by column position, every field text, header repeats included."""
    return positional(spark.read.parquet(table_path(data_dir, "world_cities")))


def read_account_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles crawled again after the dump, in stored (arrival) order."""
    return spark.read.schema(schemas.REFRESH).parquet(table_path(data_dir, "account_refresh"))
