"""The command line: listing reports and running one into a new folder."""

from __future__ import annotations

import tempfile

from commitlens.__main__ import main
from commitlens.session import input_bytes, size_shuffles
from tests.sql_checks import scale_dir
from fixtures import CITY_ROWS, accounts_df


def test_shuffle_partitions_follow_input_size(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        data = scale_dir("sf0.01")
        assert input_bytes(spark, data) > 1_000_000
        assert size_shuffles(spark, data, target_bytes=100_000) >= input_bytes(spark, data) // 100_000
        assert size_shuffles(spark, data) == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_ingest_commands_make_readable_tables(spark):
    raw = tempfile.mkdtemp(prefix="commitlens-raw-")
    accounts_df(spark).write.json(f"{raw}/dump")
    # A made-up damaged line among the records.
    spark.createDataFrame([('{"id": 1, "followers": "x"}',)], "value string").write.mode("append").text(f"{raw}/dump")
    spark.createDataFrame(CITY_ROWS, "a string, b string, c string, d string, e string, f string, g string") \
        .coalesce(1).write.option("header", "false").csv(f"{raw}/cities")
    out = f"{tempfile.mkdtemp(prefix='commitlens-snap-')}/snapshot"
    assert main(["ingest-dump", "--dump", f"{raw}/dump", "--out", out]) == 0
    assert main(["ingest-gazetteer", "--csv", f"{raw}/cities", "--out", out]) == 0
    assert spark.read.parquet(f"{out}/accounts.parquet").count() == 10
    assert spark.read.json(f"{out}/accounts_quarantine").count() == 1
    assert spark.read.parquet(f"{out}/world_cities.parquet").count() == len(CITY_ROWS)
