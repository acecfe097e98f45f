"""Queries without check SQL: tolerance checks, held-out accuracy and round trips."""

from __future__ import annotations

import math
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F
from commitlens.operators.cohorts import valid_users
from commitlens.plans import activity
from commitlens.sources.dump import dump_lines_sample, ingest_account_dump, split_dump
from commitlens.sources.store import (
    append_run,
    buckets_for,
    current_version,
    read_current,
    read_runs,
    replace_table,
)
from commitlens.sources.tables import read_accounts
from commitlens.streaming import accounts as account_streams
from commitlens.streaming import refresh as refresh_streams
from tests.sql_checks import scale_dir
from fixtures import accounts_df, refresh_df


def folder(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"commitlens-{name}-")


def exact_position_range(values, v):
    ordered = sorted(values)
    first = ordered.index(v) + 1
    return first, first + ordered.count(v) - 1


def test_approx_distinct_committers(spark):
    accounts = read_accounts(spark, scale_dir("sf0.01"))
    got = {r.commit_year: r for r in activity.approx_distinct_committers(accounts).collect()}
    commits = (valid_users(accounts, "commit_list").select(F.explode("commit_list").alias("c"))
               .select(F.col("c.committer_id").alias("cid"),
                       F.try_to_date(F.regexp_extract("c.generate_at", r"\S+", 0), "yyyy-M-d").alias("d"))
               .where(F.col("d").between("2005-04-07", "2021-07-17")))
    exact = {r.y: (r.n, r.k) for r in commits.groupBy(F.year("d").alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("cid").alias("k")).collect()}
    assert got.keys() == exact.keys()
    for year, (n, k) in exact.items():
        assert got[year].n_commits == n
        assert abs(got[year].approx_committers - k) <= 0.05 * k


def auc(rows) -> float:
    """Share of (hirable, other) pairs that the probability puts in order."""
    ranks = rankdata([r.probability for r in rows])
    hits = np.array([r.hirable_label for r in rows], bool)
    n = hits.sum()
    return (ranks[hits].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))


def rankdata(values) -> np.ndarray:
    """Ranks from 1; equal values share their mean rank."""
    _, group, size = np.unique(values, return_inverse=True, return_counts=True)
    return (np.cumsum(size) - (size - 1) / 2)[group]


def test_dump_lines_sample_keeps_damaged_lines(spark):
    # Made-up lines: a record, one with text for a count, a cut-off and a blank one, and another part.
    lines = spark.createDataFrame([
        ("part-1", 1, '{"id": 1, "login": "\\u00e9", "repo_list": []}'), ("part-1", 2, '{"id": 2, "followers": "many"}'),
        ("part-1", 3, '{"id": 3, "lo'), ("part-1", 4, " "), ("part-2", 1, '{"id": 4, "undeclared": 1}'),
    ], "part_file string, line_no long, line string")
    first = {r.line_no: r for r in dump_lines_sample(lines).collect()}
    assert first.keys() == {1, 2, 3}
    assert (first[1].login, first[1].repo_list, first[1].damaged_line) == ("é", [], None)
    assert first[2].damaged_line and first[3].damaged_line
    assert [r.id for r in dump_lines_sample(lines, "%-2").collect()] == [4]


def test_versioned_table_ignores_uncommitted_writes(spark):
    root = folder("table")
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    replace_table(df, root, "0001")
    # A later version whose commit record was never written stays invisible.
    spark.createDataFrame([(2, "b")], "k long, v string").write.parquet(f"{root}/v=0002")
    assert [tuple(r) for r in read_current(spark, root).collect()] == [(1, "a")]
    replace_table(spark.createDataFrame([(3, "c")], "k long, v string"), root, "0003")
    assert [tuple(r) for r in read_current(spark, root).collect()] == [(3, "c")]


def test_run_store_reads_only_chosen_runs(spark):
    store = folder("runs")
    curve = spark.createDataFrame([(1, 5, 2), (2, 3, 2)], "commit_days_since int, n_commits long, n_users long")
    append_run(curve, store, "all", "r1")
    append_run(curve.limit(1), store, "popular", "r2")
    append_run(curve, store, "all", "r3")
    got = sorted(tuple(r) for r in read_runs(spark, store, ["r1", "r2"]).collect())
    assert got == [("all", "r1", 1, 5, 2), ("all", "r1", 2, 3, 2), ("popular", "r2", 1, 5, 2)]


def test_dump_ingest_round_trip_and_quarantine(spark):
    source = os.path.join(folder("dump"), "parts")
    accounts = accounts_df(spark)
    accounts.repartition(3).write.json(source)
    # Made-up damaged lines: a count that is not a number, and a cut-off record.
    spark.createDataFrame([('{"id": 77, "followers": "many"}',), ('{"id": 78, "login": "x',)], "value string") \
        .coalesce(1).write.mode("append").text(source)
    clean, quarantine = split_dump(spark, source)
    reasons = sorted(r.reason for r in quarantine.collect())
    assert reasons == ["malformed JSON", "type mismatch: followers"]
    table = ingest_account_dump(spark, source, folder("tables"), "run1")
    expected = sorted(map(tuple, accounts.distinct().collect()), key=str)
    assert sorted(map(tuple, table.collect()), key=str) == expected
    again = ingest_account_dump(spark, source, folder("tables"), "run2")
    assert again.count() == accounts.distinct().count()


def test_streams_equal_batch_after_stop_and_redelivery(spark):
    accounts = read_accounts(spark, scale_dir("sf0.001"))
    parts = accounts.withColumn("_p", F.abs(F.xxhash64("id")) % 3).checkpoint(eager=True)
    root = folder("stream")
    src, ckpt, out = f"{root}/src", f"{root}/ckpt", f"{root}/out"
    parts.where("_p = 0").drop("_p").coalesce(1).write.mode("append").parquet(src)
    account_streams.run_commit_hours(spark, src, ckpt, out)
    parts.where("_p > 0").drop("_p").coalesce(1).write.mode("append").parquet(src)
    parts.where("_p = 0").drop("_p").coalesce(1).write.mode("append").parquet(src)
    got = account_streams.run_commit_hours(spark, src, ckpt, out)
    batch = activity.commit_hours(accounts)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_crawl_volume_stream_counts_late_and_repeated_rows(spark):
    crawls = refresh_df(spark)
    root = folder("crawls")
    src = f"{root}/src"
    crawls.where("crawled_at >= '2021-07-20'").coalesce(1).write.mode("append").parquet(src)
    refresh_streams.run_crawl_volume(spark, src, f"{root}/ckpt", f"{root}/out")
    # The older rows arrive late, and everything is delivered a second time.
    crawls.where("crawled_at < '2021-07-20'").coalesce(1).write.mode("append").parquet(src)
    crawls.coalesce(1).write.mode("append").parquet(src)
    got = {(r.window_start, r.n_crawls, r.n_accounts)
           for r in refresh_streams.run_crawl_volume(spark, src, f"{root}/ckpt", f"{root}/out").collect()}
    distinct_rows = {(r.id, r.crawled_at) for r in crawls.collect()}
    expected = {}
    for i, at in distinct_rows:
        hour = at.replace(minute=0, second=0, microsecond=0)
        expected.setdefault(hour, set()).add((i, at))
    assert got == {(h, len(rows), len({i for i, _ in rows})) for h, rows in expected.items()}


def test_curve_runs_written_at_once_are_all_complete(spark):
    store = f"{folder('parallel-runs')}/runs"
    curve = spark.range(400).selectExpr("CAST(id AS INT) AS commit_days_since", "id AS n_commits", "400L AS n_users").repartition(8)
    runs = [f"r{i}" for i in range(8)]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda r: append_run(curve, store, "all", r), runs))
    counts = read_runs(spark, store, runs).groupBy("run_id").count().collect()
    assert {(r.run_id, r["count"]) for r in counts} == {(r, 400) for r in runs}


def test_unreadable_commit_record_is_an_error(spark):
    root = folder("unreadable")
    os.makedirs(f"{root}/_commits/1")
    with open(f"{root}/_commits/1/part-0.json.gz", "w") as f:
        f.write("not compressed")
    with pytest.raises(Exception):
        current_version(spark, root)


def test_bucket_count_follows_table_size():
    assert buckets_for(0) == 1 and buckets_for(1) == 1
    assert buckets_for(2_500_000) == 3
    assert buckets_for(10**12) == 16_384
