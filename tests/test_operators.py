"""Operators against brute-force versions on small random rows with ties, NULLs and a hot key."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import brute
from commitlens.operators.graph import connected_components
from commitlens.operators.joins import lookup_join, skew_split_join


@pytest.fixture(scope="module")
def people(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        followers = None if i % 37 == 0 else (0 if i % 3 == 0 else rnd.choice([1, 2, 5, 100, 100, 250, 1000]))
        login = rnd.choice(["ann", "bob", "Bob", "cid", "dee", "éva", "zed"]) + str(i % 5)
        rows.append((i, followers, login))
    return spark.createDataFrame(rows, "id long, followers long, login string")


def order():
    return [F.col("followers").desc_nulls_last(), F.col("login").asc(), F.col("id").asc()]


def brute_positions(df):
    return {r.id: r.p for r in df.select("id", F.row_number().over(Window.orderBy(*order())).alias("p")).collect()}


def test_skew_split_join_equals_plain_join(spark):
    probe_rows = [(i, "hot" if i % 3 else f"k{i % 17}") for i in range(600)] + [(1000, None)]
    probe = spark.createDataFrame(probe_rows, "i long, key string")
    lookup = spark.createDataFrame([("hot", 1), *[(f"k{j}", j) for j in range(0, 17, 2)]], "key string, v long")
    plain = sorted(map(tuple, probe.join(lookup, "key", "left").select("i", "key", "v").collect()), key=str)
    split = sorted(map(tuple, skew_split_join(probe, lookup, "key", "left", 0.2).select("i", "key", "v").collect()),
                   key=str)
    checked = sorted(map(tuple, lookup_join(probe, lookup, "key", "left", max_rows=0)
                         .select("i", "key", "v").collect()), key=str)
    assert plain == split == checked


def test_connected_components_of_a_long_chain(spark):
    ids = [1, *range(300, 1, -1)]
    chain = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    got = connected_components(spark.createDataFrame([(i,) for i in (*ids, 900)], "id long"), chain)
    assert {(r.component, r["count"]) for r in got.groupBy("component").count().collect()} == {(1, 300), (900, 1)}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randint(1, 300), rnd.randint(1, 300)) for _ in range(180)]
    edges += [(i, 999) for i in range(1, 300, 4)]  # a hub touching a quarter of the nodes
    nodes = list(range(1, 320))
    got = {r.id: r.component for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id long"),
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == brute.components(nodes, edges)
