"""Approximate nearest neighbours by inner product: NN-descent and greedy graph search.

NN-descent rests on one observation: a neighbour of a neighbour is likely a
neighbour. A first graph links vectors that share a cell of random hyperplanes.
Each round, Spark joins every node with its neighbours in both directions, the
members of each such neighbourhood are compared with one another, and every node
keeps the best it has met. Queries then walk the graph: they expand their best
nodes until none of them is new.

Equal vectors are one node, so a vector that many rows share costs no more than
any other. Cells are cut into blocks of bounded size, and only the nearest
incoming neighbours of a popular node join its neighbourhood; the walk of the
graph reaches the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlens.llm.tables import read_table
from commitlens.session import stored

NEIGHBOURS = 24
BLOCK = 2000
CELLINGS = 10
#: NN-descent stops when a round changes a smaller share of the links.
SETTLED = 0.25
#: Nodes that a query keeps while it walks.
POOL = 96


def usable(rows: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """``(id, v)``: distinct rows with an id and a finite vector that isn't zero, of the commonest length."""
    v = F.col("v")
    fine = (rows.select(F.col(vector_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & v.isNotNull() & F.exists(v, lambda x: x != 0)
                   & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).distinct())
    lengths = fine.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return fine.where(F.size("v") == (lengths[0].n if lengths else 0))


def _best(links: DataFrame, of: str, other: str, n: int) -> DataFrame:
    """The ``n`` links of each ``of`` with the largest score; equal scores go to the smaller id."""
    order = Window.partitionBy(of).orderBy(F.desc("score"), other)
    # A pair met in two groups can have scores that differ in the last bit.
    links = links.groupBy(of, other).agg(*[F.max(c).alias(c) for c in links.columns if c not in (of, other)])
    return links.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).drop("rank")


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long arrays as the rows of a matrix."""
    values = pc.list_flatten(column)
    return values.to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _within_groups(rows: DataFrame, group: list[str], keep: int) -> DataFrame:
    """``(a, b, score)``: the best ``keep`` others for each member ``(node, v)`` of each group."""
    def compare(members: pa.Table) -> pa.Table:
        own, vectors = members["node"].to_numpy(), _matrix(members["v"])
        n = min(keep, len(own) - 1)
        out = [pa.table({"a": own[:0], "b": own[:0], "score": np.zeros(0)})]
        for at in range(0, len(own) if n else 0, 256):
            scores = vectors[at:at + 256] @ vectors.T
            rows = np.arange(len(scores))
            scores[rows, at + rows] = -np.inf
            best = np.argpartition(scores, -n, axis=1)[:, -n:]
            out.append(pa.table({"a": np.repeat(own[at:at + 256], n), "b": own[best].ravel(),
                                 "score": np.take_along_axis(scores, best, 1).ravel()}))
        return pa.concat_tables(out)
    return rows.groupBy(*group).applyInArrow(compare, "a long, b long, score double")


def first_graph(nodes: DataFrame, dimension: int, n_nodes: int) -> DataFrame:
    """Links within cells of random hyperplanes, drawn several times."""
    bits = max(0, int(np.ceil(np.log2(max(1, n_nodes / BLOCK)))))
    planes = np.random.default_rng(7).normal(size=(CELLINGS, max(bits, 1), dimension))

    def cells(batches):
        for batch in batches:
            v = _matrix(batch.column("v"))
            for number, plane in enumerate(planes):
                code = ((v @ plane[:bits].T > 0) @ (1 << np.arange(bits))) if len(v) else np.zeros(0)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(v), number * (1 << bits)) + code.astype(np.int64), pa.int64()),
                                                  *batch.columns], ["cell", "node", "v"])

    celled = nodes.select("node", "v").mapInArrow(cells, "cell long, node long, v array<double>")
    sizes = celled.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (2 * BLOCK)).alias("blocks"))
    blocks = celled.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    return _best(_within_groups(blocks, ["cell", "block"], NEIGHBOURS), "a", "b", NEIGHBOURS)


def improve(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """One round of NN-descent."""
    incoming = _best(graph, "b", "a", NEIGHBOURS).select(F.col("b").alias("hub"), F.col("a").alias("node"))
    around = graph.select(F.col("a").alias("hub"), F.col("b").alias("node")).unionByName(incoming).distinct()
    met = _within_groups(around.join(nodes.select("node", "v"), "node"), ["hub"], NEIGHBOURS // 2)
    return _best(graph.unionByName(met), "a", "b", NEIGHBOURS)


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """``(a, b, score)``: for each node, the nearest others met."""
    size = nodes.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    graph = stored(first_graph(nodes, size[1] or 1, size[0]), "graph")
    while True:
        before, graph = graph, stored(improve(graph, nodes), "graph")
        if graph.join(before, ["a", "b"], "left_anti").count() <= SETTLED * graph.count():
            return graph


def _products(pairs: DataFrame) -> DataFrame:
    """``(a, b, score)`` from ``(a, b, u, v)``: inner products in double precision."""
    def run(batches):
        for batch in batches:
            score = (_matrix(batch.column("u")) * _matrix(batch.column("v"))).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(score)], ["a", "b", "score"])
    return pairs.mapInArrow(run, "a long, b long, score double")


def walk(graph: DataFrame, nodes: DataFrame, starts: DataFrame) -> DataFrame:
    """``(a, b, score)``: the best nodes that greedy search from each start's own neighbours finds."""
    links = graph.select(F.col("a").alias("b"), F.col("b").alias("next"))
    pool = stored(graph.join(starts, "a").withColumn("new", F.lit(True)), "pool")
    while not pool.where("new").isEmpty():
        seen = pool.select("a", "b")
        reached = (pool.where("new").join(links, "b").select("a", F.col("next").alias("b")).where("a <> b").distinct()
                   .join(seen, ["a", "b"], "left_anti"))
        pairs = (reached.join(nodes.select(F.col("node").alias("b"), "v"), "b")
                 .join(nodes.select(F.col("node").alias("a"), F.col("v").alias("u")), "a"))
        met = _products(pairs.select("a", "b", "u", "v")).withColumn("new", F.lit(True))
        pool = stored(_best(pool.withColumn("new", F.lit(False)).unionByName(met), "a", "b", POOL), "pool")
    return pool.select("a", "b", "score")


def nearest(rows: DataFrame, queries, k: int = 20, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products found for each query.

    ``queries`` is a condition on the column ``id``. All other rows are a
    query's candidates. Equal scores go to the smaller id. Vectors that are
    NULL, zero, not finite or of an uncommon length take no part, nor do rows
    without an id; repeated rows count once.
    """
    vectors = stored(usable(rows, vector_id, vector).withColumn("key", F.xxhash64("v")), "vectors")
    nodes = stored(vectors.groupBy("key", "v").agg(F.min("id").alias("node")), "nodes")
    named = vectors.select("id", "key", "v").join(nodes, ["key", "v"]).select("node", "id")
    # A query may skip itself, so one more than k of a node's rows can be needed.
    members = stored(named.withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("id"))).where(F.col("place") <= k + 1)
                     .drop("place"), "members")
    asked = stored(named.where(queries).select(F.col("node").alias("a"), F.col("id").alias("query_id")), "queries")
    starts = asked.select("a").distinct()
    found = walk(neighbour_graph(nodes), nodes, starts)
    itself = nodes.join(starts, nodes["node"] == starts["a"]).select("a", F.col("a").alias("b"), F.col("v").alias("u"), "v")
    found = found.unionByName(_products(itself))
    # The best k + 1 rows of each start hold the best k of all queries with that vector.
    best = stored(_best(found.join(members.withColumnRenamed("node", "b"), "b").select("a", "id", "score"), "a", "id", k + 1), "found")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (asked.join(best, "a").where("id <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def nearest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
