"""Connected components by alternating star contraction.

Every step replaces links by links to smaller ids of the same component. A
large-star step links each node's larger neighbours to the smallest node near
it; a small-star step does so for its smaller neighbours and itself. Chains
shrink by a constant factor per round, however their ids are ordered, and the
loop ends when a round changes nothing: each node then links straight to the
smallest id of its component.

A node linked to a large share of all nodes is a hot key. The smallest
neighbour of each node is found with partial aggregation and written before it
is joined back, so adaptive execution can split the hot node's links. Each
step's links are written to the shared folder, which keeps the plan small and
survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.session import stored


def _nearest(links: DataFrame) -> DataFrame:
    return stored(links.groupBy("u").agg(F.min("v").alias("m")), "nearest")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = _nearest(both).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(near, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` point from larger to smaller ids."""
    near = _nearest(links)
    moved = links.join(near, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(near.withColumnRenamed("m", "v"))


def component_roots(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every linked node but the smallest of each component."""
    links = stored(edges.where("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state
        links = stored(_large_star(links).distinct(), "links")
        links = stored(_small_star(links).distinct(), "links")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node; ``nodes`` has ``id``, ``edges`` has ``src``, ``dst``.

    Two nodes share a component exactly when a chain of edges joins them; its
    label is the smallest id in it. Edges with a NULL end link nothing.
    """
    edges = edges.where("src IS NOT NULL AND dst IS NOT NULL")
    roots = component_roots(edges)
    ids = (nodes.select("id").unionByName(edges.select(F.col("src").alias("id")))
           .unionByName(edges.select(F.col("dst").alias("id"))).distinct())
    return ids.join(roots, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def link_scores(nodes: DataFrame, links: DataFrame, damping: float = 0.85, precision: float = 0.002) -> DataFrame:
    """``(id, score)``: PageRank of ``nodes(id)`` over distinct ``links(src, dst)``; scores add up to 1.

    Nodes without outgoing links spread their score evenly, which only scales
    all scores alike. So the scores are summed up over walks of growing length
    and scaled at the end. What longer walks could still add to a node, relative
    to its score, is at most about its last gain times the mean length of the
    walks so far; the sum ends when that is below ``precision`` for every node.
    """
    out = links.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    shares = stored(links.join(out, "src"), "link-shares")
    one = F.lit(1.0)
    state = stored(nodes.select("id", one.alias("score"), one.alias("lengths"), one.alias("gain")), "link-scores")
    steps = 1
    while True:
        steps += 1
        gains = (shares.join(state.where("gain > 0").select(F.col("id").alias("src"), "gain"), "src")
                 .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("gain") * F.col("share")).alias("new")))
        new = F.coalesce("new", F.lit(0.0))
        state = stored(state.join(gains, "id", "left").select(
            "id", (F.col("score") + new).alias("score"), (F.col("lengths") + steps * new).alias("lengths"), new.alias("gain")), "link-scores")
        last, length, total = state.agg(F.max(F.col("gain") / F.col("score")), F.max(F.col("lengths") / F.col("score")), F.sum("score")).first()
        if total is None or last * length <= precision:
            return state.select("id", (F.col("score") / F.lit(total)).alias("score"))
