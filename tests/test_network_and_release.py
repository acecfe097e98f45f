"""Link scores against a direct solution, and what a released dump shows and hides."""

from __future__ import annotations

import numpy as np
import pytest

from commitlens.functions.text import plain_form
from commitlens.operators.graph import link_scores


def solved(nodes: list[int], links: set[tuple[int, int]]) -> dict[int, float]:
    """Scores as the solution of the linear equations."""
    at = {n: i for i, n in enumerate(nodes)}
    moves = np.zeros((len(nodes), len(nodes)))
    for src, dst in links:
        moves[at[dst], at[src]] = 1
    out = moves.sum(0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * moves, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, scores))


@pytest.mark.parametrize("links", [
    {(1, 2), (2, 3), (3, 1), (4, 1), (5, 1), (5, 6)},
    {(n, 0) for n in range(1, 40)} | {(0, 1)},
    {(n, n + 1) for n in range(30)},
    set(),
], ids=["circle", "hub", "chain", "no links"])
def test_link_scores_solve_the_equations(spark, links):
    nodes = sorted({n for link in links for n in link} | {99})
    got = link_scores(spark.createDataFrame([(n,) for n in nodes], "id long"),
                      spark.createDataFrame(sorted(links), "src long, dst long")).collect()
    expected = solved(nodes, links)
    assert {r.id for r in got} == set(nodes)
    assert sum(r.score for r in got) == pytest.approx(1)
    for r in got:
        assert r.score == pytest.approx(expected[r.id], rel=0.01)


def test_plain_form(spark):
    texts = [("  São  Paulo!", "sao paulo"), ("ZÜRICH-West 8", "zurich west 8"), ("東京", "東京"), ("…", ""), ("", ""), (None, None)]
    df = spark.createDataFrame(texts, "s string, expected string").select(plain_form("s").alias("got"), "expected")
    assert all(r.got == r.expected for r in df.collect())
