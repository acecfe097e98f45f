"""Plain-Python versions of operators, for checking the Spark ones on small inputs."""

from __future__ import annotations


def components(nodes, edges) -> dict:
    """Smallest node id of each node's connected component (union-find)."""
    parent = {n: n for n in nodes}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}
