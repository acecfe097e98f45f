"""Helpers for the corpus operators' tests; the session comes from the suite's own conftest."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string"


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def passages(rng):
    """Made-up documents: shared passages in new surroundings, copies, runs, and odd rows."""
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    shared = [" ".join(word() for _ in range(n)) for n in (19, 20, 21, 45, 120, 200)]
    rows = []
    for i in range(120):
        parts = [" ".join(word() for _ in range(rng.randint(0, 60)))]
        for p in rng.sample(shared, rng.randint(0, 3)):
            cut = rng.randint(0, len(p) // 3)
            parts += [p[cut:] if rng.random() < 0.4 else p, " ".join(word() for _ in range(rng.randint(0, 30)))]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(parts)))
    rows += [(200 + i, rows[3][1]) for i in range(9)]
    rows += [(300, "a " * 90), (301, "a b " * 300), (302, None), (303, ""), (None, rows[5][1]), (None, None),
             (7, rows[7][1]), (305, "x" * 900), (306, " \t\n"), (307, "y" * 400)]
    return rows
