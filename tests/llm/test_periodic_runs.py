"""Periodic runs of words against brute force over every period."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from commitlens.llm import periodic_runs
from tests.llm.conftest import DOCS


def runs_by_hand(words):
    best = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                best.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((a, b - a, q) for (a, b), q in best.items())


def looped(rng, depth=3):
    if depth == 0 or rng.random() < 0.2:
        return [rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))]
    part = looped(rng, depth - 1)
    return (part * rng.randint(1, 7))[:rng.randint(1, 400)] + looped(rng, depth - 1)


def test_runs_match_brute_force(spark, rng, monkeypatch):
    monkeypatch.setattr(periodic_runs, "GROUP", 4000)
    monkeypatch.setattr(periodic_runs, "CANDIDATES", 100)
    texts = [rng.choice([" ", "\n", " \t "]).join(looped(rng)) for _ in range(400)]
    texts += ["a " * n for n in range(12)] + ["a b " * 4, "a b " * 3 + "a", "x a b a b a b a b y", None, "", " \n", "é é " * 9]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS + ", `runs.of` string")
    rows = periodic_runs.collapse_runs(docs).collect()
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert len(rows) == len(texts) and sum(len(r.runs) for r in rows) > 500
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        want = runs_by_hand(words)
        assert sorted(map(tuple, r.runs)) == want
        gone = {i for s, n, q in want for i in range(s + q, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        d = digests[r.doc_id]
        longest = min(want, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        milli = longest[0] is not None and 1000 * longest[1] // longest[2]
        assert (d.n_runs, d.start, d.length, d.period, d.exponent_milli or False) == (len(want), *longest, milli)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in want).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(r.collapsed.encode()).hexdigest()
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_equal_symbols_derive_equal_words(rng):
    texts = [looped(rng) for _ in range(50)]
    words = np.array([ord(w) for t in texts for w in t], np.uint64)
    text = np.repeat(np.arange(50), [len(t) for t in texts])
    spelled = {}
    symbol, start, middle, end = periodic_runs.derivation(words, text)
    for s, a, m, b in zip(symbol.tolist(), start, middle, end):
        assert a < m < b and text[a] == text[b - 1]
        assert spelled.setdefault(s, words[a:b].tolist()) == words[a:b].tolist()
    # Every text has one symbol that spans it whole.
    whole = set(zip(start.tolist(), end.tolist()))
    ends = np.cumsum([len(t) for t in texts]).tolist()
    assert all((e - len(t), e) in whole for t, e in zip(texts, ends) if len(t) > 1)
    assert len(spelled) < len(symbol)
