"""Repeated bytes and words against brute force over every window."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from commitlens.llm.recompression_dedup import remove_repeated_words
from commitlens.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.conftest import DOCS


def drop_covered(tokens, starts, size):
    gone = {j for i in starts for j in range(i, i + size)}
    return [t for j, t in enumerate(tokens) if j not in gone], len(gone)


def test_bytes_match_brute_force(spark, passages):
    size = 260
    texts = [(i, (t or "").encode()) for i, t in passages]
    seen = Counter(b[i:i + size] for _, b in texts for i in range(len(b) - size + 1))
    want = []
    for i, b in texts:
        kept, n = drop_covered(b, [k for k in range(len(b) - size + 1) if seen[b[k:k + size]] > 1], size)
        want.append((i, len(b), n, bytes(kept)))
    got = remove_repeated_bytes(spark.createDataFrame(passages, DOCS), size=size).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got), key=key) == sorted(want, key=key)
    assert 0 < sum(r.n_removed for r in got) < sum(r.n_bytes for r in got)


def test_words_match_brute_force(spark, passages):
    size = 20
    docs = {}
    for i, t in passages:
        docs.setdefault((i is not None, i or 0, t), re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    seen, want = set(), []
    for (known, i, t), words in sorted(docs.items(), key=lambda x: x[0][:2]):
        repeated = []
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            if window in seen:
                repeated.append(k)
            seen.add(window)
        kept, n = drop_covered(words, repeated, size)
        want += [(i if known else None, len(words), n, " ".join(kept))] * sum((j, u) == (i if known else None, t) for j, u in passages)
    got = remove_repeated_words(spark.createDataFrame(passages, DOCS), size=size).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got), key=key) == sorted(want, key=key)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], DOCS)
    assert remove_repeated_bytes(empty).count() == 0
    assert remove_repeated_words(empty).count() == 0
    clash = spark.createDataFrame([(1, "a b", "x", 5, "y")], DOCS + ", kept string, lo int, doc string")
    assert remove_repeated_bytes(clash).collect()[0].asDict() == {
        "doc_id": 1, "text": "a b", "lo": 5, "doc": "y", "kept": b"a b", "n_bytes": 3, "n_removed": 0, "n_spans": 0}
    assert remove_repeated_words(clash).collect()[0].kept == "a b"


def test_digest_of_untouched_text(spark):
    row = remove_repeated_bytes(spark.createDataFrame([(1, "é")], DOCS)).selectExpr("sha2(kept, 256) AS h").collect()[0]
    assert row.h == hashlib.sha256("é".encode()).hexdigest()
