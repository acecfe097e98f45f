"""Repeated passages keep their first place, and texts stay as they were around them."""

from __future__ import annotations

import re

from commitlens.llm.suffix_dedup import remove_repeated_passages
from tests.llm.conftest import DOCS


def test_first_copy_stays_and_line_breaks_survive(spark, rng):
    words = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(n))
    passage, short = words(55), words(30)
    own = [words(60) for _ in range(8)]
    texts = [f"{o}\n{passage}\n{o[::-1]} � {short}" for o in own[:6]] + [f"{passage} {own[6]}", f"{own[7]} {passage}"]
    # The replacement character is made up to stand for one that was in the source.
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(90, None, 7), (91, "", 7), (None, "x " * 300, 7)], DOCS + ", `a.b` int")
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert len(got) == 11 and got[0].text == texts[0] and got[0].n_removed == 0 and got[3]["a.b"] == 7
    for i in range(1, 6):
        assert got[i].text == f"{own[i]}\n\n{own[i][::-1]} � {short}" and got[i].n_removed == 55
    assert got[6].text == own[6] and got[7].text == own[7] + " "
    assert got[90].text is None and got[91].text == "" and got[None].n_removed == 299
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_matches_brute_force(spark, passages):
    size, seen = 20, set()
    words_of = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    want = {}
    for known, i, t in sorted({(i is not None, i or 0, t) for i, t in passages}, key=lambda x: x[:2]):
        words, gone = words_of(t), set()
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            if window in seen:
                gone.update(range(k, k + size))
            seen.add(window)
        want.setdefault(i if known else None, []).append([w for k, w in enumerate(words) if k not in gone])
    for r in remove_repeated_passages(spark.createDataFrame(passages, DOCS), size=size).collect():
        assert words_of(r.text) in want[r.doc_id]
