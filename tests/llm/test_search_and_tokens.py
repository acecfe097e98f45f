"""Lexical search against brute force, and token ids against a public tokenizer library."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from commitlens.llm import bpe_coding, lexical_search
from tests.llm.conftest import DOCS


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k):
    held = [(-(1 << 63) if i is None else i, Counter(terms_of(t))) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n_docs, total = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in set(items):
        found = []
        for i, c, n in held:
            m = 50 + 50 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms_of(text)) if c[t])
            if score > 0:
                found.append((-score, i))
        out += [(item, r, None if i == -(1 << 63) else i, -s) for r, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


def test_search_matches_brute_force(spark, rng, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_ENTRIES", 1500)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 4))) for _ in range(900)]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choice(words[:rng.choice([30, 900])]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 20, 90, 400]))) for i in range(500)]
    docs += [(None, docs[3][1]), (None, None), (600, ""), (601, " ,;! "), docs[7], docs[7], (602, "ab " * 3000), (603, docs[9][1].upper())]
    items = [(i, text(rng.randint(1, 40))) for i in range(30)] + [(40, None), (41, "?!"), (None, docs[9][1]), (3, "ab"), (42, docs[7][1])]
    items.append(items[0])
    table, asked = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, "item_id int, text string")
    index = lexical_search.build_index(table).persist()
    for k in (1, 50):
        assert sorted(map(tuple, lexical_search.search(index, asked, k=k).collect()), key=str) == ranked(docs, items, k)
    assert lexical_search.search(index, asked.limit(0)).count() == 0
    assert lexical_search.search(lexical_search.build_index(table.limit(0)), asked).count() == 0


def test_bounds_leave_out_most_documents(spark, rng):
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(3000)]
    docs = [" ".join(rng.choice(words) for _ in range(100)) for _ in range(1000)]
    queries = lexical_search.Queries([docs[5]])
    index = lexical_search.build_index(spark.createDataFrame(list(enumerate(docs)), DOCS).coalesce(1))
    queries.weigh(lexical_search.document_frequencies(index, queries.terms), len(docs))
    bounds = []
    for block in lexical_search._blocks(index.toArrow().to_batches()):
        bounds += [*next(lexical_search._bounds(queries, block, np.full(len(block["ids"]), 100)))]
    # A signature hardly ever reports a term that a document lacks, so few documents but the query's own come near.
    assert len(bounds) == 1000 and (np.array(bounds) > 0.3 * max(bounds)).sum() < 10


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_match_the_library_and_decode_back(spark, rng):
    known = Tokenizer.from_file(tokenizer_file())
    texts = ["Hello world, it's 2024!", "  a  b\n\n c \x1c d  e", "a" * 300 + "b" * 61 + " " * 70, "é'll DON'T 12³ ½", " ", "\t x  \x85 y",
             "語" * 300 + " 🙂👍🏽", "x<|endoftext|>y <|endoftext|>", "<|endoftext|>", "", None, "a\x00b\r\n"]
    texts += ["".join(rng.choice("abc dé\n'st1.") for _ in range(rng.randint(1, 200))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1, b"x") for i, t in enumerate(texts)], DOCS + ", `a.b` int, ids binary")
    coder = bpe_coding.ByteBPE.from_file(tokenizer_file())
    rows = bpe_coding.decode(bpe_coding.encode(docs, coder), coder).collect()
    assert len(rows) == len(texts) and rows[0]["a.b"] == 1
    for r in rows:
        want = known.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.n_tokens == len(want)
        assert r.decoded == known.decode(want, skip_special_tokens=False) == (r.text or "")
    assert bpe_coding.encode(docs.limit(0), coder).count() == 0


def test_long_and_short_pieces_merge_alike(rng, monkeypatch):
    coder = bpe_coding.ByteBPE.from_file(tokenizer_file())
    pieces = ["".join(rng.choice("aethinor") for _ in range(n)) for n in range(1, 60) for _ in range(5)]
    side_by_side = coder.merge(pieces)
    monkeypatch.setattr(bpe_coding, "SHORT", 0)
    assert coder.merge(pieces) == side_by_side


def test_memory_of_a_task_is_forgotten_not_wrong(rng, monkeypatch):
    coder, known = bpe_coding.ByteBPE.from_file(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    monkeypatch.setattr(bpe_coding, "REMEMBERED", 200)
    monkeypatch.setattr(bpe_coding, "TOGETHER", 16)
    texts = [" ".join("".join(rng.choice("abcdefg") for _ in range(6)) for _ in range(50)) for _ in range(40)]
    assert [np.frombuffer(i, "<u4").tolist() for i in coder.encode(texts)] == [known.encode(t).ids for t in texts]
