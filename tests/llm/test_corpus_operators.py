"""The other corpus operators on small made-up rows: brute force, held-out accuracy and odd rows."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from commitlens.llm import decontamination, language_id, mixing, nearest_neighbours, ppm_scoring, simhash_dedup, toxicity, warc_revisits
from tests.llm.conftest import DOCS

ODD = [(900, None), (901, ""), (902, " \n\t "), (None, "ab cd"), (903, "ab"), (903, "ab")]


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_mix_meets_targets_and_agrees_on_reruns(spark, rng):
    rows = [(i, "w " * rng.randint(1, 60), ["big", "big", "small", None][i % 4]) for i in range(1600)] + [(5, None, "big"), (None, "", "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mixture(docs).collect()
    assert len(mix) == len(rows) and sorted(mix, key=str) == sorted(mixing.mixture(docs).collect(), key=str)
    taken, target = defaultdict(int), {}
    for r in mix:
        assert r.taken == r.copies * r.size and r.copies in (0, 1, 2)
        taken[r.source] += r.taken
        target[r.source] = r.target
    size = {r.source: r.source_size for r in mix}
    # Weights are 3 for big, 1 for none, 2 for small and 3 for NULL; small and NULL fill up at twice their size.
    assert all(target[s] <= 2 * size[s] + 1e-6 for s in size) and np.isclose(sum(target.values()), 1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 60 for s in size)
    assert mixing.mixture(docs.limit(0)).count() == 0
    kept = mixing.mixed(docs)
    assert kept.columns == ["doc_id", "text", "source", "copies"] and kept.count() == sum(r.copies > 0 for r in mix)


def test_mix_counts_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_AT_ONCE", 300)
    rows = [(None, "w " * 100, "copies")] * 2000 + [(i, "w " * (1 + i % 90), "other") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(8)
    mix = mixing.mixture(docs, weights=(1.0, 2.0), share=0.6)
    assert mix.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"] and mix.count() == len(rows)
    for r in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert 0 < r.target and abs(r.taken - r.target) <= 200, r
    kept = mixing.mixed(docs, weights=(1.0, 2.0), share=0.6).where("source = 'copies'").agg(F.sum("copies")).first()[0]
    target = mix.where("source = 'copies'").first().target
    assert abs(100 * kept - target) <= 0.15 * target


def test_near_copy_groups_match_brute_force(spark, rng):
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    rows = list(ODD)
    for i in range(40):
        text = sentence(rng, words, 300).split()
        for j in range(rng.randint(1, 12)):
            copy = list(text)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((i * 20 + j, " ".join(copy).upper() if j % 2 else "  ".join(copy)))
    got = simhash_dedup.near_copy_groups(spark.createDataFrame(rows, DOCS)).collect()
    prints = []
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
        prints.append(sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)))
    parent = list(range(len(rows)))
    root = lambda x: x if parent[x] == x else root(parent[x])
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                parent[root(a)] = root(b)
    least = defaultdict(list)
    for k, (i, _) in enumerate(rows):
        least[root(k)] += [i] if i is not None else []
    want = sorted((str(i), prints[k], min(least[root(k)], default=None)) for k, (i, _) in enumerate(rows))
    no_id = simhash_dedup.NO_ID
    assert sorted((str(None if r._id == no_id else r._id), r.fingerprint % 2**64, r.component_id) for r in got) == want
    one = simhash_dedup.keep_one_of_each_group(spark.createDataFrame(rows, DOCS))
    assert one.count() == len({root(k) for k in range(len(rows))})


def test_codewords_meet_for_two_differing_bits():
    rng, tables = np.random.default_rng(3), simhash_dedup.golay_tables()
    x = rng.integers(0, 1 << 23, 3000)
    y = x ^ (1 << rng.integers(0, 23, 3000)) ^ (1 << rng.integers(0, 23, 3000))
    a, b = simhash_dedup.near_codewords(x, tables), simhash_dedup.near_codewords(y, tables)
    assert (a[:, :, None] == b[:, None, :]).any((1, 2)).all()


def test_leaks_are_found_in_any_order(spark, rng):
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    items = [(i, sentence(rng, words, 40)) for i in range(30)]
    docs = [(i, sentence(rng, words, 200)) for i in range(60)] + ODD
    first, second = items[3][1].split()[:20], items[3][1].split()[20:]
    docs += [(100, f"{sentence(rng, words, 50)} {items[1][1].upper()} x"), (101, " ".join([*second, "filler", *first])),
             (102, " ".join(items[2][1].split()[:10]))]
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame([*items, (99, "a b"), (98, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.coverage) for r in decontamination.find_leaks(docs, items).collect()} == {(100, 1, 1.0), (101, 3, 1.0)}
    assert decontamination.remove_leaking(docs, items).count() == docs.count() - 2
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_language_of_held_out_texts(spark, rng):
    words = {"en": "the and of with that this from have ing tion".split(), "de": "der und die nicht schön über für ein ung keit".split()}
    rows = [(i, sentence(rng, words[lang], rng.randint(3, 60)), lang) for i in range(300) for lang in words]
    docs = spark.createDataFrame(rows + [(i, t, "en") for i, t in ODD[:3]], DOCS + ", lang string")
    model = language_id.fit(docs.where("doc_id % 5 <> 0"))
    held = language_id.identify(docs.where("doc_id % 5 = 0 AND length(text) > 2"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in held if r.text.strip()]) > 0.98
    # A made-up text in another script, one without letters, and short clean ones.
    texts = ["жзйлщ цчшы эюяё " * 100, "12 34 !!", None, "the", "und die"]
    assert [model.rejects(t) for t in texts] == [True, True, True, False, False]
    assert language_id.fit(docs.limit(0)).predict("the") == ("und", 0.0)


def test_toxicity_of_held_out_texts(spark, rng):
    # Made-up insults stand for toxic words.
    plain, insults = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(300)], ["grobnak", "fleembit", "snorvyx"]
    rows, marks = [], []
    for i in range(1200):
        text = sentence(rng, plain, rng.randint(20, 80)).split()
        if toxic := i % 4 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(insults))
        rows.append((i, " ".join(text)))
        marks.append((i, int(toxic)))
    docs, labels = spark.createDataFrame(rows + ODD, DOCS), spark.createDataFrame(marks, "doc_id long, toxic int")
    model = toxicity.fit(docs.where("doc_id % 3 <> 0"), labels.where("doc_id % 3 <> 0"))
    got = toxicity.score(docs, model).collect()
    held = [(r.predicted, int(r.doc_id % 4 == 0)) for r in got if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 0]
    assert np.mean([p == y for p, y in held]) > 0.95 and all(0 <= r.score <= 1 for r in got) and len(got) == len(rows) + len(ODD)
    assert toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).where("score > 0").count() == 0


def test_language_model_probabilities_and_word_baseline(spark, rng):
    words = ["".join(rng.choice("abcdef") for _ in range(rng.randint(1, 6))) for _ in range(60)]
    docs = spark.createDataFrame([(i, sentence(rng, words, 40)) for i in range(200)] + ODD, DOCS)
    model = ppm_scoring.train(docs)
    # All ways to go on after a context share one unit of probability: single symbols and the end of the text.
    data = [np.frombuffer(t, np.uint8) for t in (b"ab", b"", b"zz z")]
    rows, size = model.strings.collect(), ppm_scoring.SYMBOLS
    codes, n = (ppm_scoring._expanded(pa.array([r[f] for r in rows]), f == "codes") for f in ("codes", "n"))
    orders = ppm_scoring.context_orders(*ppm_scoring.merged(codes, n), 5, model.short)
    for text in data:
        context = np.concatenate([np.zeros(5, np.int64), text.astype(np.int64) + 1])[-5:]
        codes = np.array([int(sum(s * size ** (5 - k) for k, s in enumerate([*context, last]))) for last in range(size)])
        assert np.isclose((10.0 ** ppm_scoring.log_probabilities(codes, orders)).sum(), 1, atol=1e-3)
    counts = ppm_scoring.word_counts(docs)
    tokens = {(r.doc_id, r.text): re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()) + ["<end>"] for r in docs.collect()}
    c = defaultdict(int)
    for r in docs.collect():
        for t in tokens[r.doc_id, r.text]:
            c[t] += 1
    got = ppm_scoring.score(docs.withColumn("copy", F.col("text")), model, counts).collect()
    for r in got:
        own = tokens[r.doc_id, r.copy]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), len(own), sum(c.values()))
        assert np.isclose(r.base_score, sum(np.log10((c[t] + 1) / (sum(c.values()) + len(c) + 1)) for t in own))
    assert len(got) == docs.count()


def ppm_by_hand(known: list[bytes], text: bytes, size: int) -> float:
    """Log10 probability of a text and its end, from plain counts of every context in ``known``."""
    marked = lambda t: [0] * 5 + [b + 1 for b in t] + [0]
    after = defaultdict(lambda: defaultdict(int))
    for t in map(marked, known):
        for i in range(5, len(t)):
            for order in range(6):
                after[tuple(t[i - order:i])][t[i]] += 1

    def p(context, symbol):
        seen = after.get(context, {})
        shorter = (lambda s: p(context[1:], s)) if context else (lambda s: 1 / size)
        if not seen:
            return shorter(symbol)
        total = sum(seen.values()) + len(seen)
        return seen[symbol] / total if symbol in seen else len(seen) / total * shorter(symbol) / (1 - sum(map(shorter, seen)))
    t = marked(text)
    return sum(np.log10(p(tuple(t[i - 5:i]), t[i])) for i in range(5, len(t)))


def test_language_model_knows_every_string_however_rare(spark, rng, monkeypatch):
    monkeypatch.setattr(ppm_scoring, "BLOCK", 500)
    words = ["".join(rng.choice("abcdef") for _ in range(rng.randint(1, 6))) for _ in range(60)]
    known = [sentence(rng, words, 40) for _ in range(30)] + ["a quick oxbow"]
    # Every letter and digit counts, also in a script that few texts are in.
    known += ["щука и ёж 0123456789", "γλώσσα ghijklmnopqrstuvwxyz !?.,;:'"]
    texts = ["щука", "ёжик 2024", "γλώσσα 語", "a quick oxbow", "quick ab", "oxbow cab", "", known[0], sentence(rng, words, 300)]
    docs = spark.createDataFrame(list(enumerate(known)), DOCS)
    got = ppm_scoring.score(spark.createDataFrame(list(enumerate(texts)), DOCS), ppm_scoring.train(docs), ppm_scoring.word_counts(docs))
    scores = dict(got.select("doc_id", "score").collect())
    for i, text in enumerate(texts):
        assert np.isclose(scores[i], ppm_by_hand([t.encode() for t in known], text.encode(), ppm_scoring.SYMBOLS), rtol=1e-5)


def test_nearest_neighbours_recall(spark):
    rng = np.random.default_rng(5)
    v = rng.normal(size=(1500, 16))
    v[100:140] = v[100]
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(v)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (None, rows[0][1]), (2003, [1.0]), (2004, [None] * 16), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_neighbours.nearest(table, F.col("id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 1500, 20):
        scores = np.round(v @ v[q], 9)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        hits += len({i for i, _ in found[q]} & set(best))
        assert len(found[q]) == 20 and all(np.isclose(s, v[i] @ v[q]) for i, s in found[q])
    assert len(found) == 75 and hits / 1500 >= 0.9
    assert nearest_neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "http://A.org:80/x/?b=2&a=1#top", "2024-01-01 10:00:00", 200, {"etag": "v1", "content-type": "text/html", "date": "d1"}),
            (2, "https://a.org/x?a=1&b=2&utm_source=z", "2024-01-01 12:00:00", 304, {"etag": 'W/v1', "date": "d2", "content-type": "no"}),
            (3, "a.org/x?a=1&b=2", "2024-01-03 00:00:00", 304, {"etag": "v9"}), (4, "a.org/x?a=1&b=2", "2024-01-01 09:00:00", 304, None),
            (5, None, "2024-01-01 09:00:00", 304, None), (6, "a.org/x?a=1&b=2", None, 304, {"etag": "v1"})]
    captures = (spark.createDataFrame(rows, "capture_id long, url string, at string, status int, headers map<string,string>")
                .withColumn("captured_at", F.to_timestamp("at")))
    got = {r.capture_id: r for r in warc_revisits.resolve_revisits(captures).collect()}
    assert {i: (r.response_id, r.valid) for i, r in got.items()} == {2: (1, True), 3: (1, False), 4: (None, False), 5: (None, False), 6: (None, False)}
    assert got[2].headers == {"etag": "W/v1", "date": "d2", "content-type": "text/html"} and got[3].headers == {"etag": "v9"}
    assert warc_revisits.resolve_revisits(captures.limit(0)).count() == 0
