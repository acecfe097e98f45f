"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on toxic
text, which adds what toxic text repeats and ordinary text doesn't. Windows of
a few words are compressed with both. Where the toxic dictionary saves bytes,
the window resembles toxic text. The first letters of each word are written in
capitals, so that the beginning of a toxic word isn't taken for the middle of
an ordinary one. How far and how often it does so in a text is
turned into a probability with thresholds calibrated on labelled texts that the
dictionaries haven't seen.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.llm.tables import fold, read_table, with_columns_from

#: At most about this many labelled documents of each class are used, half for dictionaries, half for calibration.
FIT_PER_CLASS = 6000
WINDOWS = (5, 8)
SAVINGS = (2, 3, 4, 5)
THRESHOLD = 0.3
_SHORTEST, _LONGEST = 4, 12
#: So many letters at the start of each word are written in capitals.
_CAPITALS = 4


def _marked(word: str) -> str:
    return word[:_CAPITALS].upper() + word[_CAPITALS:]


def _openings(text: str) -> set[str]:
    """Distinct words, marked by a space after them, and their beginnings."""
    words = set(text.lower().split())
    return {w[:n] for w in words for n in range(_SHORTEST, min(len(w), _LONGEST) + 1)} | {w + " " for w in words}


def dictionary_words(rows: DataFrame, n_ordinary: int = 100, n_toxic: int = 300, least: float = 5.0) -> tuple[list[str], list[str]]:
    """The commonest words of all text, and the strings that toxic texts hold significantly more often."""
    def count(batches):
        found = Counter(), Counter()
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text")):
                found[toxic].update(_openings(text.as_py()))
        for toxic, counts in enumerate(found):
            items = list(counts.items())
            for at in range(0, len(items), 100_000):
                part = items[at:at + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in part], pa.string()), pa.array([toxic] * len(part), pa.int32()),
                                                  pa.array([n for _, n in part], pa.int64())], ["part", "toxic", "n"])

    sizes = dict(rows.groupBy("toxic").count().collect())
    toxic, ordinary = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not ordinary:
        return [], []
    parts = (rows.select("toxic", "text").mapInArrow(count, "part string, toxic int, n long").groupBy("part")
             .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("a"),
                  F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("b")))
    weighed = parts.withColumn("z", (F.col("a") / toxic - F.col("b") / ordinary)
                               / F.sqrt((F.col("a") + F.col("b") + 1) / (toxic + ordinary) * (1 / toxic + 1 / ordinary)))
    telling = []
    top = (weighed.where((F.col("z") > least) & (F.col("a") >= 5))
           .orderBy(F.desc("z"), F.desc(F.length("part")), "part").limit(20 * n_toxic).select("part"))
    for row in top.collect():
        if len(telling) < n_toxic and not any(row.part.startswith(t) or t.startswith(row.part) for t in telling):
            telling.append(row.part)
    common = (parts.where(F.col("part").endswith(" ")).orderBy(F.desc(F.col("a") + F.col("b")), "part")
              .limit(n_ordinary + n_toxic).select("part").collect())
    plain = [r.part.strip() for r in common if not any(r.part.startswith(t) for t in telling)]
    return plain[:n_ordinary], [part.strip() for part in telling]


def _compressor(ordinary: list[str], toxic: list[str]) -> zstandard.ZstdCompressor:
    """Words near the end of a dictionary are cheapest to refer to, so the most telling ones stand there."""
    content = " ".join([*map(_marked, reversed(ordinary)), *map(_marked, reversed(toxic)), ""]).encode()
    trained = zstandard.ZstdCompressionDict(content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=trained, write_content_size=False, write_checksum=False, write_dict_id=False)


class Distances:
    """How many bytes the toxic dictionary saves over the ordinary one, window by window."""

    def __init__(self, ordinary: list[str], toxic: list[str]):
        self.ordinary, self.toxic = _compressor(ordinary, []), _compressor(ordinary, toxic)

    def features(self, text: str | None) -> list[float]:
        words = [_marked(word).encode("utf-8", "replace") for word in (text or "").lower().split()]
        out = []
        for size in WINDOWS:
            windows = [b" ".join(words[i:i + size]) for i in range(0, len(words), size)] or [b""]
            saved = np.array([len(self.ordinary.compress(w)) - len(self.toxic.compress(w)) for w in windows])
            out += [saved.max(), saved.mean()]
            for least in SAVINGS:
                out += [np.log1p((saved >= least).sum()), np.sqrt((saved >= least).mean())]
        return [float(x) for x in (*out, np.log1p(len(words)))]


class Calibration:
    """Logistic regression from the savings to the probability of the toxic label."""

    def __init__(self, features: np.ndarray, toxic: np.ndarray, ridge: float = 1.0):
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-9
        x = self._design(features)
        self.weights = np.zeros(x.shape[1])
        penalty = np.diag([1e-3] + [ridge] * (x.shape[1] - 1))
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            self.weights += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (toxic - p) - penalty @ self.weights)

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.c_[np.ones(len(features)), (features - self.mean) / self.scale]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._design(features) @ self.weights, -30, 30)))


class ToxicityModel:
    def __init__(self, ordinary: list[str], toxic: list[str], calibration: Calibration | None):
        self.ordinary, self.toxic, self.calibration = ordinary, toxic, calibration


def fit(docs: DataFrame, labels: DataFrame, per_class: int = FIT_PER_CLASS, seen_share: float = 0.5, text: str = "text") -> ToxicityModel:
    """Learn from documents with a 0 or 1 in ``labels.toxic``; rows without id, text or label teach nothing.

    About ``per_class`` documents of each class are taken, by a hash of their
    id. An id with both labels counts as toxic.
    """
    marks = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    shares = marks.groupBy("toxic").agg((F.lit(per_class) / F.count(F.lit(1))).alias("share"))
    draw = lambda seed: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    chosen = marks.join(F.broadcast(shares), "toxic").where(draw(1) < F.col("share")).select("doc_id", "toxic", (draw(2) < seen_share).alias("seen"))
    rows = (docs.select("doc_id", F.col(text).alias("text")).where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id"))
    ordinary, toxic = dictionary_words(rows.where("seen"))

    def measure(batches):
        distances = Distances(ordinary, toxic)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([distances.features(t.as_py()) for t in batch.column("text")],
                                                                              pa.list_(pa.float64()))], ["toxic", "features"])
    held = rows.where("NOT seen").select("toxic", "text").mapInArrow(measure, "toxic int, features array<double>").collect()
    if not held:
        return ToxicityModel(ordinary, toxic, None)
    held.sort()
    # Classes were drawn at different rates; the share of each restores their true odds.
    sizes = dict(marks.groupBy("toxic").count().collect())
    y = np.array([r.toxic for r in held], float)
    calibration = Calibration(np.array([r.features for r in held]), y)
    drawn = {c: min(1.0, per_class / n) for c, n in sizes.items()}
    if 0 in drawn and 1 in drawn:
        calibration.weights[0] += np.log(drawn[0] / drawn[1])
    return ToxicityModel(ordinary, toxic, calibration)


def score(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of the toxic label, and ``predicted``, 1 from ``threshold`` on.

    NULL texts count as empty. A model that saw no labels scores 0. Columns
    of ``docs`` with these names are replaced.
    """
    def measure(texts: pa.Array) -> list[pa.Array]:
        distances = Distances(model.ordinary, model.toxic)
        features = np.array([distances.features(t.as_py()) for t in texts]).reshape(len(texts), -1)
        p = model.calibration.probability(features) if model.calibration and len(features) else np.zeros(len(features))
        return [pa.array(p, pa.float64()), pa.array((p >= threshold).astype(np.int32))]

    return with_columns_from(docs, text, "score double, predicted int", measure)


def score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 4) == 2)
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit(docs.where("NOT held_out"), labels.where(fold("doc_id", 4) != 2))
    return score(docs, model).select("doc_id", "held_out", "score", "predicted")
