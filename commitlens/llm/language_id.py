"""Language identification by nearest centroids of TF-IDF character n-grams.

A text becomes a vector of hashed byte n-grams, weighted by how rare each is in
the corpus. Every language has several centroids, found by clustering some of
its documents, so that prose, lists and headings in one language don't blur
into one mean. A text gets the language of the centroid with the largest
cosine, and is rejected when even that one is far.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.llm.hashing import PIECE, as_bytes, single_spaced
from commitlens.llm.tables import fold, read_table

DIMENSIONS = 4096
#: At most about this many documents of each language are clustered; corpus statistics cover all.
FIT_PER_LANGUAGE = 400
CENTROIDS = 3
#: Texts of ``LONG`` characters less similar than this to every centroid are rejected. Shorter ones share fewer
#: n-grams with any centroid, so the bound falls with the root of their length.
LEAST_SIMILARITY = 0.15
LONG = 1000
UNDETERMINED = "und"
#: ASCII letters and all bytes of other characters.
_IN_WORDS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_LETTER = re.compile(r"[^\W\d_]")


def ngram_counts(text: str | None) -> np.ndarray:
    """Hashed counts of the byte pairs and triples in a whole text's words, which are lower-cased letters alone."""
    data = as_bytes((text or "").lower())
    data = single_spaced(np.where(_IN_WORDS[data], data, np.uint8(0x20))).astype(np.uint32)
    counts = np.zeros(DIMENSIONS)
    for at in range(0, max(len(data) - 1, 0), PIECE):
        piece = data[at:at + PIECE + 2]
        pairs = piece[:-1] * 257 + piece[1:]
        grams = pairs[:PIECE], (pairs[:-1] * 263 + piece[2:])[:PIECE]
        for g in grams:
            counts += np.bincount((g * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def vector(text: str | None, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(ngram_counts(text)) * idf)


def inverse_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The weight of each n-gram bucket, from the number of documents that hold it."""
    def count(batches):
        held, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for t in batch.column(0):
                held += ngram_counts(t.as_py()) > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(DIMENSIONS), -1)), pa.array(np.append(held, n))], ["gram", "n"])
    rows = dict(docs.select(text).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect())
    return np.log((1 + rows.get(-1, 0)) / (1 + np.array([rows.get(i, 0) for i in range(DIMENSIONS)]))) + 0.01


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; each new centre starts at the vector least like the earlier ones."""
    centres = _unit(vectors.mean(0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(1))]])
    for _ in range(rounds):
        own = np.argmax(vectors @ centres.T, axis=1)
        centres = np.array([_unit(vectors[own == i].mean(0)) if (own == i).any() else c for i, c in enumerate(centres)])
    return centres


class LanguageModel:
    """Weights of the n-grams, and the centroids with their languages."""

    def __init__(self, idf: np.ndarray, languages: list[str], centroids: np.ndarray):
        self.idf, self.languages, self.centroids = idf, languages, centroids

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest centroid's language and cosine; undetermined for texts without a letter."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        cosines = self.centroids @ vector(text, self.idf)
        best = int(np.argmax(cosines))
        return self.languages[best], float(np.clip(cosines[best], 0, 1))

    def rejects(self, text: str | None, least: float = LEAST_SIMILARITY) -> bool:
        """Whether a text is far from every centroid for its length, or has no letter."""
        language, cosine = self.predict(text)
        return language == UNDETERMINED or cosine < least * min(1.0, len(text) / LONG) ** 0.5 and len(text) > 2


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = FIT_PER_LANGUAGE,
        centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from rows with a text and a language.

    N-gram frequencies come from all of them. Clustering takes about
    ``per_language`` documents of each language, chosen by a hash of the text.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    idf = inverse_frequencies(known)
    shares = known.groupBy("lang").agg((F.lit(per_language) / F.count(F.lit(1))).alias("share"))
    chosen = (known.join(F.broadcast(shares), "lang")
              .where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)))

    def centres(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("text")
        found = cluster(np.array([vector(t, idf) for t in rows["text"]]), centroids)
        return pd.DataFrame({"lang": [key[0]] * len(found), "centre": [c.tolist() for c in found]})

    rows = (chosen.select("lang", "text").groupBy("lang").applyInPandas(centres, "lang string, centre array<double>")
            .orderBy("lang").collect())
    return LanguageModel(idf, [r.lang for r in rows], np.array([r.centre for r in rows]).reshape(-1, DIMENSIONS))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine to the nearest centroid.

    NULL texts and texts without a letter are undetermined with score 0, as is
    everything under a model that saw no language. Columns of ``docs`` with
    these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def predict(batches):
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{fields}, lang_pred string, score double")


def drop_rejected(docs: DataFrame, model: LanguageModel, least: float = LEAST_SIMILARITY, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a known language."""
    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array([not model.rejects(t.as_py(), least) for t in batch.column(text)], pa.bool_()))
    return docs.mapInArrow(keep, docs.schema)


def identify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    model = fit(docs.where("NOT held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
