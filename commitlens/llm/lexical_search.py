"""Ranked lexical search over bit-sliced Bloom signatures.

The index packs documents of similar length into blocks. A block holds one Bloom
signature per document, stored by bit position: slice j has bit j of every
document. ANDing the slices of a term's hashes gives a bitmap of the documents
that may hold it. Signatures also record terms that occur at least 2, 3, 4, 6, ...
times, so a term's bitmaps bound how often each document can hold it.

A search adds up the weights of a query's bitmaps to an upper bound of every
document's score. Documents whose bound is below the k-th best exact score known
so far can't be in the result. All others are scored exactly from the term counts
that the block also holds. Each task keeps k documents per query, and these are
merged in two steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from commitlens.llm.hashing import Substrings, as_bytes, lower_ascii, mix
from commitlens.llm.repeats import NO_ID
from commitlens.llm.tables import read_table
from commitlens.session import stored

#: A signature holds one entry for each of these numbers of occurrences that a term reaches.
LEVELS = np.array([1, 2, 3, 4, 6, 9, 14, 22, 40])
#: Bits per signature entry, and slices that each entry sets.
BITS, HASHES = 12, 4
#: Entries and documents that a block holds at most, unless one document alone has more.
BLOCK_ENTRIES, BLOCK_DOCS = 1 << 17, 1 << 12
#: Query text searched in one pass over the index.
QUERY_BYTES = 1 << 20

_BLOCK = "width long, ids array<long>, sizes array<long>, slices binary, terms binary, counts binary, held array<long>"
_TERM = np.ones(256, bool)
_TERM[:128] = [chr(c).isalnum() for c in range(128)]
_SALT = mix(np.arange(1, len(LEVELS) + 1, dtype=np.uint64))


def term_hashes(text: str | None) -> np.ndarray:
    """A hash for each term: runs of ASCII letters, digits and all characters beyond ASCII, A-Z lower-cased."""
    data = lower_ascii(as_bytes(text))
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _TERM[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    step, out = 1 << 18, [np.zeros(0, np.uint64)]
    for i in range(0, len(starts), step):
        a, b = starts[i:i + step], ends[i:i + step]
        out.append(Substrings(data[a[0]:b[-1]]).hash(a - a[0], b - a[0]))
    return np.concatenate(out)


def _bits(terms: np.ndarray, level: np.ndarray | int, width: int) -> np.ndarray:
    """The ``HASHES`` slices, out of ``width``, of each term at a level."""
    seed = mix(terms ^ _SALT[level])
    step = (seed >> np.uint64(32)) | np.uint64(1)
    return ((seed[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]) & np.uint64(width - 1)).astype(np.int64)


def _block(width: int, docs: list[tuple]) -> tuple:
    """One index row from ``(id, size, terms, counts)`` of each document."""
    terms, counts = (np.concatenate([d[k] for d in docs]) for k in (2, 3))
    held = np.array([len(d[2]) for d in docs])
    place = np.repeat(np.arange(len(docs)), held)
    bits = np.zeros((width, len(docs)), bool)
    for level, least in enumerate(LEVELS):
        reached = counts >= least
        bits[_bits(terms[reached], level, width), place[reached][:, None]] = True
    return (width, [d[0] for d in docs], [d[1] for d in docs], np.packbits(bits, axis=1).tobytes(), terms.tobytes(),
            counts.astype(np.uint32).tobytes(), held)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Blocks of the index over all ``docs`` that hold a term; write it to search it again.

    Every row is a document of its own, also when it repeats another. Texts
    without terms, NULL ones included, match no query and count nowhere.
    """
    def build(batches):
        waiting: dict[int, list] = {}
        entries: dict[int, int] = {}

        def rows(width: int) -> pa.RecordBatch:
            entries.pop(width)
            return pa.RecordBatch.from_pylist([dict(zip(names, _block(width, waiting.pop(width))))], schema)

        for batch in batches:
            for i, value in zip(batch.column("id"), batch.column("text")):
                terms, counts = np.unique(found := term_hashes(value.as_py()), return_counts=True)
                if len(terms):
                    n = int((counts[:, None] >= LEVELS).sum())
                    width = 1 << max(6, (BITS * n - 1).bit_length())
                    waiting.setdefault(width, []).append((i.as_py(), len(found), terms, counts))
                    entries[width] = entries.get(width, 0) + n
                    if entries[width] >= BLOCK_ENTRIES or len(waiting[width]) >= BLOCK_DOCS:
                        yield rows(width)
        for width in [*waiting]:
            yield rows(width)

    names = ["width", "ids", "sizes", "slices", "terms", "counts", "held"]
    longs, binary = pa.list_(pa.int64()), pa.binary()
    schema = pa.schema(list(zip(names, [pa.int64(), longs, longs, binary, binary, binary, longs])))
    return docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text")).mapInArrow(build, _BLOCK)


def _blocks(batches) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row] for name in batch.schema.names}
            yield {name: np.frombuffer(v.as_buffer(), {"terms": np.uint64, "counts": np.uint32}.get(name, np.uint8))
                   if pa.types.is_binary(v.type) else v.as_py() if name == "width" else v.values.to_numpy(zero_copy_only=False)
                   for name, v in block.items()}


def document_frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """For each of the sorted hashes, the number of documents that hold it."""
    def count(batches):
        total = np.zeros(len(terms), np.int64)
        for block in _blocks(batches):
            at = np.minimum(np.searchsorted(terms, block["terms"]), len(terms) - 1)
            total += np.bincount(at[terms[at] == block["terms"]], minlength=len(terms))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    out = np.zeros(len(terms), np.int64)
    if len(terms):
        for row in index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
            out[row.term] = row.n
    return out


def saturation(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """A term's share of its weight, in millionths: it grows with its occurrences and is lower in long documents."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * norms)


class Queries:
    """Term hashes of some queries, with the weights of rare terms above those of common ones."""

    def __init__(self, texts: list[str | None]):
        found = [np.unique(term_hashes(t)) for t in texts]
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
        self.of = [np.searchsorted(self.terms, f) for f in found]

    def weigh(self, frequencies: np.ndarray, n_docs: int) -> None:
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequencies.tolist()], np.int64)


def _bounds(queries: Queries, block: dict, norms: np.ndarray) -> Iterator[np.ndarray]:
    """For each query, no less than the score of each document of the block."""
    slices = block["slices"].reshape(block["width"], -1)
    maybe = [np.bitwise_and.reduce(slices[_bits(queries.terms, level, block["width"])], axis=1) for level in range(len(LEVELS))]
    # A term that reaches a level reaches all lower ones.
    maybe = np.bitwise_and.accumulate(maybe)
    # Below the next level a document holds a term at most this often; the last level has no limit.
    most = [saturation(n - 1, norms) for n in LEVELS[1:]] + [np.full(len(norms), 1_000_000)]
    gains = np.diff([np.zeros(len(norms), np.int64), *most], axis=0)
    some = maybe.any(axis=2)
    for own in queries.of:
        bound = np.zeros(len(norms))
        for level, gain in enumerate(gains):
            terms = own[some[level, own]]
            if not len(terms):
                break
            bound += gain * (queries.weights[terms] @ np.unpackbits(maybe[level, terms], axis=1, count=len(norms)).astype(float))
        yield bound * (1 + 1e-9)


class _Postings:
    """Which documents of a block hold each query term, and how often."""

    def __init__(self, queries: Queries, block: dict, norms: np.ndarray):
        term = np.minimum(np.searchsorted(queries.terms, block["terms"]), len(queries.terms) - 1)
        hits = np.flatnonzero(queries.terms[term] == block["terms"])
        hits = hits[np.argsort(term[hits], kind="stable")]
        self.start = np.searchsorted(term[hits], np.arange(len(queries.terms) + 1))
        self.doc = np.repeat(np.arange(len(norms)), block["held"])[hits]
        self.score = queries.weights[term[hits]] * saturation(block["counts"][hits].astype(np.int64), norms[self.doc])

    def scores(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Exact scores of the given documents for a query of these terms."""
        total = np.zeros(len(docs), np.int64)
        for a, b in zip(self.start[terms].tolist(), self.start[terms + 1].tolist()):
            own = docs[self.doc[a:b]]
            total[self.doc[a:b][own]] += self.score[a:b][own]
        return total[docs]


def _best_of_tasks(index: DataFrame, queries: Queries, k: int, n_docs: int, n_terms: int) -> DataFrame:
    """``(query, score, doc_id)``: each task's ``k`` best documents for each query."""
    def find(batches):
        best = [np.zeros((2, 0), np.int64) for _ in queries.of]
        for block in _blocks(batches):
            norms = 50 + 50 * block["sizes"] * n_docs // n_terms
            postings = None
            for q, bound in enumerate(_bounds(queries, block, norms)):
                least = -best[q][0, -1] if best[q].shape[1] == k else 1
                if (possible := bound >= least).any():
                    postings = postings or _Postings(queries, block, norms)
                    scores = postings.scores(queries.of[q], possible)
                    found = np.stack([-scores, block["ids"][possible]])[:, scores >= least]
                    both = np.concatenate([best[q], found], axis=1)
                    best[q] = both[:, np.lexsort(both[::-1])[:k]]
        scores, ids = np.concatenate(best, axis=1) if best else np.zeros((2, 0), np.int64)
        query = np.repeat(np.arange(len(best)), [b.shape[1] for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(-scores), pa.array(ids)], ["query", "score", "doc_id"])

    return index.mapInArrow(find, "query long, score long, doc_id long")


def search(index: DataFrame, items: DataFrame, k: int = 50, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for each item, of those that share a term with it.

    ``index`` comes from ``build_index``. Equal scores are ranked by ascending
    document id, NULL ids first. Items without a term have no rows, items that
    agree in id and text are searched once, and different texts under one id are
    ranked apart. An item's text is one query; items are searched in blocks of
    about ``QUERY_BYTES``, each in one pass over the index.
    """
    sizes = index.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0)),
                      F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))).first()
    items = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).where("text IS NOT NULL").distinct()
    n_blocks = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // QUERY_BYTES + 1
    out = None
    for number in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == number).collect()
        queries = Queries([r.text for r in rows])
        queries.weigh(document_frequencies(index, queries.terms), sizes[0])
        by_score = [F.desc("score"), F.asc("doc_id")]
        part = Window.partitionBy("query", "part").orderBy(*by_score)
        found = (_best_of_tasks(index if len(queries.terms) else index.limit(0), queries, k, *sizes)
                 .withColumn("part", F.spark_partition_id() % 1000)
                 .withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
                 .withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*by_score))).where(F.col("rank") <= k))
        ids = items.sparkSession.createDataFrame([(q, r.item_id) for q, r in enumerate(rows)],
                                                 StructType([StructField("query", LongType()), items.schema["item_id"]]))
        named = found.join(F.broadcast(ids), "query").select(
            "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")
        out = named if out is None else out.unionByName(named)
    return out


def search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = stored(build_index(read_table(spark, data_dir, "documents")), "lexical-index")
    return search(index, read_table(spark, data_dir, "benchmark"))
