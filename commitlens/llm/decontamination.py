"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item when non-overlapping tiles, each a run of
words that both hold, cover enough of the item. Tiles may stand in any order,
so reordered passages are caught.

Documents and items that share no seed of ``shortest`` words can't share a
tile. Seeds are looked up while documents are read, so documents aren't
shuffled. The benchmark is a query set: it is read in blocks of bounded size,
each held against all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.llm.hashing import Substrings, as_bytes, lower_ascii, word_bounds, word_hashes
from commitlens.llm.tables import read_table

SHORTEST = 5
COVERAGE = 0.5
#: Text bytes of the benchmark that tasks hold at once.
BLOCK_BYTES = 8 << 20


def words_of(text: str | None) -> np.ndarray:
    data = lower_ascii(as_bytes(text))
    return word_hashes(data, *word_bounds(data))


def _free_windows(words: np.ndarray, marked: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Karp-Rabin hashes of all windows without a marked word."""
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    before = np.append(0, np.cumsum(marked))
    starts = np.flatnonzero(before[size:] == before[:-size])
    return starts, Substrings(words).hash(starts, starts + size)


def _longest_common(item: np.ndarray, text: np.ndarray, in_item: np.ndarray, in_text: np.ndarray, shortest: int) -> int:
    """Length of the longest unmarked match, 0 below ``shortest``: a match holds shorter ones, so halving finds it."""
    low, high = shortest - 1, min(len(item), len(text))
    while low < high:
        size = (low + high + 1) // 2
        keys, text_keys = (_free_windows(w, m, size)[1] for w, m in ((item, in_item), (text, in_text)))
        low, high = (size, high) if np.isin(keys, text_keys).any() else (low, size - 1)
    return low if low >= shortest else 0


def tiles(item: np.ndarray, text: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiling: ``(item start, text start, length)``, longest matches first, none overlapping."""
    in_item, in_text, found = np.zeros(len(item), bool), np.zeros(len(text), bool), []
    while size := _longest_common(item, text, in_item, in_text, shortest):
        starts, keys = _free_windows(item, in_item, size)
        at, text_keys = _free_windows(text, in_text, size)
        by = np.argsort(text_keys, kind="stable")
        first, last = (np.searchsorted(text_keys[by], keys, side).tolist() for side in ("left", "right"))
        for i, a, b in zip(starts.tolist(), first, last):
            for j in at[by[a:b]].tolist():
                if not in_item[i:i + size].any() and not in_text[j:j + size].any():
                    in_item[i:i + size] = in_text[j:j + size] = True
                    found.append((i, j, size))
                    break
    return found


class Benchmark:
    """One block of items, with their seeds in sorted order."""

    def __init__(self, rows: list, shortest: int):
        self.shortest = shortest
        self.items = [(i, w) for i, w in ((r[0], words_of(r[1])) for r in rows) if len(w) >= shortest]
        seeds = [Substrings(w).hash(s := np.arange(len(w) - shortest + 1), s + shortest) for _, w in self.items]
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds]).astype(np.int64)
        keys = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        by = np.argsort(keys, kind="stable")
        self.keys, self.owner = keys[by], owner[by]

    def leaks(self, text: str | None, coverage: float) -> list[tuple[int, float]]:
        """``(item id, covered share)`` of each item that the text leaks."""
        words = words_of(text)
        if len(words) < self.shortest or not len(self.keys):
            return []
        starts = np.arange(len(words) - self.shortest + 1)
        seeds = Substrings(words).hash(starts, starts + self.shortest)
        first, last = (np.searchsorted(self.keys, seeds, side) for side in ("left", "right"))
        hits = np.flatnonzero(last > first)
        at = {}
        for h in hits.tolist():
            for owner in set(self.owner[first[h]:last[h]].tolist()):
                at.setdefault(owner, []).append(h)
        out = []
        for owner, seeds_at in at.items():
            item_id, item = self.items[owner]
            # Words outside all shared seeds can't be in a tile; a zero word keeps the pieces apart.
            near = np.zeros(len(words) + 1, bool)
            for h in seeds_at:
                near[h:h + self.shortest] = True
            shared = np.where(near[:-1], words, np.uint64(0))[near[:-1] | near[1:]]
            share = sum(n for _, _, n in tiles(item, shared, self.shortest)) / len(item)
            if share >= coverage:
                out.append((item_id, share))
        return out


def _blocks(benchmark: DataFrame, item_id: str, text: str, shortest: int):
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = total // BLOCK_BYTES + 1
    for k in range(n):
        yield Benchmark(items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k).collect(), shortest)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, shortest: int = SHORTEST,
               doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``(doc_id, item_id, coverage)`` for every document and benchmark item it leaks.

    ``coverage`` is the share of the item's words, ASCII letters in lower case,
    that tiles of at least ``shortest`` words cover. NULL texts leak nothing;
    items of fewer than ``shortest`` words can't be leaked; repeated rows give
    repeated results.
    """
    out = None
    for block in _blocks(benchmark, item_id, text, shortest):
        def search(batches, block=block):
            for batch in batches:
                rows = [(i, item, share) for i, t in zip(batch.column(0).to_pylist(), batch.column(1))
                        for item, share in block.leaks(t.as_py(), coverage)]
                columns = list(zip(*rows)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                                  pa.array(columns[2], pa.float64())], ["doc_id", "item_id", "coverage"])
        part = (docs.select(F.col(doc_id).cast("long"), F.col(text))
                .mapInArrow(search, "doc_id long, item_id long, coverage double"))
        out = part if out is None else out.unionByName(part)
    return out


def remove_leaking(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, shortest: int = SHORTEST,
                   item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item."""
    for block in _blocks(benchmark, item_id, text, shortest):
        def clean(batches, block=block):
            for batch in batches:
                yield batch.filter(pa.array([not block.leaks(t.as_py(), coverage) for t in batch.column(text)], pa.bool_()))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def find_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that leaks a benchmark item, with the item and how much of it."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
