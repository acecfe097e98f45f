"""Finding every window of ``size`` tokens that occurs more than once in a corpus.

Keying every window would shuffle one row per token. Instead a rule that looks
at a window's own tokens picks one anchor position inside it, so equal windows
pick the same anchor, and neighbouring windows mostly share theirs. Each run of
windows with one anchor is then a single row with two keys:

* ``core``: the tokens that all windows with this anchor have in common. A core
  that occurs once ends its whole run: none of its windows repeats.
* ``span``: all tokens the run's windows cover. Runs with equal spans repeat in
  every window.

Only runs that share a core but differ in their spans are ambiguous. For one run
of each distinct span the single windows are keyed in full and compared, which
makes the answer exact (up to collisions of 64-bit hashes).

Hot groups: cores and spans are counted with map-side partial aggregation. The
counts are written and joined back with plain joins, whose hot keys adaptive
execution splits. No group is ever gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.llm.hashing import PIECE, Substrings, as_bytes, leftmost_smallest
from commitlens.session import stored

#: NULL ids sort before all others.
NO_ID = -(1 << 63)

KEYS = ["_id", "_text"]
_RUNS = "_id long, _text long, lo long, hi long, core long, span long"
_WINDOWS = "_id long, _text long, at long, window long"

#: Turns a text into its tokens.
Tokens = Callable[[np.ndarray], np.ndarray]
#: Gives each token's priority as an anchor, from tokens at most ``back`` before and ``ahead`` after it.
Order = Callable[[np.ndarray], np.ndarray]


def keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The id and text columns with the two keys that identify a document.

    Rows that repeat both id and text are the same document and share its result.
    """
    return docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("_id"),
                       F.xxhash64(F.col(text)).alias("_text"), F.col(text).alias("text"))


def whole_rows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each row as a struct ``doc`` beside its keys, so that no column name can clash."""
    return docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("_id"), F.xxhash64(F.col(text)).alias("_text"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def anchored_runs(tokens: np.ndarray, order: Order, size: int, width: int, back: int) -> Iterator[tuple]:
    """``(lo, hi, core, span)`` arrays: runs of window starts that share an anchor, with their keys."""
    for start in range(0, len(tokens) - size + 1, PIECE):
        piece = tokens[start:start + PIECE + size - 1]
        n_windows = len(piece) - size + 1
        anchor = back + leftmost_smallest(order(piece)[back:back + n_windows + width - 1], width)
        lo = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        hi = np.append(lo[1:] - 1, n_windows - 1)
        first = anchor[lo] - back
        keys = Substrings(piece)
        yield (lo + start, hi + start, keys.hash(first, first + size - width + 1).view(np.int64),
               keys.hash(lo, hi + size).view(np.int64))


def _batch(columns: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    arrays = [pa.array(np.concatenate(c) if c else np.zeros(0, np.int64), pa.int64()) for c in columns]
    return pa.RecordBatch.from_arrays(arrays, names)


def _runs(docs: DataFrame, tokens: Tokens, order: Order, size: int, width: int, back: int) -> DataFrame:
    def find(batches):
        for batch in batches:
            out = [[] for _ in range(6)]
            for i, t, text in zip(*(batch.column(c) for c in ("_id", "_text", "text"))):
                for parts in anchored_runs(tokens(as_bytes(text.as_py())), order, size, width, back):
                    n = len(parts[0])
                    for column, part in zip(out, (np.full(n, i.as_py()), np.full(n, t.as_py()), *parts)):
                        column.append(part)
            yield _batch(out, ["_id", "_text", "lo", "hi", "core", "span"])
    return docs.mapInArrow(find, _RUNS)


def _windows(docs: DataFrame, tokens: Tokens, size: int) -> DataFrame:
    """One row for each window of the listed runs."""
    def find(batches):
        for batch in batches:
            out = [[] for _ in range(4)]
            for i, t, text, runs in zip(*(batch.column(c) for c in ("_id", "_text", "text", "runs"))):
                words = tokens(as_bytes(text.as_py()))
                starts = np.unique(np.concatenate([np.arange(r["lo"], r["hi"] + 1) for r in runs.as_py()]))
                for piece in range(0, len(words), PIECE):
                    own = starts[(starts >= piece) & (starts < piece + PIECE)]
                    if len(own):
                        keys = Substrings(words[piece:piece + PIECE + size - 1])
                        for column, part in zip(out, (np.full(len(own), i.as_py()), np.full(len(own), t.as_py()), own,
                                                      keys.hash(own - piece, own - piece + size).view(np.int64))):
                            column.append(part)
            yield _batch(out, ["_id", "_text", "at", "window"])
    return docs.mapInArrow(find, _WINDOWS)


def repeated_windows(docs: DataFrame, tokens: Tokens, order: Order, size: int, width: int, back: int = 0,
                     keep_first: bool = False) -> DataFrame:
    """``(_id, _text, runs)``: per document, the runs ``lo..hi`` of starts of repeated windows.

    ``docs`` comes from ``keyed``. With ``keep_first`` the first window of each
    group of equal ones (by id, then position) isn't reported.
    """
    runs = _runs(docs, tokens, order, size, width, back)
    cores = stored(runs.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("span").alias("a"), F.max("span").alias("b"))
                    .where("n > 1").select("core", (F.col("a") != F.col("b")).alias("mixed")), "cores")
    shared = stored(runs.join(cores, "core"), "shared-runs")
    place = F.struct("_id", "_text", "lo", "hi")
    spans = stored(shared.groupBy("core", "span", "mixed").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")),
                    "spans")
    if keep_first:
        whole = (shared.join(spans.select("core", "span", "first"), ["core", "span"])
                 .where(F.struct("_id", "_text", "lo") > F.struct("first._id", "first._text", "first.lo")))
    else:
        whole = shared.join(spans.where("n > 1").select("core", "span"), ["core", "span"])
    # One run of each distinct span stands for all its copies.
    listed = (spans.where("mixed").select("first.*", "n").groupBy(*KEYS)
              .agg(F.collect_list(F.struct("lo", "hi")).alias("runs")))
    windows = stored(_windows(docs.join(listed, KEYS), tokens, size), "windows")
    if keep_first:
        first = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*KEYS, "at")).alias("first"))
        single = (windows.join(stored(first.where("n > 1"), "first-windows"), "window")
                  .where(F.struct(*KEYS, "at") > F.col("first")))
    else:
        twice = stored(windows.groupBy("window").count().where("count > 1").select("window"), "repeated-windows")
        single = windows.join(twice, "window")
    found = (whole.select(*KEYS, "lo", "hi")
             .unionByName(single.select(*KEYS, F.col("at").alias("lo"), F.col("at").alias("hi"))))
    return found.groupBy(*KEYS).agg(F.collect_list(F.struct("lo", "hi")).alias("runs"))


def covered(runs: list[dict] | None, n_tokens: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal token runs that the listed windows cover."""
    if not runs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lo = np.array([r["lo"] for r in runs])
    hi = np.array([r["hi"] for r in runs]) + size
    by = np.argsort(lo, kind="stable")
    lo, hi = lo[by], np.maximum.accumulate(hi[by])
    new = np.append(True, lo[1:] > hi[:-1])
    return lo[new], np.minimum(hi[np.append(new[1:], True)], n_tokens)
