"""Removal of repeated word sequences, with anchors from recompression.

Recompression names ever longer pieces of a text: each round first gives every
run of one symbol a name, then every pair of neighbours that a fair coin of the
two names selects. A name is a hash of what the symbol spells, so all tasks
agree on it without a shared dictionary, and equal passages get equal symbols
in their interior, whatever surrounds them.

Two rounds run on each text. The highest symbols inside a window of ``size`` words
serve as its anchor: equal windows hold the same one. Spark then groups the words
around the anchors by their hashes (``commitlens.llm.repeats``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commitlens.llm.hashing import as_bytes, mix, word_bounds, word_hashes
from commitlens.llm.repeats import KEYS, covered, keyed, repeated_windows, whole_rows
from commitlens.llm.tables import read_table

ROUNDS = 2
_OUTSIDE = 1 << 40


def word_tokens(data: np.ndarray) -> np.ndarray:
    return word_hashes(data, *word_bounds(data))


def _neighbour(values: np.ndarray, step: int, edge: int) -> np.ndarray:
    """Each symbol's left (-1) or right (1) neighbour's value; ``edge`` where the text ends."""
    out = np.full_like(values, edge)
    if step < 0:
        out[1:] = values[:-1]
    else:
        out[:-1] = values[1:]
    return out


def symbol_order(words: np.ndarray, back: int, ahead: int, rounds: int = ROUNDS) -> np.ndarray:
    """Anchor priority of each word: the highest symbol that starts there comes first, then its name.

    A symbol's name and borders depend on the words ``since..until``. It counts
    only where these lie within ``back`` words before and ``ahead`` after its
    start, so that every window holding them finds the same symbol.
    """
    names, starts = words, np.arange(len(words))
    since, until = starts, starts + 1
    order = (np.uint64(rounds) << np.uint64(60)) | (mix(words) >> np.uint64(4))
    for level in range(rounds - 1, -1, -1):
        # Runs: a symbol equal to its left neighbour joins it.
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        last = np.append(first[1:], len(names)) - 1
        count = (last - first + 1).astype(np.uint64)
        names = np.where(count > 1, mix(names[first] + count), names[first])
        since = _neighbour(since, -1, -_OUTSIDE)[first]
        until = _neighbour(until, 1, _OUTSIDE)[last]
        starts = starts[first]
        # Pairs: a symbol whose coin shows 0 takes in a right neighbour whose coin shows 1.
        coin = (mix(names + np.uint64(level + 1)) >> np.uint64(63)).astype(bool)
        joins = ~coin[:-1] & coin[1:]
        opens, taken = np.append(joins, False), np.append(False, joins)
        right_names, right_until = _neighbour(names, 1, 0), _neighbour(until, 1, _OUTSIDE)
        left_since = _neighbour(since, -1, -_OUTSIDE)
        names = np.where(opens, mix(names * np.uint64(3) + right_names), names)[~taken]
        since = np.where(coin, left_since, since)[~taken]
        until = np.where(coin, until, right_until)[~taken]
        starts = starts[~taken]
        near = (since >= starts - back) & (until <= starts + ahead)
        order[starts[near]] = (np.uint64(level) << np.uint64(60)) | (names[near] >> np.uint64(4))
    return order


def repeated_words(docs: DataFrame, size: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(_id, _text, runs)``: starts of ``size``-word windows whose words also start earlier."""
    if size < 8:
        raise ValueError("size must be at least 8 words")
    back, width = size // 5, size // 2
    ahead = size - back - width + 1
    return repeated_windows(keyed(docs, doc_id, text), word_tokens, lambda words: symbol_order(words, back, ahead),
                            size, width, back, keep_first=True)


def remove_repeated_words(docs: DataFrame, size: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (text), ``n_words`` and ``n_removed``.

    A word goes when a window of ``size`` words that covers it also starts
    earlier: in a document with a smaller id, or earlier in its own. Windows are
    judged on the input. Kept words are joined by one space. NULL texts have no
    words, NULL ids come first, different texts under one id are ordered by a
    hash of the text, and rows that repeat an id and text share one result.
    Columns of ``docs`` named like a result are replaced.
    """
    docs = docs.drop("kept", "n_words", "n_removed")

    def finish(batches):
        for batch in batches:
            kept, counts = [], []
            for value, runs in zip(batch.column("doc").field(text), batch.column("runs")):
                data = as_bytes(value.as_py())
                starts, ends = word_bounds(data)
                keep = np.ones(len(starts), bool)
                for a, b in zip(*covered(runs.as_py(), len(starts), size)):
                    keep[a:b] = False
                raw = data.tobytes()
                kept.append(b" ".join([raw[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist())]))
                counts.append((len(starts), len(starts) - int(keep.sum())))
            n = np.array(counts, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(kept, pa.binary()).cast(pa.string()),
                                              *map(pa.array, n.T)], ["doc", "kept", "n_words", "n_removed"])

    joined = whole_rows(docs, doc_id, text).join(repeated_words(docs, size, doc_id, text), KEYS, "left")
    results = StructType.fromDDL("kept string, n_words long, n_removed long")
    return (joined.select("doc", "runs").mapInArrow(finish, StructType([joined.schema["doc"], *results]))
            .select("doc.*", "kept", "n_words", "n_removed"))


def remove_repeated_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words left once every repeated 20-word sequence keeps only its first place."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_words(docs).select("doc_id", "n_words", "n_removed",
                                              F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
