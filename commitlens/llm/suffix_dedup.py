"""Exact removal of long repeated passages, as bytes or as words.

A suffix array finds repeats because suffixes with a common prefix lie side by
side. To find repeats of a given length, it's enough to group suffixes by that
much of their beginnings. Here they are grouped in three passes, each on what the
one before left open: by the tokens that neighbouring windows share, by all
tokens that these windows cover, and by single windows. Groups come from hashes,
not from a sort, and windows that share an anchor go through the passes as one
row, as a row for each suffix would take several times the corpus in shuffles.
``commitlens.llm.repeats`` holds the passes. Matches never cross documents.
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

#: Window starts that may share one first digit.
RUN = 128


def _digit(data: np.ndarray) -> np.ndarray:
    """Scrambled value of the eight bytes from each position on; the last seven positions have none."""
    eight = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data).tobytes(), strides=(1,))
    return eight * np.uint64(0x9E3779B97F4A7C15)


def repeated_bytes(docs: DataFrame, size: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(_id, _text, runs)``: starts of all ``size``-byte strings that start elsewhere too."""
    if size < 2 * RUN:
        raise ValueError(f"size must be at least {2 * RUN} bytes")
    return repeated_windows(keyed(docs, doc_id, text), lambda data: data, _digit, size, RUN)


def cut(data: np.ndarray, runs: list[dict] | None, size: int) -> tuple[bytes, int]:
    """The bytes outside all repeated strings, and the number of maximal removed runs."""
    starts, ends = covered(runs, len(data), size)
    keep = np.ones(len(data), bool)
    for a, b in zip(starts, ends):
        keep[a:b] = False
    return data[keep].tobytes(), len(starts)


def remove_repeated_bytes(docs: DataFrame, size: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes when a string of ``size`` bytes that covers it also starts at
    any other place, in the same document or another; strings are judged on
    the input. NULL texts count as empty, texts shorter than ``size`` stay
    whole, and rows that repeat an id and text count as one more occurrence.
    Columns of ``docs`` named like a result are replaced.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")

    def finish(batches):
        for batch in batches:
            kept, counts = [], []
            for value, runs in zip(batch.column("doc").field(text), batch.column("runs")):
                data = as_bytes(value.as_py())
                rest, n_spans = cut(data, runs.as_py(), size)
                kept.append(rest)
                counts.append((len(data), len(data) - len(rest), n_spans))
            n = np.array(counts, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(kept, pa.binary()), *map(pa.array, n.T)],
                                             ["doc", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = whole_rows(docs, doc_id, text).join(repeated_bytes(docs, size, doc_id, text), KEYS, "left")
    results = StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")
    return (joined.select("doc", "runs").mapInArrow(finish, StructType([joined.schema["doc"], *results]))
            .select("doc.*", "kept", "n_bytes", "n_removed", "n_spans"))


def remove_repeated_passages(docs: DataFrame, size: int = 40, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` whose texts keep only the first of all passages with the same ``size`` words or more.

    A passage is cut where ``size`` successive words also start earlier: in a
    document with a smaller id, or earlier in its own. The white space around it
    stays, but for one space where two would meet. Texts without such a passage
    aren't touched, NULL ones included. ``n_removed`` counts the words cut and
    replaces a column of that name. NULL ids come first, and rows that repeat an
    id and text share one result.
    """
    if size < 8:
        raise ValueError("size must be at least 8 words")
    docs = docs.drop("n_removed")
    runs = repeated_windows(keyed(docs, doc_id, text), lambda data: word_hashes(data, *word_bounds(data)), mix, size, size // 2, keep_first=True)
    joined = whole_rows(docs, doc_id, text).join(runs, KEYS, "left")

    def finish(batches):
        for batch in batches:
            texts, removed = [], []
            for value, found in zip(batch.column("doc").field(text), batch.column("runs")):
                cut_text, n = value.as_py(), 0
                if found.as_py():
                    data = as_bytes(cut_text)
                    first, last = word_bounds(data)
                    keep = np.ones(len(data), bool)
                    for a, b in zip(*covered(found.as_py(), len(first), size)):
                        end = last[b - 1]
                        spaced = end < len(data) and data[end] == 0x20 and (first[a] == 0 or data[first[a] - 1] == 0x20)
                        keep[first[a]:end + spaced] = False
                        n += int(b - a)
                    cut_text = data[keep].tobytes().decode("utf-8")
                texts.append(cut_text)
                removed.append(n)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                                             ["doc", "new", "n_removed"])

    rows = joined.select("doc", "runs").mapInArrow(finish, StructType([joined.schema["doc"]]).add("new", "string").add("n_removed", "long"))
    return rows.select(*[F.col("new").alias(c) if c == text else F.col("doc").getField(c).alias(c) for c in docs.columns], "n_removed")


def remove_repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what exact deduplication at 400 bytes leaves of it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                              F.sha2("kept", 256).alias("kept_sha256"))
