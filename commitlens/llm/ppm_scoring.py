"""Language-model scores of documents, by prediction by partial matching (PPM).

The model counts byte contexts up to five symbols long over all training texts.
A symbol seen in the longest context gets its share there. One not seen escapes
to the next shorter context, with a probability estimated from how many
different symbols the context has shown (method C), and the symbols that the
longer context has seen are excluded there, so that no probability is lost on
them. A text's score is the log of its probability, the negative of its code
length.

The counts grow with the corpus, so they stay a table, dealt into shards by the
last symbols of the context: a shard can back off on its own down to the short
contexts, which the alphabet bounds and every task gets. Texts are scored in
blocks. A block asks the shards for each different string in it once.

Beside it stands a unigram word model as a baseline. Its word counts grow with
the corpus, so only the commonest words travel to the tasks; all other words are
joined with their counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.llm.hashing import as_bytes, lower_ascii, mix, single_spaced, word_bounds, word_hashes
from commitlens.llm.tables import fold, read_table
from commitlens.session import stored

#: Symbols of the model: one ends a text, the others are the 256 byte values.
SYMBOLS = 257
ORDER = 5
_END = 0
#: Contexts up to this order are known to every task; longer ones that end in the same ``SHORT + 1`` symbols share a shard.
SHORT = 2
SHARDS = 256
#: Different strings are gathered from about this many symbols at a time.
BLOCK = 1 << 23
#: Counts of this many of the commonest words are sent to the tasks.
COMMON_WORDS = 1 << 16
_END_TOKEN = np.int64(0)
_AT_ONCE = 1 << 19


def normal_text(text: str | None) -> np.ndarray:
    """The words of a text joined by single spaces, ASCII letters in lower case."""
    return single_spaced(lower_ascii(as_bytes(text)))


def context_codes(texts: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(text number, code)`` of each symbol and each end: the symbol and the ``ORDER`` before it as one number.

    Every text starts after ends alone. Texts come in pieces of bounded size.
    """
    start, end = np.full(ORDER, _END, np.int64), np.full(1, _END, np.int64)
    lengths, parts, owners = 0, [], []

    def codes():
        seen = np.concatenate(parts)
        n = len(seen) - ORDER
        out = seen[:n].copy()
        for back in range(1, ORDER + 1):
            out *= SYMBOLS
            out += seen[back:n + back]
        own = np.concatenate(owners)[ORDER:]
        return own[own >= 0], out[own >= 0]

    for number, data in enumerate(texts):
        before = start
        for at in range(0, len(data) + 1, _AT_ONCE):
            piece = data[at:at + _AT_ONCE].astype(np.int64) + 1
            if at + _AT_ONCE > len(data):
                piece = np.append(piece, end)
            parts += [before, piece]
            owners += [np.full(ORDER, -1), np.full(len(piece), number)]
            lengths += len(piece)
            before = piece[-ORDER:] if len(piece) >= ORDER else np.append(before, piece)[-ORDER:]
            if lengths >= _AT_ONCE:
                yield codes()
                lengths, parts, owners = 0, [], []
    if parts:
        yield codes()


class NumberMap:
    """Values by 64-bit key, looked up for whole arrays: keys that lose their slot move to a further table."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables = []
        while len(keys):
            bits = max(4, int(len(keys) * 3).bit_length())
            slots = self._slots(keys, len(self.tables), bits)
            held, found = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.float32)
            held[slots] = keys
            won = held[slots] == keys
            found[slots[won]] = values[won]
            self.tables.append((bits, held, found))
            keys, values = keys[~won], values[~won]

    @staticmethod
    def _slots(keys: np.ndarray, table: int, bits: int) -> np.ndarray:
        factor = np.uint64(0x9E3779B97F4A7C15 + 2 * 0x51ED270B * table)
        return ((keys.view(np.uint64) * factor) >> np.uint64(64 - bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(found, value)`` for each key; 0 where there is none."""
        out, known = np.zeros(len(keys), np.float32), np.zeros(len(keys), bool)
        rest = np.arange(len(keys))
        for number, (bits, held, values) in enumerate(self.tables):
            own = keys[rest] if number else keys
            slots = self._slots(own, number, bits)
            hit = held[slots] == own
            out[rest[hit]] = values[slots[hit]]
            known[rest[hit]] = True
            rest = rest[~hit]
            if not len(rest):
                break
        return known, out


def merged(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different codes in order, each with the sum of its counts."""
    by = np.argsort(codes, kind="stable")
    codes, counts = codes[by], counts[by]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


class Order(NamedTuple):
    """Contexts of one length: probabilities of the strings seen, and weights of escaping from each context."""

    strings: np.ndarray
    seen: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


def context_orders(codes: np.ndarray, counts: np.ndarray, longest: int, shorter: list[Order] = ()) -> list[Order]:
    """``shorter`` and the orders after it up to ``longest``, whose strings ``codes`` are, sorted.

    A shorter context has seen what all longer ones that end in it have. The
    escape weight spreads the escape probability over the symbols that the
    context hasn't seen.
    """
    orders, levels = list(shorter), [(codes, counts)]
    for order in range(longest, len(orders), -1):
        levels.insert(0, merged(levels[0][0] % SYMBOLS ** order, levels[0][1]))
    before_codes, before = orders[-1][:2] if orders else (np.arange(SYMBOLS), np.full(SYMBOLS, 1 / SYMBOLS))
    for own, n in levels:
        contexts, first = np.unique(own // SYMBOLS, return_index=True)
        kinds = np.diff(np.append(first, len(own)))
        total = np.add.reduceat(n, first) if len(n) else n
        known = before[np.searchsorted(before_codes, own % SYMBOLS ** max(len(orders), 1))]
        left = 1 - np.add.reduceat(known, first) if len(n) else n
        escape = np.where(left > 1e-13, kinds / (total + kinds), 0)
        p = n / np.repeat(total, kinds) * (1 - np.repeat(escape, kinds))
        orders.append(Order(own, p, contexts, np.maximum(escape, 1e-30) / np.maximum(left, 1e-13)))
        before_codes, before = own, p
    return orders


def _find(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in ``known``, which is sorted, and whether it does."""
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


def log_probabilities(codes: np.ndarray, orders: list[Order]) -> np.ndarray:
    """Log10 probability of each string's last symbol after the others."""
    p, rest = np.ones(len(codes)), np.arange(len(codes))
    for order in range(len(orders) - 1, -1, -1):
        strings, seen, contexts, escapes = orders[order]
        own = codes[rest] % SYMBOLS ** (order + 1)
        at, known = _find(strings, own)
        p[rest[known]] *= seen[at[known]]
        rest, own = rest[~known], own[~known]
        at, known = _find(contexts, own // SYMBOLS)
        p[rest[known]] *= escapes[at[known]]
    p[rest] /= SYMBOLS
    return np.log10(p)


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Slices of ``values`` as binary, one up to each end."""
    offsets = (np.append(0, ends) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _squeezed(values: np.ndarray, ends: np.ndarray, rising: bool) -> pa.Array:
    """Like ``_packed``, but compressed: byte by byte, and as differences where each slice is ``rising``."""
    pack, out = zstandard.ZstdCompressor(level=1).compress, []
    for start, end in zip(np.append(0, ends[:-1]).tolist(), np.asarray(ends).tolist()):
        part = np.diff(values[start:end], prepend=0) if rising else values[start:end]
        out.append(pack(part.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()))
    return pa.array(out, pa.binary())


def _expanded(column: pa.Array | pa.ChunkedArray, rising: bool) -> np.ndarray:
    unpack, parts = zstandard.ZstdDecompressor().decompress, [np.zeros(0, np.int64)]
    for part in column:
        values = np.frombuffer(unpack(part.as_py()), np.uint8).reshape(8, -1).T.copy().view("<i8")[:, 0]
        parts.append(np.cumsum(values) if rising else values)
    return np.concatenate(parts)


def _texts(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The bytes of texts that are kept compressed, as they are written and shuffled."""
    unpack = zstandard.ZstdDecompressor().decompress
    return (np.frombuffer(unpack(t.as_py()), np.uint8) for t in column)


def _dealt(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(order, shards, ends)``: how to sort codes by shard, the shards, and where each ends."""
    shard = (mix((codes // SYMBOLS % SYMBOLS ** (SHORT + 1)).view(np.uint64)) % np.uint64(SHARDS)).astype(np.int16)
    by = np.argsort(shard, kind="stable")
    shards, n = np.unique(shard, return_counts=True)
    return by, shards.astype(np.int32), np.cumsum(n)


class Model(NamedTuple):
    """Counts of strings of symbols: the longest as a table by shard, and the orders of short contexts."""

    strings: DataFrame
    short: list[Order]


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count each symbol in its context over all texts of ``docs``."""
    def count_strings(batches):
        def dealt():
            codes, n = np.unique(np.concatenate(parts), return_counts=True)
            by, shards, ends = _dealt(codes)
            return pa.RecordBatch.from_arrays([pa.array(shards), _squeezed(codes[by], ends, True), _squeezed(n[by], ends, False)], ["shard", "codes", "n"])

        parts, held = [], 0
        for batch in batches:
            for _, codes in context_codes((normal_text(t.as_py()) for t in batch.column(0))):
                parts.append(codes)
                held += len(codes)
                if held >= BLOCK:
                    yield dealt()
                    parts, held = [], 0
        if parts:
            yield dealt()

    def add_up(key: tuple, rows: pa.Table) -> pa.Table:
        codes, n = merged(_expanded(rows["codes"], True), _expanded(rows["n"], False))
        ends = np.append(np.arange(_AT_ONCE, len(codes), _AT_ONCE), len(codes))
        return pa.table({"shard": pa.array([key[0].as_py()] * len(ends), pa.int32()), "codes": _squeezed(codes, ends, True),
                         "n": _squeezed(n, ends, False)})

    def shorten(batches):
        for batch in batches:
            codes, n = merged(_expanded(batch.column("codes"), True) % SYMBOLS ** (SHORT + 1), _expanded(batch.column("n"), False))
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["code", "n"])

    fields = "shard int, codes binary, n binary"
    strings = stored(docs.select(text).mapInArrow(count_strings, fields).groupBy("shard").applyInArrow(add_up, fields), "strings")
    short = strings.mapInArrow(shorten, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    return Model(strings, context_orders(*merged(short["code"].to_numpy(), short["n"].to_numpy()), SHORT))


def string_scores(texts: DataFrame, model: Model) -> DataFrame:
    """``(block, codes, p)``: the log probability of each different string in the compressed ``text`` of a ``block``."""
    short = texts.sparkSession.sparkContext.broadcast(model.short)

    def ask(batches):
        for batch in batches:
            block = batch.column("block").to_numpy()
            starts = np.flatnonzero(np.append(True, block[1:] != block[:-1])[:len(block)])
            for start, end in zip(starts, np.append(starts[1:], len(block))):
                codes = np.unique(np.concatenate([c for _, c in context_codes(_texts(batch.column("text")[start:end]))]))
                by, shards, ends = _dealt(codes)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ends), block[start])), pa.array(shards), _squeezed(codes[by], ends, True)],
                                                 ["block", "shard", "codes"])

    def answer(asked: pa.Table, strings: pa.Table) -> pa.Table:
        orders = context_orders(*merged(_expanded(strings["codes"], True), _expanded(strings["n"], False)), ORDER, short.value)
        parts = [_expanded([codes], True) for codes in asked["codes"]]
        found = log_probabilities(np.concatenate(parts or [np.zeros(0, np.int64)]), orders).astype(np.float32)
        ends = np.cumsum([len(codes) for codes in parts], dtype=np.int64)
        return pa.table({"block": asked["block"], "codes": asked["codes"], "p": _packed(found, ends)})

    return (texts.select("block", "text").mapInArrow(ask, "block long, shard int, codes binary").groupBy("shard")
            .cogroup(model.strings.groupBy("shard")).applyInArrow(answer, "block long, codes binary, p binary"))


def word_tokens(data: np.ndarray) -> np.ndarray:
    """A hash for each word, then one for the end of the text."""
    return np.append(word_hashes(data, *word_bounds(data)).view(np.int64), _END_TOKEN)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, c)``: how often each token occurs in ``docs``."""
    def count(batches):
        for batch in batches:
            tokens = [word_tokens(normal_text(t.as_py())) for t in batch.column(0)]
            words, n = np.unique(np.concatenate(tokens or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])
    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("c"))


def score(docs: DataFrame, model: Model, counts: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_tokens, n_known, train_tokens, base_score, score``.

    ``counts`` comes from ``word_counts``. ``base_score`` adds up
    ``log10((c + 1) / (N + V + 1))`` over the tokens. NULL and empty texts
    consist of their end alone. Columns of ``docs`` with these names are
    replaced.
    """
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    n_train, n_words = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    common = counts.orderBy(F.desc("c"), "word").limit(COMMON_WORDS).toArrow()
    by = np.argsort(common["word"].to_numpy())
    words, c = common["word"].to_numpy()[by], common["c"].to_numpy()[by]
    logs = np.log10(c + 1.0)
    shared = docs.sparkSession.sparkContext.broadcast((words, logs))

    def measure(batches):
        (words, logs), pack = shared.value, zstandard.ZstdCompressor(level=3).compress
        first, before = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            rows, rare, texts = [], [], [normal_text(t.as_py()) for t in batch.column(text)]
            for data in texts:
                tokens = word_tokens(data)
                at = np.minimum(np.searchsorted(words, tokens), max(len(words) - 1, 0))
                known = words[at] == tokens if len(words) else np.zeros(len(tokens), bool)
                rows.append((first + before // BLOCK, len(tokens), int(known.sum()), float(logs[at[known]].sum())))
                rare.append(tokens[~known])
                before += len(data) + 1
            block, n, known, base = zip(*rows) if rows else ([], [], [], [])
            offsets = np.append(0, np.cumsum([len(r) for r in rare])).astype(np.int32)
            flat = np.concatenate(rare) if rare else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.StructArray.from_arrays([batch.column(f) for f in others], others), pa.array(block, pa.int64()), pa.array(n, pa.int64()),
                 pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array([pack(t.tobytes()) for t in texts], pa.binary()),
                 pa.ListArray.from_arrays(offsets, pa.array(flat))],
                ["doc", "block", "n", "known", "base", "text", "rare"])

    def add_up(rows: pa.Table, scores: pa.Table) -> pa.Table:
        found = NumberMap(_expanded(scores["codes"], True), _unpacked(scores["p"], np.float32))
        total = np.zeros(len(rows))
        for owner, codes in context_codes(_texts(rows["text"])):
            total += np.bincount(owner, weights=found.get(codes)[1], minlength=len(rows))
        return rows.drop_columns(["block", "text"]).append_column("ppm", pa.array(total, pa.float64()))

    others = [f for f in docs.columns if f != text]
    fields = docs.select(F.struct(*[F.col(f"`{f}`") for f in others]).alias("doc")).schema["doc"].dataType.simpleString()
    rows = stored(docs.mapInArrow(measure, f"doc {fields}, block long, n long, known long, base double, text binary, rare array<long>")
                  .withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = (rows.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("c") + 1)).alias("sum")))
    scored = (rows.select("doc", "n", "known", "base", "row", "block", "text").groupBy("block").cogroup(string_scores(rows, model).groupBy("block"))
              .applyInArrow(add_up, f"doc {fields}, n long, known long, base double, row long, ppm double"))
    each = float(np.log10(n_train + n_words + 1))
    return (scored.join(rare, "row", "left")
            .select("doc.*", F.col("n").alias("n_tokens"), (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(n_train).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("sum", F.lit(0.0)) - F.col("n") * each).alias("base_score"), F.col("ppm").alias("score")))


def score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a byte and a word model of six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 7) == 2)
    known = docs.where("NOT held_out")
    return score(docs, train(known), stored(word_counts(known), "word-counts"))
