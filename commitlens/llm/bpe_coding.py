"""Byte-level BPE: texts to token ids and back, with the merge rules of a public tokenizer file.

BPE merges the neighbouring pair of lowest rank, the leftmost one on ties, until
no pair has a rank. A segment tree over the ranks of adjacent pairs keeps their
minimum at its root. Walking down from the root finds the leftmost pair with
that rank, and a merge changes three leaves, so a piece of n bytes costs
O(n log n) however long it is.

Merges never cross the borders of pieces (words, numbers, punctuation, space),
and most recur, so each task remembers a bounded number of results.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.llm.tables import read_table, with_columns_from

#: Splits a text into the pieces that merges stay within.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A piece always starts at a space before a non-space, so texts can be cut there at less cost.
_CHUNKS = re.compile(r"(?s).[^ ]*(?: (?!\S)[^ ]*)*")
#: Characters of chunks that a task remembers, and chunks encoded together.
REMEMBERED, TOGETHER = 1 << 22, 1 << 17
#: Pieces of up to this many bytes are merged side by side, each in a tree of its own.
SHORT = 62


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary: printable bytes as they are, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def merge_pairs(ids: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Merge neighbours by rank until no pair has one; ``merged`` gives the id that each rank makes."""
    none, n = len(merged), len(ids)
    if n < 2:
        return ids
    width = 1 << (n - 2).bit_length()
    tree = [none] * (2 * width)
    tree[width:width + n - 1] = [ranks.get(pair, none) for pair in zip(ids, ids[1:])]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    ids, before, after = [*ids], [*range(-1, n - 1)], [*range(1, n + 1)]

    def update(at: int, rank: int) -> None:
        node = at + width
        tree[node] = rank
        while node > 1:
            node >>= 1
            left, right = tree[2 * node], tree[2 * node + 1]
            low = left if left <= right else right
            if tree[node] == low:
                break
            tree[node] = low

    while (lowest := tree[1]) != none:
        node = 1
        while node < width:
            node = 2 * node + (tree[2 * node] != lowest)
        at = node - width
        gone = after[at]
        ids[at], ids[gone] = merged[lowest], -1
        following = after[at] = after[gone]
        if following < n:
            before[following] = at
            update(gone, none)
            update(at, ranks.get((ids[at], ids[following]), none))
        else:
            update(at, none)
        if (previous := before[at]) >= 0:
            update(previous, ranks.get((ids[previous], ids[at]), none))
    return [i for i in ids if i >= 0]


class Forest:
    """The same merging for many short pieces at once: one segment tree each, as rows of an array."""

    def __init__(self, ranks: dict[tuple[int, int], int], merged: list[int]):
        codes = np.array([(a << 32) + b for a, b in ranks], np.int64)
        order = np.argsort(codes)
        self.codes, self.ranks = codes[order], np.array([*ranks.values()], np.int32)[order]
        self.merged, self.none = np.array(merged, np.int64), np.int32(len(merged))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes = (left << 32) + right
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.ranks[at], self.none)

    def merge(self, ids: np.ndarray) -> np.ndarray:
        """``ids`` has a row per piece, -1 in its first column and from the piece's end on; merged-away places become -1."""
        n, width = ids.shape
        depth = width.bit_length() - 1
        tree = np.full((n, 2 * width), self.none, np.int32)
        tree[:, width:-1] = self.rank(ids[:, :-1], ids[:, 1:])
        for level in range(depth - 1, -1, -1):
            low, high = 1 << level, 2 << level
            tree[:, low:high] = np.minimum(tree[:, high:2 * high:2], tree[:, high + 1:2 * high:2])
        before = np.tile(np.arange(-1, width - 1), (n, 1))
        after = before + 2
        rows = np.arange(n)
        while len(rows := rows[tree[rows, 1] != self.none]):
            lowest, node = tree[rows, 1], np.ones(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node
                node += tree[rows, node] != lowest
            at = node - width
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            ids[rows, at], ids[rows, gone] = self.merged[lowest], -1
            after[rows, at], before[rows, following] = following, at
            nodes = np.stack([gone, at, previous]) + width
            tree[rows, nodes[0]] = self.none
            tree[rows, nodes[1]] = self.rank(ids[rows, at], ids[rows, following])
            tree[rows, nodes[2]] = self.rank(ids[rows, previous], ids[rows, at])
            for _ in range(depth):
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        return ids


class ByteBPE:
    """A byte-level BPE vocabulary with its merge rules and special tokens.

    Ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        letters = byte_letters()
        self.single = [vocabulary[letter] for letter in letters]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in reversed([*enumerate(merges)])}
        self.merged = [vocabulary[a + b] for a, b in merges]
        self.special = special
        value = {letter: byte for byte, letter in enumerate(letters)}
        self.spelled = {i: bytes(map(value.get, token)) for token, i in vocabulary.items() if set(token) <= value.keys()}
        self.spelled.update((i, token.encode()) for token, i in special.items())
        self._prepare()

    @classmethod
    def from_file(cls, path: str) -> ByteBPE:
        """Read a ``tokenizer.json`` of a byte-level BPE without a normaliser or prefix space."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        added = spec.get("added_tokens") or []
        plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not any([split.get("add_prefix_space"), spec["normalizer"], model.get("dropout"), model.get("ignore_merges"),
                              *[t[flag] for t in added for flag in ("single_word", "lstrip", "rstrip")]]))
        if not plain:
            raise ValueError(f"{path} isn't a plain byte-level BPE")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        return cls(model["vocab"], merges, {t["content"]: t["id"] for t in added})

    def _prepare(self) -> None:
        self._pieces = regex.compile(PIECES)
        self._marks = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._forest = Forest(self.ranks, self.merged)
        self._known, self._size = {}, 0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def merge(self, pieces: list[str]) -> dict[str, bytes]:
        """Packed ids of each piece."""
        single, found, by_width = np.array(self.single), {}, defaultdict(list)
        for piece in pieces:
            data = piece.encode()
            if len(data) > SHORT:
                found[piece] = np.array(merge_pairs(single[[*data]].tolist(), self.ranks, self.merged), "<u4").tobytes()
            else:
                by_width[1 << (len(data) + 1).bit_length()].append((piece, data))
        for width, group in by_width.items():
            size = np.array([len(data) for _, data in group])
            padded = np.frombuffer(b"".join([b" " + data.ljust(width - 1) for _, data in group]), np.uint8).reshape(-1, width)
            place = np.arange(width)
            ids = self._forest.merge(np.where((place > 0) & (place <= size[:, None]), single[padded], -1))
            ends = 4 * np.cumsum((ids >= 0).sum(1))
            packed = ids[ids >= 0].astype("<u4").tobytes()
            found.update((piece, packed[a:b]) for (piece, _), a, b in zip(group, [0, *ends.tolist()], ends.tolist()))
        return found

    def _learn(self, chunks: set[str]) -> None:
        """Add what is missing to the remembered chunks; beyond ``REMEMBERED`` characters all are forgotten first."""
        new = chunks - self._known.keys()
        self._size += sum(map(len, new))
        if self._size > REMEMBERED:
            self._known.clear()
            new, self._size = chunks, sum(map(len, chunks))
        split = [*map(self._pieces.findall, new)]
        ids = self.merge([*set(chain.from_iterable(split))])
        self._known.update(zip(new, [b"".join(map(ids.__getitem__, pieces)) for pieces in split]))

    def _parts(self, texts: list[str | None]) -> Iterator[tuple[int, list[str] | bytes]]:
        """Chunks of each text, a bounded number in a list, and the packed ids of special tokens, in order."""
        for i, text in enumerate(texts):
            text, start = text or "", 0
            for mark in chain(self._marks.finditer(text), [None]):
                end = mark.start() if mark else len(text)
                if end - start <= TOGETHER:
                    yield i, _CHUNKS.findall(text, start, end)
                else:
                    chunks = _CHUNKS.finditer(text, start, end)
                    while part := [c.group() for c in islice(chunks, TOGETHER)]:
                        yield i, part
                if mark:
                    yield i, np.array([self.special[mark.group()]], "<u4").tobytes()
                    start = mark.end()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text; special tokens written in a text become their own ids."""
        out, waiting, size = [[] for _ in texts], [], 0

        def finish():
            self._learn(set(chain.from_iterable(part for _, part in waiting if isinstance(part, list))))
            for i, part in waiting:
                out[i].append(part if isinstance(part, bytes) else b"".join(map(self._known.__getitem__, part)))
            waiting.clear()

        for part in self._parts(texts):
            waiting.append(part)
            size += len(part[1])
            if size >= TOGETHER:
                finish()
                size = 0
        finish()
        return [b"".join(parts) for parts in out]

    def decode(self, ids: bytes | None) -> str:
        """The text that packed ids spell; bytes that aren't UTF-8 become U+FFFD, unknown ids nothing."""
        known = self.spelled.get
        return b"".join([known(i, b"") for i in np.frombuffer(ids or b"", "<u4").tolist()]).decode("utf-8", "replace")


def encode(docs: DataFrame, tokenizer: ByteBPE, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (packed token ids of the whole text) and ``n_tokens``.

    NULL and empty texts have no tokens. Rows are independent, so repeated rows
    repeat their result. Columns of ``docs`` named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids = shared.value.encode(texts.to_pylist())
        return [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]

    return with_columns_from(docs, text, "ids binary, n_tokens long", compute)


def decode(docs: DataFrame, tokenizer: ByteBPE, ids: str = "ids") -> DataFrame:
    """``docs`` with ``decoded``, the text that packed ``ids`` spell; NULL counts as no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return with_columns_from(docs, ids, "decoded string",
                             lambda packed: [pa.array([shared.value.decode(i.as_py()) for i in packed], pa.string())])


def token_digests_job(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text they decode to.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, unless a file is given.
    """
    tokenizer = ByteBPE.from_file(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer).drop("text")
    return decode(encoded, tokenizer).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                                             F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
