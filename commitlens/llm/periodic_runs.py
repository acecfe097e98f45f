"""Stretches of words that repeat with a fixed period, found on a grammar of each text.

Re-Pair replaces the commonest pair of neighbouring symbols by a new symbol
until no pair occurs twice. What is left is paired up into a balanced tree. Any
periodic run then lies across the boundary between the two halves of the
smallest symbol that holds it whole. So it's enough to look at each distinct
symbol's boundary once, to carry what is found there to all places that the
symbol derives, and to merge what overlaps.

Many texts are worked on at once, as one sequence of words with a grammar each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.llm.hashing import Substrings, as_bytes, mix, single_spaced, word_bounds, word_hashes
from commitlens.llm.tables import with_columns_from

#: Bytes of text worked on at once (a longer text alone), and candidate periods tested at once.
GROUP, CANDIDATES = 1 << 21, 1 << 20


def derivation(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(symbol, start, middle, end)`` of every place where a symbol derives two others.

    ``text`` numbers the text of each word. Equal symbols derive equal words. In
    each round a pair is replaced where it is commoner than the pairs it overlaps.
    """
    n = len(words)
    names = np.append(mix(words ^ mix(text.astype(np.uint64))), np.uint64(0))
    text = np.append(text, -1)
    # A symbol stands at its first word; place n closes the sequence.
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[n] = n
    rank = np.zeros(n + 1, np.uint64)
    places, live = [], np.flatnonzero(text[:-1] == text[1:])
    while len(live):
        pair = mix(names[live] * np.uint64(3) + names[after[live]])
        order = np.argsort(pair)
        new = np.append(True, pair[order[1:]] != pair[order[:-1]])
        count = np.diff(np.append(np.flatnonzero(new), len(live)))
        times = np.empty(len(live), np.uint64)
        times[order] = np.repeat(count, count)
        rank[live] = 0
        pair, live, times = (x[times > 1] for x in (pair, live, times))
        rank[live] = (np.minimum(times, 1 << 23) << np.uint64(40)) | (pair >> np.uint64(24))
        left, right = rank[before[live]], rank[after[live]]
        # In a row of one repeated symbol every other pair is replaced.
        row = np.append(True, (before[live[1:]] != live[:-1]) | (pair[1:] != pair[:-1]))[:len(live)]
        turn = np.arange(len(live)) - np.maximum.accumulate(np.where(row, np.arange(len(live)), 0))
        chosen = (rank[live] >= left) & (rank[live] >= right) & (turn % 2 == 0)
        at, symbol = live[chosen], pair[chosen]
        if not len(at):
            break
        gone = after[at]
        end = after[gone]
        places.append((symbol, at, gone, end))
        names[at], after[at], before[end] = symbol, end, at
        rank[gone] = rank[at] = 0
        names[gone] = 0
        near = np.concatenate([live[~chosen], at, before[at]])
        near = np.unique(near[near >= 0])
        live = near[(names[near] != 0) & (text[near] == text[after[near]])]
    top, level = np.flatnonzero(names[:-1]), 1
    ends = after[top]
    while len(top):
        # Symbols 0 and 1, 2 and 3, ... of each text pair up; an odd one waits for the next level.
        first = np.append(True, text[top[1:]] != text[top[:-1]])
        turn = np.arange(len(top)) - np.maximum.accumulate(np.where(first, np.arange(len(top)), 0))
        opens = (turn % 2 == 0) & np.append(~first[1:], False)
        i = np.flatnonzero(opens)
        if not len(i):
            break
        places.append((mix(top[i].astype(np.uint64) * np.uint64(64) + np.uint64(level)), top[i], top[i + 1], ends[i + 1]))
        ends[i] = ends[i + 1]
        keep = np.ones(len(top), bool)
        keep[i + 1] = False
        top, ends, level = top[keep], ends[keep], level + 1
    return tuple(np.concatenate(x) for x in zip(*places)) if places else (np.zeros(0, np.int64),) * 4


def _common(parts: Substrings, a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from ``a`` and ``b`` on, forwards (step 1) or backwards (-1), at most ``limit``."""
    low, high = np.zeros(len(a), np.int64), limit.copy()
    while (low < high).any():
        half = (low + high + 1) // 2
        same = (parts.hash(a, a + half) == parts.hash(b, b + half)) if step > 0 else (parts.hash(a - half, a) == parts.hash(b - half, b))
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    return low


def _across(words: np.ndarray, parts: Substrings, start: np.ndarray, middle: np.ndarray, end: np.ndarray, least: int) -> np.ndarray:
    """``(index, start, end, period)`` of what repeats ``least`` times across a boundary, inside ``start..end``."""
    n = (end - start) // least
    i = np.repeat(np.arange(len(n)), n)
    q = np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n) + 1
    found = []
    # Half of the run lies on one side: two of its periods there are equal.
    half = least // 2
    for side in (0, 1):
        s, m, e = start[i], middle[i], end[i]
        fits = np.flatnonzero(m + half * q <= e if side else m - half * q >= s)
        base = m[fits] - (0 if side else q[fits])
        one = base if side else base - 1
        fits = fits[words[one] == words[one + q[fits]]]
        p, s, m, e = q[fits], start[i[fits]], middle[i[fits]], end[i[fits]]
        base = m if side else m - p
        a = base if side else base - p
        same = parts.hash(a, a + p) == parts.hash(a + p, a + 2 * p)
        fits, p, s, e, base = (x[same] for x in (fits, p, s, e, base))
        found.append(np.stack([i[fits], base - _common(parts, base, base + p, base - s, -1),
                               base + p + _common(parts, base, base + p, e - base - p, 1), p]))
    rows = np.concatenate(found, axis=1)
    return rows[:, rows[2] - rows[1] >= least * rows[3]]


def _distinct(start: np.ndarray, end: np.ndarray, period: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """Indices of one row for each stretch, with its smallest period."""
    order = np.lexsort((period, end, start, *more))
    keys = np.stack([start, end, *more])[:, order]
    return order[np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))[:len(order)]]


def periodic_runs(words: np.ndarray, text: np.ndarray, repeats: int = 4, shortest: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, period)`` of all maximal runs, by start and period.

    A run has at least ``repeats`` periods and ``shortest`` words.
    """
    symbol, start, middle, end = derivation(words, text)
    parts = Substrings(words)
    _, first, which = np.unique(symbol, return_index=True, return_inverse=True)
    work = np.cumsum((end[first] - start[first]) // repeats)
    cuts = np.searchsorted(work, np.arange(0, work[-1] if len(work) else 0, CANDIDATES)).tolist() + [len(first)]
    found = [np.zeros((4, 0), np.int64)]
    for a, b in zip(cuts, cuts[1:]):
        own = first[a:b]
        rows = _across(words, parts, start[own], middle[own], end[own], repeats)
        rows = rows[:, _distinct(rows[1], rows[2], rows[3], rows[0])]
        rows[1:3] -= start[own][rows[0]]
        rows[0] += a
        found.append(rows)
    rule, low, high, period = np.concatenate(found, axis=1)
    # To every place of each symbol.
    places = np.argsort(which, kind="stable")
    since = np.searchsorted(which[places], np.arange(len(first) + 1))
    n = since[rule + 1] - since[rule]
    each = np.repeat(np.arange(len(rule)), n)
    shift = start[places[np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n) + since[rule[each]]]]
    low, high, period = low[each] + shift, high[each] + shift, period[each]
    # Stretches of one period that share a period's length are one; longer ones hold what lower symbols saw of them.
    order = np.lexsort((low, period))
    low, high, period = low[order], high[order], period[order]
    reach = np.maximum.accumulate(high + period * (len(words) + 1)) - period * (len(words) + 1)
    new = np.append(True, (period[1:] != period[:-1]) | (low[1:] > reach[:-1] - period[1:]))[:len(low)]
    low, period, high = low[new], period[new], reach[np.append(new[1:], True)[:len(low)]]
    one = _distinct(low, high, period)
    one = one[high[one] - low[one] >= np.maximum(shortest, repeats * period[one])]
    one = one[np.lexsort((period[one], low[one]))]
    return low[one], high[one], period[one]


def _groups(texts: pa.Array):
    """Lists of texts as bytes, each of about ``GROUP`` bytes in all."""
    group, size = [], 0
    for text in texts:
        group.append(as_bytes(text.as_py()))
        size += len(group[-1])
        if size >= GROUP:
            yield group
            group, size = [], 0
    if group:
        yield group


def _collapse(group: list[np.ndarray], repeats: int, shortest: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Runs per text, ``(start, length, period)`` rows, and the texts without repetitions."""
    data = np.concatenate([x for text in group for x in (text, np.full(1, 0x20, np.uint8))])
    borders = np.cumsum([0, *[len(text) + 1 for text in group]])
    first, last = word_bounds(data)
    text = np.searchsorted(borders, first, "right") - 1
    start, end, period = periodic_runs(word_hashes(data, first, last), text, repeats, shortest)
    for a, b in zip(first[start + period].tolist(), last[end - 1].tolist()):
        data[a:b] = 0x20
    own = text[start]
    rows = np.stack([start - np.searchsorted(text, own), end - start, period])
    return np.bincount(own, minlength=len(group)), rows, [single_spaced(data[a:b]).tobytes() for a, b in zip(borders, borders[1:])]


def collapse_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6, text: str = "text") -> DataFrame:
    """``docs`` with ``runs``, all periodic runs of words, and ``collapsed``, the text without their repetitions.

    A run is a longest stretch whose words equal those ``period`` places on, of
    at least ``repeats`` (an even number) periods and ``shortest`` words; its
    ``start`` is a word number from 0. Of each run only the first period stays,
    unless another run drops it too. Kept words are joined by one space. NULL
    and empty texts have no runs and collapse to an empty text. Columns of
    ``docs`` named like a result are replaced.
    """
    if repeats < 4 or repeats % 2:
        raise ValueError("repeats must be an even number from 4 on")

    def compute(texts: pa.Array) -> list[pa.Array]:
        parts = [_collapse(group, repeats, shortest) for group in _groups(texts)]
        offsets = np.cumsum(np.concatenate([[0], *[n for n, _, _ in parts]])).astype(np.int32)
        rows = np.concatenate([np.zeros((3, 0), np.int64), *[r for _, r, _ in parts]], axis=1)
        runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(r) for r in rows], ["start", "length", "period"]))
        return [runs, pa.array([t for _, _, rest in parts for t in rest], pa.binary()).cast(pa.string())]

    return with_columns_from(docs, text, "runs array<struct<start:long,length:long,period:long>>, collapsed string", compute)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (collapse_runs(docs.select("doc_id", "text"))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))
