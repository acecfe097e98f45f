"""Vectorised word splitting and substring hashing over byte arrays.

Operators that look at every word or every byte of a text run these helpers on
one text at a time inside Spark tasks. A substring's hash depends on its
content alone, so equal substrings meet under equal keys wherever they are.
"""

from __future__ import annotations

import numpy as np

#: Texts are cut into pieces of this many tokens, so that memory per text is bounded.
PIECE = 1 << 18

_RADIX = np.uint64(0x9E3779B97F4A7C15 | 1)
_RADIX_INVERSE = np.uint64(pow(int(_RADIX), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {}


def as_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; NULL counts as empty."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: maximal runs without space or control white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def single_spaced(data: np.ndarray) -> np.ndarray:
    """The words of ``data`` joined by one space each."""
    inside = ~_SPACE[data]
    ends = np.append(False, inside[:-1] & ~inside[1:]) if len(data) else inside
    out = np.where(inside, data, np.uint8(0x20))[inside | ends]
    return out[:-1] if len(out) and out[-1] == 0x20 else out


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _power(base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        size = max(1 << 12, 1 << (n - 1).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if size <= 4 * PIECE:
            _powers[int(base)] = have
    return have[:n]


class Substrings:
    """Hashes of any substrings of one token sequence, from a single pass over it."""

    def __init__(self, tokens: np.ndarray):
        values = _BYTE_VALUES[tokens] if tokens.dtype == np.uint8 else tokens
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(_RADIX, len(values)), out=self._sums[1:])
        self._shift = _power(_RADIX_INVERSE, len(values) + 1)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shift[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word; long texts are read in pieces cut between words."""
    if len(data) <= 4 * PIECE or len(starts) < 2:
        return Substrings(data).hash(starts, ends)
    half = len(starts) // 2
    cut = starts[half]
    return np.concatenate([word_hashes(data[:cut], starts[:half], ends[:half]),
                           word_hashes(data[cut:], starts[half:] - cut, ends[half:] - cut)])


def leftmost_smallest(order: np.ndarray, width: int) -> np.ndarray:
    """For each i, the position of the smallest of ``order[i:i + width]``, the first one on ties."""
    best = (order & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(order), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    if span < width:
        rest = width - span
        best = np.minimum(best[:-rest], best[rest:])
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
