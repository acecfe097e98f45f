"""String building blocks: lengths, buckets, hour text, place keys, numbers."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Location text is cut at every comma-and-space, space, underscore, hyphen
# or exclamation mark; empty pieces are kept.
LOCATION_SEPARATORS = ", | |_|-|!"
# A two-word place key keeps only runs of ASCII letters and digits.
ASCII_WORD = "[a-zA-Z0-9]+"

# A finite decimal number with an optional exponent, e.g. 150000, 2.5e5, .5
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_length(s: Column | str) -> Column:
    """Number of characters (code points), with no trimming."""
    return F.length(_col(s))


def bucketize(n: Column | str, bounds: Sequence[int] = (40, 80, 120)) -> Column:
    """1 for n <= bounds[0], 2 for n <= bounds[1], ..., len(bounds)+1 above; NULL stays NULL."""
    n = _col(n)
    expr = None
    for i, bound in enumerate(bounds, start=1):
        expr = F.when(n <= bound, F.lit(i)) if expr is None else expr.when(n <= bound, F.lit(i))
    return expr.when(n.isNotNull(), F.lit(len(bounds) + 1))


def hour_of(s: Column | str) -> Column:
    """Characters 12 and 13 of a time string, as written (zone suffix ignored)."""
    return F.substring(_col(s), 12, 2)


def strip_space(s: Column | str) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(_col(s), r"^\s+|\s+$", "")


def decimal_value(s: Column | str) -> Column:
    """The text read as a finite decimal number, or NULL.

    Surrounding white space is ignored. Words such as 'nan', 'n/a' or a header
    cell give NULL, so a NaN can never pass a comparison. Empty text, the
    common case in the gazetteer, is rejected before any regex runs.
    """
    raw = _col(s)
    t = strip_space(raw)
    number = F.when((raw != "") & t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
    # Digits beyond the range of a double read as infinite.
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def location_tokens(s: Column | str) -> Column:
    """Lower-cased location split at the place separators, empty pieces kept."""
    return F.split(F.lower(_col(s)), LOCATION_SEPARATORS, -1)


def two_word_key(first: Column, second: Column) -> Column:
    """The ASCII letter and digit runs of 'first second', joined by single spaces."""
    joined = F.concat_ws(" ", first, second)
    return F.array_join(F.regexp_extract_all(joined, F.lit(ASCII_WORD), 0), " ")


def location_key_from_tokens(tokens: Column, prefix_matched: Column) -> Column:
    """Place key from the location tokens.

    With two or more tokens and a known city prefix as the first token the key
    keeps two cleaned words; otherwise it is the first token unchanged.
    """
    first = F.get(tokens, 0)
    second = F.get(tokens, 1)
    return F.when((F.size(tokens) > 1) & prefix_matched, two_word_key(first, second)).otherwise(first)


def location_key(s: Column | str, prefixes: Sequence[str]) -> Column:
    """Place key for a fixed list of city prefixes (see ``location_key_from_tokens``)."""
    tokens = location_tokens(s)
    return location_key_from_tokens(tokens, F.coalesce(F.get(tokens, 0).isin(list(prefixes)), F.lit(False)))


def name_words(s: Column | str) -> Column:
    """Words of a name split on runs of white space."""
    return F.regexp_extract_all(_col(s), F.lit(r"\S+"), 0)


# The first word of a name that has a second word after white space.
FIRST_OF_SEVERAL_WORDS = r"^\s*(\S+)\s+\S"


def city_prefix(s: Column | str) -> Column:
    """First word of a name with two or more words, else NULL (one regex, no arrays)."""
    return F.nullif(F.regexp_extract(_col(s), FIRST_OF_SEVERAL_WORDS, 1), F.lit(""))


def lower_words(s: Column | str) -> Column:
    """Lower-cased words: the longest runs of letters, combining marks and decimal digits."""
    return F.regexp_extract_all(F.lower(_col(s)), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


@cache
def _accented() -> tuple[str, str]:
    """All characters that are one other character with marks, and those other characters."""
    bases = {}
    for c in map(chr, range(0x80, sys.maxunicode + 1)):
        base = [d for d in unicodedata.normalize("NFD", c) if unicodedata.category(d)[0] != "M"]
        if len(base) == 1 and base[0] != c:
            bases[c] = base[0]
    return "".join(bases), "".join(bases.values())


def plain_form(s: Column | str) -> Column:
    """Lower-cased text without accents; whatever isn't a letter or digit is a single space between words.

    Korean syllables stay whole.
    """
    letters = F.regexp_replace(F.translate(F.lower(_col(s)), *_accented()), r"\p{M}+", "")
    return F.trim(F.regexp_replace(letters, r"[^\p{L}\p{Nd}]+", " "))
