"""Building blocks over the nested repository and commit arrays.

Each works on one account row at a time, so no shuffle is needed to reduce an
account's own repositories or commits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from commitlens.functions.dates import parse_day, date_token


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nested_field(array_col: Column | str, field: str) -> Column:
    """Array of structs -> array of one field (NULL elements give NULL)."""
    return _col(array_col).getField(field)


def count_elements(arr: Column | str) -> Column:
    """Number of elements; 0 for a NULL array, in any ANSI setting."""
    return F.coalesce(F.array_size(_col(arr)), F.lit(0))


def sum_present(arr: Column | str) -> Column:
    """Sum of the non-NULL elements; NULL when there is none. Zero stays zero."""
    present = F.filter(_col(arr), lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return F.when(F.array_size(present) > 0, total)


def clip_tokens(tokens: Column, start: str, end: str) -> Column:
    """Keep date tokens with start <= token < end as text that read as real dates."""
    return F.filter(tokens, lambda t: (t >= F.lit(start)) & (t < F.lit(end)) & parse_day(t).isNotNull())


def date_tokens(times: Column) -> Column:
    """Date token of every time string in an array."""
    return F.transform(times, lambda s: date_token(s))


def day_offsets(origin: Column, tokens: Column) -> Column:
    """Signed days from ``origin`` to each date token."""
    return F.transform(tokens, lambda t: F.datediff(parse_day(t), origin))


def contains_value(arr: Column | str, value: Column) -> Column:
    """True when some element equals ``value``; NULL elements never match."""
    return F.coalesce(F.exists(_col(arr), lambda x: x == value), F.lit(False))


def array_difference(a: Column | str, b: Column | str) -> Column:
    """Distinct elements of ``a`` missing from ``b``; NULL equals NULL."""
    return F.array_except(F.coalesce(_col(a), F.array()), F.coalesce(_col(b), F.array()))


def distinct_present(arr: Column | str) -> Column:
    """Distinct non-NULL elements."""
    return F.array_distinct(F.filter(_col(arr), lambda x: x.isNotNull()))


def present_dates(times: Column) -> Column:
    """Dates of the time strings that read as real dates."""
    days = F.transform(times, lambda s: parse_day(date_token(s)))
    return F.filter(days, lambda d: d.isNotNull())


def day_histogram(days: Column | str) -> Column:
    """Map of each distinct value to how often it occurs in the array (in-row).

    Costs length times distinct values per row; for very long arrays the
    exploded form (explode, then group by row key and value) scales better.
    """
    arr = _col(days)
    keys = F.array_distinct(F.filter(arr, lambda x: x.isNotNull()))
    counts = F.transform(keys, lambda k: F.size(F.filter(arr, lambda x: x == k)).cast("bigint"))
    return F.map_from_arrays(keys, counts)


def most_common(arr: Column | str) -> Column:
    """The non-NULL value that occurs most often, the smallest on ties; NULL if there is none."""
    ordered = F.array_sort(F.filter(_col(arr), lambda x: x.isNotNull()))
    none = F.get(F.filter(ordered, lambda x: F.lit(False)), F.lit(0))
    start = F.struct(none.alias("value"), F.lit(0).alias("run"), none.alias("best"), F.lit(0).alias("longest"))

    def step(seen: Column, x: Column) -> Column:
        run = F.when(seen["value"] == x, seen["run"] + 1).otherwise(F.lit(1))
        return F.struct(x.alias("value"), run.alias("run"), F.when(run > seen["longest"], x).otherwise(seen["best"]).alias("best"),
                        F.greatest(run, seen["longest"]).alias("longest"))

    return F.aggregate(ordered, start, step, lambda seen: seen["best"])
