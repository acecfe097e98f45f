"""Joins against lookup tables whose size is checked, and skew-safe joins.

A lookup is broadcast only after counting it; above the limit the join is
shuffled, and keys that carry a large share of the probe side are split off
and joined against a broadcast of just their lookup rows. The number of such
hot keys is bounded by construction (each holds at least ``1/hot_share_div``
of the rows), so that broadcast is bounded too.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from commitlens.session import stored

# Lookups are broadcast only when both measured sizes are within bounds.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def hot_keys(df: DataFrame, on: str | Sequence[str], min_share: float = 0.01) -> DataFrame:
    """Key values holding at least ``min_share`` of the rows (at most 1/min_share of them)."""
    keys = _keys(on)
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cl_n"))
    return counts.where(F.col("_cl_n") >= total * F.lit(min_share)).select(*keys)


def skew_split_join(probe: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left",
                    min_share: float = 0.01) -> DataFrame:
    """Join ``probe`` to a lookup with unique keys, splitting off hot probe keys.

    Hot keys (and the lookup rows for them) go through a broadcast join; the
    rest through a shuffle join. Rows with a NULL key never match, so they are
    not shuffled at all. ``how`` is left or inner. The probe side is written
    once, as each branch reads it; ``lookup`` should be a stored table too.
    """
    keys = _keys(on)
    probe = stored(probe, "join-probe")
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    keyed = probe.where(~no_key)
    # Computed once and kept, so both branches agree on which keys are hot.
    hot = F.broadcast(stored(hot_keys(keyed, keys, min_share), "hot-keys"))
    lookup_hot = F.broadcast(lookup.join(hot, keys, "left_semi"))
    joined = (keyed.join(hot, keys, "left_semi").join(lookup_hot, keys, how)
              .unionByName(keyed.join(hot, keys, "left_anti").join(lookup, keys, how)))
    if how == "inner":
        return joined
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in lookup.schema if f.name not in keys]
    return joined.unionByName(probe.where(no_key).select("*", *missing))


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows and approximate bytes of ``df``, in one aggregate; nested values count as JSON text."""
    def size(field) -> F.Column:
        if isinstance(field.dataType, StringType):
            return F.coalesce(F.octet_length(field.name), F.lit(0))
        return F.lit(8) if isinstance(field.dataType, AtomicType) else F.octet_length(F.to_json(F.struct(field.name)))

    each = reduce(lambda a, b: a + b, [size(f) for f in df.schema])
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(each), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])


def lookup_join(probe: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES,
                probe_keys_unique: bool = False) -> DataFrame:
    """Join a lookup with unique keys: broadcast when its measured size allows.

    Otherwise the join is shuffled, with hot probe keys split off first unless
    the caller knows the probe side's keys are unique too. The lookup is
    computed once and written, then measured and joined from there.
    """
    lookup = stored(lookup, "lookup")
    rows, size = measured_size(lookup)
    if rows <= max_rows and size <= max_bytes:
        return probe.join(F.broadcast(lookup), _keys(on), how)
    if probe_keys_unique:
        return probe.join(lookup, _keys(on), how)
    return skew_split_join(probe, lookup, on, how)
