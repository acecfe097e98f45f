"""Resolving not-modified captures of a web archive.

A crawler that is told "304 Not Modified" stores a revisit record without a
body. To read it, the latest earlier full response of the same page is needed.
This module finds it with an as-of join on the canonical URL, checks that the
validators agree, and merges the headers that a 304 response may update.

Captures have ``capture_id, url, captured_at, status`` and ``headers`` (a map
with lower-case names). Bodies stay where they are: a resolved revisit names
the capture that holds its body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlens.session import stored

#: Headers that a 304 response may replace in the stored response (RFC 9110, section 15.4.5).
UPDATED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Query parameters that name a visitor's origin, not a page.
TRACKING = r"^(utm_[a-z]+|ref|gclid|fbclid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, default port, fragment, final slash and tracking parameters; sorted query."""
    parts = r"(?i)^(?:[a-z][a-z0-9+.-]*://)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(url, parts, 2), r"/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(url, parts, 3), "&"),
                                               lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _agree(revisit: Column, response: Column) -> Column:
    """Entity tags decide where both sides have one, weak or strong alike; else the modification times."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    return F.coalesce(tag(revisit) == tag(response), revisit["last-modified"] == response["last-modified"], F.lit(False))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit (status 304): ``capture_id, url, captured_at, response_id, valid, headers``.

    ``response_id`` is the latest full response (status 200) of the same
    canonical URL captured before the revisit, the largest id on ties, or NULL.
    ``valid`` tells whether its validators agree; only then are ``headers`` its
    headers with the permitted updates, otherwise they are the revisit's own.
    Captures without a URL or time resolve to nothing.

    A page captured very often is spread over the days of its captures: inside
    a day the last response is carried along in time order, and each day gets
    the last response of earlier days from one row per page and day.
    """
    full = F.when(F.col("status") == 200, F.struct("captured_at", "capture_id", "headers"))
    slim = (captures.where(F.col("status").isin(200, 304))
            .select("capture_id", "url", "captured_at", "status", F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"))
            .withColumn("page", canonical_url(F.col("url"))).withColumn("day", F.to_date("captured_at")).withColumn("response", full))
    known = F.col("page").isNotNull() & F.col("day").isNotNull()
    # Rows of the same instant aren't earlier: the frame ends one microsecond before.
    before = (Window.partitionBy("page", "day").orderBy(F.unix_micros(F.col("captured_at").cast("timestamp")))
              .rangeBetween(Window.unboundedPreceding, -1))
    place = lambda r: F.struct(r["captured_at"].alias("at"), r["capture_id"].alias("id"))
    dated = slim.where(known)
    today = dated.withColumn("today", F.max_by("response", F.when(F.col("response").isNotNull(), place(F.col("response")))).over(before))
    daily = (dated.where("response IS NOT NULL").groupBy("page", "day").agg(F.max_by("response", place(F.col("response"))).alias("last")))
    days = dated.select("page", "day").distinct().join(daily, ["page", "day"], "left")
    earlier = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored(days.select("page", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried")), "carried-responses")
    revisits = (today.where("status = 304").join(carried, ["page", "day"], "left")
                .withColumn("found", F.coalesce("today", "carried")).select("capture_id", "url", "captured_at", "headers", "found"))
    undated = (slim.where(~known & (F.col("status") == 304))
               .select("capture_id", "url", "captured_at", "headers", F.lit(None).cast(revisits.schema["found"].dataType).alias("found")))
    own, base = F.col("headers"), F.col("found.headers")
    valid = F.coalesce(_agree(own, base), F.lit(False))
    updates = F.map_filter(own, lambda k, v: k.isin(*UPDATED) & v.isNotNull())
    kept = F.map_filter(base, lambda k, v: ~F.array_contains(F.map_keys(updates), k))
    return (revisits.unionByName(undated)
            .select("capture_id", "url", "captured_at", F.col("found.capture_id").alias("response_id"), valid.alias("valid"),
                    F.when(valid, F.map_concat(kept, updates)).otherwise(own).alias("headers")))
