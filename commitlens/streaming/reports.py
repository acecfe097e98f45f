"""Profile reports kept current while crawls stream in, from the changed accounts alone.

The store keeps, for every account, only what the reports need of its latest
profile. When a newer crawl changes an account, its old figures are taken out of
the segments they were in and the new ones are added where they belong. Sums are whole
numbers, so the order of arrival leaves no trace.

Each batch writes the new report first and then commits the accounts under the same
version label. A batch that is stopped in between leaves the previous pair in force and is
applied again; one that is repeated after its commit finds nothing newer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commitlens.functions.dates import dump_time
from commitlens.functions.text import bucketize, text_length
from commitlens.operators.cohorts import hirable_cohort, is_valid_user
from commitlens.operators.joins import lookup_join
from commitlens.plans.profiles import BIO_BOUNDS
from commitlens.plans.refresh import ACCOUNT_REFRESH_MERGE_SQL, latest_crawls, next_version_label
from commitlens.session import new_run_id, stored
from commitlens.sources.store import (
    bucket_count,
    buckets_for,
    buckets_of_keys,
    current_buckets,
    current_version,
    read_buckets,
    write_buckets,
)
from commitlens.streaming.refresh import refresh_stream
from commitlens.streaming.runner import run_available

MEASURES = ["followers", "following", "public_repos"]
FIGURES = T.StructType([T.StructField("bio", T.StringType()), T.StructField("hirable", T.StringType())]
                       + [T.StructField(m, T.LongType()) for m in MEASURES])
# ``seen_at``: crawls up to this time change nothing.
STATE = T.StructType([T.StructField("id", T.LongType()), T.StructField("seen_at", T.TimestampType()), T.StructField("figures", FIGURES)])
TOTALS = [f"{part}_{m}" for m in MEASURES for part in ("sum", "known")]
REPORT = T.StructType([T.StructField("report", T.StringType()), T.StructField("segment", T.StringType()), T.StructField("n_users", T.LongType())]
                      + [T.StructField(t, T.DecimalType(38, 0)) for t in TOTALS])


def profile_figures(profile: str | None = None) -> Column:
    """The segments and measures of a profile (columns, or fields of a struct); NULL unless it is a valid user's."""
    at = f"{profile}." if profile else ""
    valid = (F.col(f"{at}type") == "User") & ~F.col(f"{at}is_suspicious") if profile else is_valid_user()
    return F.when(valid, F.struct(
        bucketize(text_length(f"{at}bio"), BIO_BOUNDS).cast("string").alias("bio"),
        hirable_cohort(f"{at}hirable").alias("hirable"), *[F.col(f"{at}{m}").alias(m) for m in MEASURES]))


def _signed(figures: str, sign: int) -> Column:
    """One entry for each report that an account is in, to be added or taken out."""
    f = F.col(figures)
    measures = [c for m in MEASURES for c in ((F.coalesce(f[m], F.lit(0)) * sign).alias(f"sum_{m}"), (f[m].isNotNull().cast("long") * sign).alias(f"known_{m}"))]
    entries = F.array(*[F.struct(F.lit(r).alias("report"), f[r].alias("segment"), F.lit(sign).cast("long").alias("n_users"), *measures) for r in ("bio", "hirable")])
    return F.filter(entries, lambda e: e["segment"].isNotNull())


def _summed(entries: DataFrame) -> DataFrame:
    sums = entries.groupBy("report", "segment").agg(*[F.sum(c).cast(REPORT[c].dataType).alias(c) for c in ("n_users", *TOTALS)])
    return sums.where("n_users > 0")


def _write_report(report: DataFrame, root: str, version: str) -> None:
    report.coalesce(1).write.mode("error").parquet(f"{root}/reports/{version}")


def start_reports(spark: SparkSession, accounts: DataFrame, root: str, buckets: int | None = None) -> None:
    """Store the figures and reports of the dump as the first version."""
    state = stored(accounts.select("id", dump_time().alias("seen_at"), profile_figures().alias("figures")).distinct(), "profile-figures")
    buckets = buckets or buckets_for(state.count())
    version = f"000000000000-{new_run_id()}"
    _write_report(_summed(state.select(F.explode(_signed("figures", 1)).alias("e")).select("e.*")), root, version)
    write_buckets(state, root, version, "id", buckets, buckets_of_keys(state, "id", buckets))


def apply_crawls(spark: SparkSession, crawls: DataFrame, root: str) -> None:
    """Bring the reports up to date with a batch of crawls; only the buckets of changed accounts are rewritten."""
    buckets, paths, before = bucket_count(spark, root), current_buckets(spark, root), current_version(spark, root)
    latest = stored(latest_crawls(crawls).select("id", F.col("r.crawled_at").alias("crawled_at"), profile_figures("r").alias("new")), "latest-figures")
    touched = buckets_of_keys(latest, "id", buckets)
    known = read_buckets(spark, paths, STATE, only=touched & paths.keys())
    newer = stored(latest.join(known, "id", "left").where("seen_at IS NULL OR crawled_at > seen_at"), "changed-figures")
    touched = buckets_of_keys(newer, "id", buckets)
    if not touched:
        return
    version = next_version_label(spark, root)
    changes = newer.select(F.explode(F.concat(_signed("figures", -1), _signed("new", 1))).alias("e")).select("e.*")
    _write_report(_summed(spark.read.schema(REPORT).parquet(f"{root}/reports/{before}").unionByName(changes)), root, version)
    rest = lookup_join(read_buckets(spark, paths, STATE, only=touched & paths.keys()), newer.select("id"), "id", "left_anti", probe_keys_unique=True)
    state = rest.unionByName(newer.select("id", F.col("crawled_at").alias("seen_at"), F.col("new").alias("figures")))
    write_buckets(state, root, version, "id", buckets, touched, keep=paths)


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Users and mean followers, following and repositories of each segment, as of the last committed batch."""
    report = spark.read.schema(REPORT).parquet(f"{root}/reports/{current_version(spark, root)}")
    means = [F.when(F.col(f"known_{m}") > 0, F.col(f"sum_{m}").cast("double") / F.col(f"known_{m}").cast("double")).alias(f"avg_{m}") for m in MEASURES]
    return report.select("report", "segment", "n_users", *means)


def run_profile_reports(spark: SparkSession, accounts: DataFrame, source_dir: str, checkpoint: str, root: str,
                        max_files_per_trigger: int = 1000) -> DataFrame:
    """Bring the reports at ``root`` up to date with the crawls that have arrived; return them."""
    if current_version(spark, root) is None:
        start_reports(spark, accounts, root)
    run_available(refresh_stream(spark, source_dir, max_files_per_trigger), checkpoint,
                  lambda batch, batch_id: apply_crawls(spark, batch, root), "append")
    return read_reports(spark, root)


# Check SQL (DuckDB) for the tests: both reports over the merged account table.
PROFILE_REPORTS_SQL = f"""
WITH v AS (SELECT * FROM ({ACCOUNT_REFRESH_MERGE_SQL}) WHERE type = 'User' AND is_suspicious = false),
s AS (
  SELECT 'bio' AS report, CASE WHEN length(bio) <= 40 THEN '1' WHEN length(bio) <= 80 THEN '2'
                               WHEN length(bio) <= 120 THEN '3' ELSE '4' END AS segment, followers, following, public_repos
  FROM v WHERE bio IS NOT NULL
  UNION ALL
  SELECT 'hirable', CASE WHEN hirable THEN 'hirable' ELSE 'not_hirable' END, followers, following, public_repos
  FROM v WHERE coalesce(hirable, true))
SELECT report, segment, count(*)::BIGINT AS n_users, avg(followers)::DOUBLE AS avg_followers,
       avg(following)::DOUBLE AS avg_following, avg(public_repos)::DOUBLE AS avg_public_repos
FROM s GROUP BY 1, 2
"""
