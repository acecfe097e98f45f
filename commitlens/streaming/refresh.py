"""Profile crawls applied and counted as they stream in.

Crawls arrive in storage order, some late and some twice. The merge applies
each micro-batch with the same idempotent upsert as the batch merge, so the
table ends equal to the batch result whatever the arrival order, and a
replayed batch changes nothing. Hourly crawl volumes count distinct rows and
accounts per window with no watermark, because rows of any lateness count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens import schemas
from commitlens.plans.refresh import load_dump, merge_batch, read_account_table
from commitlens.sources.store import current_version, read_current
from commitlens.streaming.runner import run_available, versioned_writer


def refresh_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Crawl rows arriving as Parquet part files in ``source_dir``."""
    return (spark.readStream.schema(schemas.REFRESH).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def merge_stream(spark: SparkSession, accounts: DataFrame, source_dir: str, checkpoint: str, table_root: str,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """Upsert arriving crawls into the account table at ``table_root``; return the table.

    Each micro-batch rewrites only the buckets of the ids it holds.
    """
    if current_version(spark, table_root) is None:
        load_dump(spark, accounts, table_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, table_root)

    run_available(refresh_stream(spark, source_dir, max_files_per_trigger), checkpoint, apply, "append")
    return read_account_table(spark, table_root)


def _window_start() -> F.Column:
    return F.window("crawled_at", "1 hour").start.alias("window_start")


def crawl_rows_per_window(stream: DataFrame) -> DataFrame:
    """Distinct crawl rows per hour window; copies share (id, crawled_at)."""
    rows = stream.dropDuplicates(["id", "crawled_at"])
    return rows.groupBy(_window_start()).agg(F.count(F.lit(1)).alias("n_crawls"))


def crawl_accounts_per_window(stream: DataFrame) -> DataFrame:
    """Distinct accounts per hour window."""
    pairs = stream.select(_window_start(), "id").dropDuplicates(["window_start", "id"])
    return pairs.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_accounts"))


def run_crawl_volume(spark: SparkSession, source_dir: str, checkpoint: str, table_root: str,
                     max_files_per_trigger: int = 1000) -> DataFrame:
    """Bring hourly crawl volumes up to date with what has arrived; return the stored result.

    Two streaming aggregates, each keeping one small row per window in its
    output (complete mode), are joined when read.
    """
    for name, build in (("rows", crawl_rows_per_window), ("accounts", crawl_accounts_per_window)):
        stream = build(refresh_stream(spark, source_dir, max_files_per_trigger))
        run_available(stream, f"{checkpoint}/{name}", versioned_writer(f"{table_root}/{name}"))
    rows = read_current(spark, f"{table_root}/rows")
    accounts = read_current(spark, f"{table_root}/accounts")
    return rows.join(accounts, "window_start", "full").select(
        "window_start", F.coalesce("n_crawls", F.lit(0)).alias("n_crawls"),
        F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"))
