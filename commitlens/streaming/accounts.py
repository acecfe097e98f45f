"""Reports kept up to date while account records arrive as a stream.

Records may be delivered more than once; a streaming dedup on ``id`` (its
state holds only ids) counts each record once. The aggregates are small
(one row per hour or language), so each batch rewrites the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens import schemas
from commitlens.functions.text import hour_of
from commitlens.operators.cohorts import is_valid_user
from commitlens.sources.store import read_current
from commitlens.streaming.runner import run_available, versioned_writer


def account_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Account records arriving as Parquet part files in ``source_dir``."""
    return (spark.readStream.schema(schemas.ACCOUNT).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def _once_per_record(stream: DataFrame, *columns) -> DataFrame:
    return stream.where(is_valid_user()).select("id", *columns).dropDuplicates(["id"])


def commit_hours_stream(stream: DataFrame) -> DataFrame:
    """Running commits per hour text of valid users, each record counted once."""
    hours = F.transform(F.col("commit_list.commit_at"), lambda s: hour_of(s))
    users = _once_per_record(stream, hours.alias("hours"))
    return (users.select(F.explode("hours").alias("hour"))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("n_commits")))


def language_popularity_stream(stream: DataFrame) -> DataFrame:
    """Running repositories per language of valid users, each record counted once."""
    users = _once_per_record(stream, F.col("repo_list.language").alias("languages"))
    return (users.select(F.explode("languages").alias("language"))
            .groupBy("language").agg(F.count(F.lit(1)).alias("n_repos")))


def run_commit_hours(spark: SparkSession, source_dir: str, checkpoint: str, table_root: str,
                     max_files_per_trigger: int = 1000) -> DataFrame:
    """Bring the hour counts up to date with what has arrived; return the stored result."""
    stream = account_stream(spark, source_dir, max_files_per_trigger)
    run_available(commit_hours_stream(stream), checkpoint, versioned_writer(table_root))
    return read_current(spark, table_root)


def run_language_popularity(spark: SparkSession, source_dir: str, checkpoint: str, table_root: str,
                            max_files_per_trigger: int = 1000) -> DataFrame:
    """Bring the language counts up to date with what has arrived; return the stored result."""
    stream = account_stream(spark, source_dir, max_files_per_trigger)
    run_available(language_popularity_stream(stream), checkpoint, versioned_writer(table_root))
    return read_current(spark, table_root)
