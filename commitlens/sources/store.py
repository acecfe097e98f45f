"""Written results: versioned and id-bucketed tables, JSON Lines folders, the curve run store.

A versioned table lives under one root. Each write goes to a new folder
``root/v=<version>``; once Spark has committed it, a one-line commit record
``root/_commits/<version>`` names it. Readers open the newest version that has
a commit record, so they never see a partial write, and a job that dies
midway leaves the previous version in force. Version labels are unique, every
write fails rather than replace an existing folder, and nothing is deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([T.StructField("version", T.StringType())])


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is there yet; any other failure is a real one."""
    return error.getCondition() == "PATH_NOT_FOUND"


def replace_table(df: DataFrame, root: str, version: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it.

    ``version`` labels must sort in commit order; readers take the greatest.
    """
    path = f"{root}/v={version}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    (spark.createDataFrame([(version,)], _COMMIT_SCHEMA).coalesce(1)
     .write.mode("error").json(f"{root}/_commits/{version}"))
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version at ``root``, or None."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{root}/_commits/*")
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise
    row = commits.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest committed version of the table at ``root``."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root}/v={version}")


def sink_json(df: DataFrame, path: str, mode: str = "error") -> str:
    """Write JSON Lines; by default fail if ``path`` exists."""
    df.write.mode(mode).json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).json(path)


# Run store: each run has its own folder under cohort and run id, never rewritten.
RUN_SCHEMA = T.StructType([
    T.StructField("commit_days_since", T.IntegerType()),
    T.StructField("n_commits", T.LongType()),
    T.StructField("n_users", T.LongType()),
    T.StructField("cohort", T.StringType()),
    T.StructField("run_id", T.StringType()),
])


def append_run(curve: DataFrame, store: str, cohort: str, run_id: str) -> None:
    """Add one curve run to the store; runs written at the same time share no folder."""
    rows = curve.select(F.col("commit_days_since").cast("int"), F.col("n_commits").cast("bigint"), F.col("n_users").cast("bigint"))
    rows.write.mode("error").parquet(f"{store}/cohort={cohort}/run_id={run_id}")


def read_runs(spark: SparkSession, store: str, run_ids: list[str]) -> DataFrame:
    """Rows of the chosen runs; other runs' folders aren't looked into."""
    folders = [f"{store}/cohort=*/run_id={run_id}" for run_id in run_ids]
    return spark.read.schema(RUN_SCHEMA).option("basePath", store).parquet(*folders).select(
        "cohort", "run_id", "commit_days_since", "n_commits", "n_users")


# Bucketed tables: rows spread over hash buckets of a key, each bucket kept as
# its own files. A version's manifest lists the folder holding each bucket, so
# an upsert rewrites only the buckets its rows touch and the manifest (one row
# per bucket) carries the untouched ones forward.
MANIFEST = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("buckets", T.IntegerType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("path", T.StringType()),
])

# A new bucketed table gets about this many rows per bucket, within limits.
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 16_384


def buckets_for(rows: int) -> int:
    """Bucket count for a table of ``rows`` rows."""
    return max(1, min(MAX_BUCKETS, -(-rows // ROWS_PER_BUCKET)))


def bucket_of(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _manifest(spark: SparkSession, root: str, version: str) -> DataFrame:
    return spark.read.schema(MANIFEST).json(f"{root}/_manifests/{version}")


def current_buckets(spark: SparkSession, root: str) -> dict[int, str]:
    """Bucket -> folder of the newest committed version (at most one entry per bucket)."""
    version = current_version(spark, root)
    if version is None:
        return {}
    return {r["bucket"]: r["path"] for r in _manifest(spark, root, version).select("bucket", "path").collect()}


def bucket_count(spark: SparkSession, root: str) -> int:
    """The bucket count the table at ``root`` was created with."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return int(_manifest(spark, root, version).agg(F.max("buckets")).first()[0])


def buckets_of_keys(df: DataFrame, key: str, buckets: int) -> set[int]:
    """The buckets that rows of ``df`` fall into, from the key column alone (at most ``buckets``)."""
    return {r[0] for r in df.select(bucket_of(key, buckets)).distinct().collect()}


def write_buckets(df: DataFrame, root: str, version: str, key: str, buckets: int, written: set[int],
                  keep: dict[int, str] | None = None) -> dict[int, str]:
    """Write ``df`` into its buckets as ``version`` and commit a manifest.

    ``written`` lists the buckets ``df`` covers (rows of other buckets must
    not be in it); buckets of ``keep`` not in ``written`` keep their folder.
    Returns the committed bucket -> folder map.
    """
    spark = df.sparkSession
    data = f"{root}/v={version}"
    df.withColumn("cl_bucket", bucket_of(key, buckets)).write.mode("error").partitionBy("cl_bucket").parquet(data)
    paths = {b: p for b, p in (keep or {}).items() if b not in written}
    paths.update({b: f"{data}/cl_bucket={b}" for b in written})
    rows = [(version, buckets, b, p) for b, p in sorted(paths.items())]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("error").json(f"{root}/_manifests/{version}")
    (spark.createDataFrame([(version,)], _COMMIT_SCHEMA).coalesce(1)
     .write.mode("error").json(f"{root}/_commits/{version}"))
    return paths


def read_buckets(spark: SparkSession, paths: dict[int, str], schema: T.StructType,
                 only: set[int] | None = None) -> DataFrame:
    """Rows of the given buckets (all of them by default)."""
    chosen = [p for b, p in sorted(paths.items()) if only is None or b in only]
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*chosen)
