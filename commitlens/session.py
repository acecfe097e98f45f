"""Session settings and the shared work folder.

Jobs that cut lineage or write results put their files under the folder the
cluster names in ``spark.checkpoint.dir``. Only when that setting is missing
(a laptop or a unit test) does the library fall back to a fresh folder of its
own, and it tells Spark to checkpoint there too.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a report session should run with: adaptive execution re-plans
# shuffles at run time, splits skewed join partitions and merges small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Stream dedup state has no watermark to expire it (late rows always
    # count), so keep it in RocksDB on local disk rather than the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "commitlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Aim for shuffle partitions of about this many input bytes each.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from the file listing alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def size_shuffles(spark: SparkSession, data_dir: str, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the input size, never below the cores.

    Adaptive execution later merges partitions that turn out small, so a
    generous starting count is cheap while a small one would force spills.
    """
    wanted = -(-input_bytes(spark, data_dir) // target_bytes)
    partitions = max(wanted, spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return partitions


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session, else the folder given to
    ``setCheckpointDir``. If both are unset on a
    local master, a fresh local folder is made once per session and registered
    as the checkpoint folder; on a cluster that would scatter files over
    machine-local disks, so an unset setting is an error there.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        try:
            root = spark.conf.get("commitlens.work.dir")
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="commitlens-")
        spark.conf.set("commitlens.work.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, under this library's own subfolder."""
    return "/".join([checkpoint_root(spark), "commitlens", *parts])


def new_run_id() -> str:
    """A run label: the UTC start time as text, unique per call."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y-%m-%d-%H-%M-%S-%f") + "-" + uuid.uuid4().hex[:6]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result once to the shared folder and read it back.

    Later steps then start from files that survive a lost executor, with a
    short plan and size estimates taken from the files.
    """
    path = work_path(df.sparkSession, "steps", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
