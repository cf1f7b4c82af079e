"""Session settings and the shared working folder.

Jobs that write stores, models, topics or checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``. On a local session
without that setting, a fresh folder is created and registered, so that a
laptop run works out of the box; a cluster session without it is an error,
because a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job expects: UTC clock, adaptive execution with skew handling.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

#: Rows are dealt anew if a task has this many times its even share; then each task gets about so many rows.
EVEN, SPREAD_ROWS = 2, 100_000


def sizing(input_bytes: int, cores: int, split_mb: int = 256, target_mb: int = 128) -> dict[str, str]:
    """Settings that keep scan splits and shuffle partitions near a target size.

    Scans read ``split_mb`` per task; the first shuffle of a job starts with
    enough partitions for ``target_mb`` each (at least three per core), and
    adaptive execution coalesces them toward ``target_mb``. For 100 TB on
    8000 cores this gives about 400,000 scan tasks and 800,000 initial shuffle
    partitions, each of a size that fits an executor's memory without spills.
    """
    shuffle = max(3 * cores, -(-input_bytes // (target_mb << 20)))
    return {
        "spark.sql.files.maxPartitionBytes": f"{split_mb}m",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_mb}m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle),
    }


def build_session(master: str | None = None, app_name: str = "flowwatch", **conf: str) -> SparkSession:
    """Create or reuse a session with the engine's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowwatch-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared working folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's cores when most of them would be read by few tasks.

    JSON decoding, scoring and tree fitting are CPU-bound. A small file is read
    as one split. A large one has many, but a Parquet row group is read whole by
    the task of one of them, and the others find nothing. So rows are counted
    per task, which reads hardly more than the files' footers. Rows that are
    dealt evenly already are returned unchanged, with no shuffle.
    """
    cores, tasks = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if tasks < cores:
        return df.repartition(cores)
    rows = df.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count").alias("most"), F.sum("count").alias("all")).first()
    if (rows["most"] or 0) * cores <= EVEN * (rows["all"] or 0):
        return df
    # Dealt by row number: that needs no sort, which dealing in turn would.
    return df.repartition(max(cores, rows["all"] // SPREAD_ROWS), F.monotonically_increasing_id())
