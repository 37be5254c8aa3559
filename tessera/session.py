"""Session-level helpers: table access, work folders, size limits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    return current.rstrip("/") if current else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure `DataFrame.checkpoint()` has a reliable folder; returns it."""
    sc = spark.sparkContext
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_limit_bytes(spark: SparkSession) -> int:
    """The largest side we will broadcast: the session's auto-broadcast threshold, capped."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760").strip()
    # Spark's own parser, so that "1MB" and "10m" mean here what they mean there.
    value = 0 if raw.startswith("-") else spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(raw)
    if value <= 0:
        return 0
    return min(value * 4, DEFAULT_BROADCAST_LIMIT)


def if_small(df: DataFrame, row_bytes: int = 100) -> DataFrame:
    """`df`, marked for broadcast if its rows, at `row_bytes` each, stay within the limit."""
    return F.broadcast(df) if df.count() * row_bytes <= broadcast_limit_bytes(df.sparkSession) else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows over the cluster when a scan yields fewer partitions than cores.

    Work per byte is high for tokenizing text, so a small table read as one
    split would run on one core.  Rows are hashed on `keys` (deterministic, no
    local sort needed).  Large inputs already have many splits and are
    returned unchanged (no shuffle).
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, *keys) if keys else df.repartition(parallelism)
    return df
