"""Session defaults and shared storage locations.

Jobs that write tables take explicit paths. The helpers here pick a default
location under the cluster's shared checkpoint folder (`spark.checkpoint.dir`),
so that outputs and lineage cuts land on storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job over the full catalogue wants: adaptive execution so joins
# against small dimensions become broadcasts once their real size is known and
# skewed partitions (the central online store) are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Keyed streaming state (change-feed deduplication) kept on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "storeshelf",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with RECOMMENDED_CONF applied."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


# Adaptive execution cuts shuffles into so many partitions at first and merges small ones afterwards.
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Bytes of a Parquet table per shuffle partition; rows take about eight times the room there.
SLICE_BYTES = 4 << 20
# The most that a task takes at once of a table's files and of a shuffle. Spark's own limits are about eight times
# as high, and a task that sorts and joins such a share several times over needs gigabytes.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": 16 << 20,
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20}


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of partitions that this session's shuffles start with."""
    return int(spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def fit_shuffles(spark: SparkSession, table_bytes: int) -> None:
    """Let the session deal a table of this size to tasks enough, each with a bounded share.

    With a fixed number of partitions every task's share, and the memory to sort it, would grow with the
    table. A larger number of partitions or a smaller share that is set already stays.
    """
    if (wanted := table_bytes // SLICE_BYTES) > shuffle_partitions(spark):
        spark.conf.set(INITIAL_PARTITIONS, str(wanted))
    in_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, most in TASK_BYTES.items():
        if in_bytes(spark.conf.get(key)) > most:
            spark.conf.set(key, str(most))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder. Only a session on one machine may go without one and gets its own."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="storeshelf-ckpt-")
    sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job `name` under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/storeshelf/{name}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, name: str) -> str:
    """The folder that every run of job `name` shares, in any session with the same spark.checkpoint.dir."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/storeshelf/{name}"
