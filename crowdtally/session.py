"""Session helpers: building a session and locating the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


# Settings for a large cluster reading the full log (tens of terabytes).
# Input splits of 256 MiB keep a task's decoded rows well inside executor
# memory; adaptive execution then sizes shuffle partitions to about 256 MiB
# after each stage, starting from a generous count so no partition of the
# first shuffle spills heavily; a partition over 5x the median (and over
# 1 GiB) is split by the skew-join rule.
CLUSTER_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(64 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1024 * 1024 * 1024),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Live jobs that run side by side get equal shares.
    "spark.scheduler.mode": "FAIR",
}


def build_session(app_name: str = "crowdtally", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with settings the jobs rely on.

    UTC session time, adaptive execution with skew-join splitting and
    partition coalescing, Arrow transfers for the few pandas-backed steps,
    and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Streaming state (per-user counts, open rounds) lives in RocksDB,
        # off the JVM heap, so it can outgrow executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        # In local mode the driver JVM runs every task, so it needs the heap.
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. When
    it is unset (a local test run) and a fallback is given, the fallback is
    installed as the session's setting and returned.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if fallback is None and spark.sparkContext.master.startswith("local"):
            # A single-machine session has no shared storage to name; its own
            # scratch folder serves, as it does in tests.
            fallback = tempfile.mkdtemp(prefix="crowdtally-checkpoints-")
        if fallback is None:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        root = fallback
        spark.conf.set(CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one job's sinks and stream checkpoints.

    A job that is restarted must pass the same ``run_id`` so it resumes
    from its own checkpoint; without one a new id is drawn.
    """
    root = checkpoint_root(spark)
    return os.path.join(root, "crowdtally", job, run_id or uuid.uuid4().hex)


def materialize(df):
    """Write a DataFrame that feeds several passes to the checkpoint folder.

    A self-join of a decoded input would otherwise parse every payload once
    per branch. The reliable checkpoint lands in ``spark.checkpoint.dir``
    (shared storage) and cuts the lineage, so a lost executor does not send
    the job back to the raw log.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write a DataFrame to a new table in the shared checkpoint folder and read it back.

    Unlike a checkpoint, the table has a known size, by which Spark plans its joins.
    """
    path = f"{job_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
