"""Session helpers: a tuned session builder and the shared work folder.

Jobs that write (extracts, exports, clean tables, saved models, streaming
state) write under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by every executor, so written tables and checkpoints
survive the loss of any executor. A folder is only chosen here when the
session has none, which happens in local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "clickspark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or get) a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time, and splits skewed join partitions (one ad holds a tenth of
    all impressions). Times are zoneless, so the session runs in UTC.
    Streaming state (the event ids seen so far, which deduplication must
    remember for as long as copies can arrive) lives in RocksDB on executor
    disk with changelog checkpoints in the shared folder, not in memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing one only when unset.

    On a cluster the folder must be set by the deployment; a machine-local
    folder would be lost with its executor, so none is invented there.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares")
    folder = tempfile.mkdtemp(prefix="clickspark-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_KEY, folder)
    return folder


#: Rows that one task of a large shuffle gets, about.
TASK_ROWS = 500_000
#: Stored or shuffled bytes that one of its tasks reads: some hundred thousand rows of the logs.
TASK_BYTES = "8MB"
#: Shuffled bytes from which a join partition with a very frequent key is dealt out over several tasks.
SKEWED_BYTES = "16MB"


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Run what is executed inside with enough shuffle partitions for ``rows`` rows, never fewer than the session has.

    Tasks also read small parts of the files, and adaptive execution merges
    small partitions only up to the same size. Rows that share a very frequent
    key are joined in several tasks. So a task's memory stays the same however
    large the tables are, before the shuffle and after it.
    """
    key = "spark.sql.shuffle.partitions"
    settings = {key: str(max(int(spark.conf.get(key)), -(-rows // TASK_ROWS))),
                "spark.sql.files.maxPartitionBytes": TASK_BYTES, "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": SKEWED_BYTES}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the shared folder."""
    base = ensure_checkpoint_dir(spark)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return join_path(base, "clickspark-runs", job, f"{stamp}-{uuid.uuid4().hex[:10]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs (``file:``, ``hdfs:``, ``s3a:``) alike."""
    if "://" in base or base.startswith("file:"):
        return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])
    return os.path.join(base, *parts)
