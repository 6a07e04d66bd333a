"""Session settings and shared work folders.

Jobs that write (exports, landed tables, stream checkpoints, versioned
buffers) put their output under the cluster's shared checkpoint folder, read
from the session (``spark.checkpoint.dir``), never under a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Streaming state on local disk instead of in the heap, so that millions of keys
# fit; each batch uploads its changes only.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Shuffled rows go as soon as the query that wrote them ends, not when the driver
# next collects garbage.
SHUFFLE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Settings the jobs are designed for: adaptive execution (runtime broadcast
# of small sides, skew splitting, partition coalescing), UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    **STATE_CONF,
}


def build_session(app_name: str = "ledgerflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (and any overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def _settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def large_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries started in this block keep their state in RocksDB, whatever the
    session's setting."""
    return _settings(spark, STATE_CONF)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Steps that store their result in this block leave no shuffled rows on the
    executors' disks."""
    return _settings(spark, SHUFFLE_CONF)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerflow/{name}-{uuid.uuid4().hex[:12]}"
