"""Session construction and shared work folders.

Jobs that write intermediate or final tables put them under the shared folder
that the cluster names in ``spark.checkpoint.dir``.  That setting is read from
the running session; only a local session without it gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Shuffle partitions of about a quarter gigabyte after AQE coalescing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}

# Streaming state (devices, device-days, join buffers) lives off-heap in
# RocksDB, within bounded memory, and checkpoints only its changes.  A join
# keeps both sides in one store per partition.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
#: Least number of state partitions, for sessions whose executors are still starting.
MIN_STATE_PARTITIONS = 12


def build_session(
    app_name: str = "martlane",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or return) a session with the settings the jobs are tuned for.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so one
    shuffle partition holds roughly 128-256 MB; AQE coalesces the rest.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = DEFAULT_CONF | STATE_CONF
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Settings for the state of the streaming queries that are started within.

    A query keeps the settings that it was started with.  Every state partition
    is committed once per batch, however little it holds, so there is about one
    per core instead of one per shuffle partition.  Settings that the session
    has of its own are left alone.
    """
    partitions = "spark.sql.shuffle.partitions"
    wanted = {key: value for key, value in STATE_CONF.items() if spark.conf.get(key, None) is None}
    most = max(spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS)
    if int(spark.conf.get(partitions)) > most:
        wanted[partitions] = str(most)
    with settings(spark, wanted):
        yield


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder, which is
    then registered as its checkpoint directory.  A cluster session without it
    is an error: a machine-local folder would be lost with its executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their outputs"
        )
    folder = tempfile.mkdtemp(prefix="martlane-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/martlane/{job}-{uuid.uuid4().hex[:12]}"
