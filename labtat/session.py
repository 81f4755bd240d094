"""Session helpers: a configured SparkSession and a shared scratch area.

Jobs that cut lineage or stage output write under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a cluster), never
under a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"
STATE_CHANGES = ("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "false")
# Shuffled data, as compressed, that one task is to read.  Spark's default of 64 MB unpacks to several million
# narrow lab rows, and a task that removes repeats, sorts and joins them holds each row a few times over.
TASK_SHARE = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
# Adaptive execution merges shuffle partitions that turn out small but splits none, so their first number has to
# follow the stored size: one for so many bytes of the largest table read.
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
STORED_SHARE = 4 << 20
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def build_session(master: str | None = None, app_name: str = "labtat",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session set up for lab analytics: UTC, AQE, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        STATE_STORE[0]: STATE_STORE[1],
        # Checkpoint files go once nothing refers to their DataFrame any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def bound_tasks(spark: SparkSession) -> None:
    """Let larger tables make more tasks rather than larger ones; a size that the session was given stays."""
    key, wanted = TASK_SHARE
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, wanted)


def spread_shuffles(spark: SparkSession, path: str) -> None:
    """Let shuffles start with more partitions if the table stored at ``path`` needs them; never with fewer."""
    stored = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    wanted = sum(files.getContentSummary(found.getPath()).getLength() for found in files.globStatus(stored)) // STORED_SHARE
    if wanted > int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(FIRST_PARTITIONS, str(wanted))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within the block keep their state in RocksDB, whatever the session is set to.

    Spark's default store holds all keys in memory and has no timers.  Every
    micro-batch opens and stores each partition of the state, even for a few rows,
    so there are at most two per core.  A batch stores the files that RocksDB has added
    and no log of changes: a restarted stream would replay the logs of all earlier
    batches, so a feed read in slices would take time with the square of their number.
    A stream copies the settings when it starts, so the session gets its own back at once.
    """
    partitions = "spark.sql.shuffle.partitions"
    most = 2 * spark.sparkContext.defaultParallelism
    wanted = dict([STATE_STORE, STATE_CHANGES]) | {partitions: str(min(int(spark.conf.get(partitions)), most))}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system; it is never
    guessed.  Only a local-mode session without the setting gets a fresh
    folder of its own (as tests and single-machine runs need).
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="labtat-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return (spark.sparkContext.getCheckpointDir() or root).rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A :func:`scratch_dir` for intermediate tables, deleted on leaving the block.

    Nothing that is read later may stay in it: DataFrames are evaluated late.
    """
    folder = scratch_dir(spark, label)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
