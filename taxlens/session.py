"""Spark session defaults for the audit jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic stays on (guarded divisions
# use try_divide), AQE re-plans joins and partition counts at run time and
# splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state lies on the executors' disks rather than in their memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "taxlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have a folder.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; that
    setting is used as is. Only a local-mode session without one (tests,
    a laptop) gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None):
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir"))
        return
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for checkpoints "
                           "and stored tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored tables and stream progress default to folders below it, so every
    executor and a restarted driver see the same files.
    """
    ensure_checkpoint_dir(spark)
    # The configured base stays the same across driver restarts; the folder
    # returned by getCheckpointDir() carries a per-context suffix.
    directory = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not directory:
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for stored "
            "tables, or pass explicit output paths")
    return directory.rstrip("/")
