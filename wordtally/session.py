"""Session settings and the shared folder that jobs write checkpoints and tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job benefits from; callers keep their own master and memory settings.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Keeps streaming aggregation state in RocksDB on local disk (checkpointed to the
# shared folder) rather than in executor memory, for vocabularies that do not fit.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "wordtally", master: str | None = None,
                  conf: dict[str, str] | None = None, rocksdb_state: bool = False) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``.

    ``rocksdb_state`` selects the RocksDB state store for the jobs in
    :mod:`wordtally.streaming.fanout`; it must be chosen before a query first starts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(ROCKSDB_STATE_CONF if rocksdb_state else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, state versions and result tables go below it, so that
    they survive the loss of any executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # In local mode the only executor is this machine, so a local folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wordtally-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a stored table ``table`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
