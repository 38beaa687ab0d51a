"""Versioned state tables for incremental jobs.

A job that runs ``foreachBatch`` keeps its state as Parquet tables below its
checkpoint folder, one version per batch id. Batch ``n`` reads version ``n - 1``
and writes version ``n``; when a failed batch is run again under the same id it
reads the same input version and overwrites its own output, so re-applying a
batch changes nothing. Each version is read back from storage, which also cuts the
lineage between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


class VersionedTable:
    """A table with one stored version per batch id under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._written: list[int] = []

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:012d}"

    def latest_version(self) -> int | None:
        """Highest committed version, or None before the first batch."""
        fs, hpath = _fs_and_path(self.spark, self.root)
        if not fs.exists(hpath):
            return None
        versions = [int(st.getPath().getName()[1:]) for st in fs.listStatus(hpath)
                    if st.getPath().getName().startswith("v")]
        committed = [v for v in versions if self.exists(v)]
        return max(committed) if committed else None

    def read_latest(self) -> DataFrame | None:
        """The newest committed version, or None."""
        version = self.latest_version()
        return None if version is None else self.read(version)

    def exists(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.path(version)}/_SUCCESS")

    def read(self, version: int) -> DataFrame:
        """The committed version; a missing one means a batch was skipped, which is an error."""
        if not self.exists(version):
            raise RuntimeError(f"state version {version} missing under {self.root}")
        return self.spark.read.schema(self.schema).parquet(self.path(version))

    def write(self, df: DataFrame, version: int, keep: int = 2) -> DataFrame:
        """Store ``df`` as ``version`` (replacing a partial earlier attempt) and read it back.

        Versions this object wrote more than ``keep`` batches ago are removed.
        """
        df.write.mode("overwrite").parquet(self.path(version))
        self._written.append(version)
        for old in [v for v in self._written if v <= version - keep]:
            delete_path(self.spark, self.path(old))
            self._written.remove(old)
        return self.read(version)


class BatchOutput:
    """Rows that each batch adds, stored under ``root/batch_id=<id>``.

    Rewriting a batch id replaces that batch's rows, so a retried batch is not
    stored twice.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows batch ``batch_id`` wrote."""
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch_id={batch_id}")

    def log(self) -> DataFrame:
        """All batches' rows with their ``batch_id``; filters on it skip whole folders."""
        schema = f"{self.schema}, batch_id bigint"
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.root)

    def read_all(self) -> DataFrame:
        """All batches' rows, without the batch id."""
        return self.log().drop("batch_id")


class RevisedOutput(BatchOutput):
    """Results in the order of a key, which a later batch may have to work out again.

    Each batch names the key from which its rows replace everything emitted before; a
    row that arrives late only moves that point back. Readers see, for every key, the
    rows of the last batch that covered it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str):
        super().__init__(spark, f"{root}/rows", schema)
        self.key = key
        kind = dict(field.split() for field in schema.split(", "))[key]
        self.starts = BatchOutput(spark, f"{root}/starts", f"since {kind}")

    def revise(self, df: DataFrame, batch_id: int, since: DataFrame) -> None:
        """Store ``df`` as all results from the one value in ``since`` on.

        Readers take a batch's rows once its start is there, which is written last.
        """
        self.write(df, batch_id)
        self.starts.write(since.toDF("since").coalesce(1), batch_id)

    def current(self) -> DataFrame:
        """The rows that no later batch replaced. ``starts`` holds one row per batch."""
        later = Window.orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)
        ends = self.starts.log().select("batch_id", F.min("since").over(later).alias("_end"))
        return (self.log().join(ends, "batch_id")
                .where(F.col("_end").isNull() | (F.col(self.key) < F.col("_end")))
                .drop("batch_id", "_end"))
