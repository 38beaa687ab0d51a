"""File-backed stream readers, used to replay stored tables as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARS = set("{}[]*?\\")


def stream_path(path: str) -> str:
    """Path form the file stream source accepts for a folder or a single file.

    The file source treats a plain path as a folder; wrapping the last part in a
    one-entry glob lets it also name one file.
    """
    path = path.rstrip("/")
    if _GLOB_CHARS & set(path):
        return path
    head, _, last = path.rpartition("/")
    return f"{head}/{{{last}}}" if head else f"{{{last}}}"


# Bytes of files that one micro-batch reads, unless a number of files is given. It bounds what
# a failed batch repeats; the stream goes on until everything is read.
MAX_BATCH_BYTES = 32 << 30


def file_stream(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files under ``path`` (or the one file ``path``) with a fixed schema.

    Each micro-batch reads ``max_files_per_trigger`` files, or else as many as fit in
    ``MAX_BATCH_BYTES`` (one at least). Files are read however old they are.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    return reader.load(stream_path(path))
