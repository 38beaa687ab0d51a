"""Line streams: a TCP line socket, text files, or stored line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import batch_start
from wordtally.sources.files import file_stream

LINES_SCHEMA = "value string, timestamp timestamp"


def socket_source(spark: SparkSession, host: str, port: int = 9999) -> DataFrame:
    """Read UTF-8 lines from a TCP socket as a stream, one record per line.

    The socket source keeps no offsets, so it cannot replay after a failure; use a
    file or topic source where recovery matters.
    """
    return (spark.readStream.format("socket")
            .option("host", host).option("port", str(port))
            .option("includeTimestamp", "true")
            .load())


def with_heartbeat(lines: DataFrame, per_second: int = 1) -> DataFrame:
    """The live stream ``lines`` plus rows without a value, so that idle triggers run too."""
    beats = lines.sparkSession.readStream.format("rate").option("rowsPerSecond", str(per_second)).load()
    return lines.select("value", "timestamp").unionByName(beats.select(F.lit(None).cast("string").alias("value"), "timestamp"))


def text_file_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as a stream, stamped with the time they were read."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).withColumn("timestamp", F.current_timestamp())


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Received lines stored as a table of ``value, timestamp``."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def lines_file_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay stored lines as a stream; files arrive in modification-time order."""
    return file_stream(spark, path, LINES_SCHEMA, max_files_per_trigger=max_files_per_trigger)


def with_batch_start(lines: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``batch_start``: the receive time cut to its 5-second batch."""
    return lines.withColumn("batch_start", batch_start(ts))
