"""Delivery audits: redeliveries, late records, offset coverage, and seed checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.operators.running import integer_segment, running_aggregate


def delivery_counts(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, copies``: rows holding each record."""
    return (messages.groupBy("topic", "partition", "offset")
            .agg(F.count(F.lit(1)).cast("bigint").alias("copies")))


def redelivered(messages: DataFrame) -> DataFrame:
    """Records held by more than one row, with their number of copies."""
    return delivery_counts(messages).where(F.col("copies") > 1)


def partition_offset_summary(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): rows read, distinct offsets, offset range and missing offsets.

    Two aggregations: first per record, so the distinct count is a plain count, then
    per partition over one row per record.
    """
    per_partition = delivery_counts(messages).groupBy("topic", "partition").agg(
        F.sum("copies").cast("bigint").alias("rows_read"),
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"))
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")
    return per_partition.withColumn("missing", missing.cast("bigint"))


# Records that one task sorts, on average.
RECORDS_PER_TASK = 1 << 19


def late_records(records: DataFrame, segment_width: int = 1 << 16) -> DataFrame:
    """``partition, offset, timestamp, lateness_us`` of records created before some record
    with a lower offset in the same partition, each once.

    The greatest earlier timestamp is a running maximum in offset order; it is cut into
    offset ranges so a busy partition is spread over many tasks. Copies of a record lie
    side by side in that order, so they are dropped there, without another sort. The
    number of tasks grows with the records, so the memory of each does not.
    """
    times = records.select("partition", "offset", "timestamp")
    tasks = 1 + times.count() // RECORDS_PER_TASK
    with_max = running_aggregate(times, "timestamp", ["partition"], ["offset"],
                                 integer_segment("offset", segment_width), "_latest_before",
                                 how="max", inclusive=False, once=True, tasks=tasks)
    lateness = F.unix_micros("_latest_before") - F.unix_micros("timestamp")
    return (with_max.where(lateness > 0)
            .select("partition", "offset", "timestamp", lateness.alias("lateness_us")))


def seed_problems(seed: DataFrame) -> DataFrame:
    """Seed words listed more than once, or with a NULL, zero or negative count.

    ``word, rows, counts, nulls, nonpositive``; words compared exactly.
    """
    checked = seed.groupBy("word").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("count").cast("bigint").alias("counts"),
        F.count_if(F.col("count").isNull()).cast("bigint").alias("nulls"),
        F.count_if(F.col("count") <= 0).cast("bigint").alias("nonpositive"))
    return checked.where((F.col("rows") > 1) | (F.col("nulls") > 0) | (F.col("nonpositive") > 0))
