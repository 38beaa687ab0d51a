"""Placing words on partitions so that equal words meet in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.operators.spout import hash_shard


def partition_by_word(df: DataFrame, n: int = 2, col: str = "word") -> DataFrame:
    """Hash-partition rows into ``n`` partitions on ``col``: equal words share a partition."""
    return df.repartition(n, col)


def word_placement(first: DataFrame, n: int = 2) -> DataFrame:
    """``word, part, tuples``: the partition of each word under hash partitioning into
    ``n`` and its number of distinct seqs.

    ``part`` is the expression Spark's hash partitioner evaluates, so it names the same
    partition :func:`partition_by_word` would move the rows to, without moving them.
    """
    return (first.groupBy("word", hash_shard("word", n).alias("part"))
            .agg(F.count_distinct("seq").cast("bigint").alias("tuples")))


def balanced_parts(counts: DataFrame, tasks: int = 8, buckets: int = 1024) -> DataFrame:
    """``word, count, parts``: the tasks that count each word, two at most, and how much each counts.

    Both halves of every word are laid end to end and the line is cut into ``tasks`` equal
    stretches; a half goes to the task in whose stretch it starts. So no task counts more than
    its equal share plus half the most frequent word. Words are laid out in ``buckets`` by hash,
    each sorted on its own.
    """
    words = counts.select("word", "count", F.pmod(F.xxhash64("word"), F.lit(buckets)).alias("bucket"))
    sizes = words.groupBy("bucket").agg(F.sum("count").alias("size"))
    offsets = sizes.select("bucket", (F.sum("size").over(Window.orderBy("bucket")) - F.col("size")).alias("offset"),
                           F.sum("size").over(Window.partitionBy()).alias("total"))
    within = F.sum("count").over(Window.partitionBy("bucket").orderBy("word")) - F.col("count")
    placed = words.withColumn("within", within).join(offsets, "bucket").withColumns({
        "first": F.expr(f"(offset + within) * {tasks} div total").cast("int"),
        "second": F.expr(f"(offset + within + (count + 1) div 2) * {tasks} div total").cast("int")})
    apart = "array(struct(first AS task, (count + 1) div 2 AS count), struct(second AS task, count div 2 AS count))"
    parts = F.expr(f"if(count = 1 OR first = second, array(struct(first AS task, count AS count)), {apart})")
    return placed.select("word", "count", parts.alias("parts"))
