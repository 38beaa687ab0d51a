"""Sorting and ranking word counts: top-k, top-k per group, and a full distributed ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.session import shared_folder


def count_order(count: str = "count", word: str = "word") -> list[Column]:
    """Highest count first; ties by word ascending, which is code point order."""
    return [F.col(count).desc(), F.col(word).asc()]


def sort_by_count(counts: DataFrame) -> DataFrame:
    """All counts, highest first, ties by word. A global sort, range-partitioned by Spark."""
    return counts.orderBy(*count_order())


def top_words(counts: DataFrame, k: int = 10, rank_type: str = "int") -> DataFrame:
    """``rank, word, count`` for the ``k`` most frequent words.

    ``orderBy().limit(k)`` plans as TakeOrderedAndProject: each task keeps its own top
    ``k`` and only those rows meet in one place; the rank is numbered over ``k`` rows.
    """
    top = counts.orderBy(*count_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*count_order())).cast(rank_type)
    return top.select(rank.alias("rank"), "word", "count")


def top_words_per_group(counts: DataFrame, group: str, k: int = 10,
                        rank_type: str = "int") -> DataFrame:
    """``group, rank, word, count`` for the ``k`` most frequent words of each group.

    Spark's group limit keeps only ``k`` rows per group in each task before the
    shuffle on ``group``, so a group holding most of the rows stays cheap.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*count_order()))
    return (counts.withColumn("rank", rank)
            .where(F.col("rank") <= k)
            .select(group, F.col("rank").cast(rank_type).alias("rank"), "word", "count"))


def rank_all(counts: DataFrame, rank_type: str = "bigint") -> DataFrame:
    """``rank, word, count`` for every word: position 1..n in count order, no gaps.

    A window without partitions would pull the whole vocabulary into one task. Instead
    the rows are range-sorted across tasks, numbered inside each sorted partition, and
    shifted by the sizes of the partitions before them. The sorted, numbered rows are
    checkpointed so that both passes see the same partitioning; the offsets table has
    one row per partition and is broadcast.
    """
    shared_folder(counts.sparkSession)  # checkpoint() needs the shared folder
    tagged = (counts.orderBy(*count_order())
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    rank = (F.col("_before") + F.col("_row_id") - F.col("_first") + 1).cast(rank_type)
    return ranked.select(rank.alias("rank"), "word", "count")
