"""Checks of the word counts that a stopped job has saved, before it goes on from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StateDiffersError(RuntimeError):
    """The saved counts are not those of the lines read, so the job must not go on from them."""


def saved_word_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``word, count`` as the engine's state store holds them after the last micro-batch.

    ``checkpoint`` belongs to a stopped query of :func:`wordtally.streaming.fanout.running_word_counts`.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.word", F.col("value")[state.schema["value"].dataType[0].name].alias("count"))


def audit_counts(saved: DataFrame, recount: DataFrame, differing: str) -> tuple[int, int, int]:
    """How many words ``saved`` holds, their total count, and how many words differ from ``recount``.

    The words that differ, or that only one side has, are written to the table ``differing``
    with both counts.
    """
    both = saved.select("word", F.col("count").alias("saved")).join(
        recount.select("word", F.col("count").alias("recounted")), "word", "full")
    both.where(~F.col("saved").eqNullSafe(F.col("recounted"))).write.parquet(differing)
    words, total = saved.agg(F.count(F.lit(1)), F.coalesce(F.sum("count"), F.lit(0))).first()
    return words, total, saved.sparkSession.read.parquet(differing).count()


def refuse_if_differing(differing: int, table: str) -> None:
    """Raise an error that names the table of differing words, if there are any."""
    if differing:
        raise StateDiffersError(f"{differing} saved word counts differ from a recount, see {table}")
