"""Live word statistics as plain Structured Streaming aggregations.

For sources whose records arrive exactly once (no redeliveries to drop), the
per-word counts and the seven token metrics are ordinary streaming aggregations kept
in Spark's state store. Two queries serve eight outputs: the complete word-count
table, and one row holding the total and the six filtered counts, emitted in update
mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.operators.counts import word_counts
from wordtally.operators.metrics import token_metric_columns
from wordtally.streaming.sinks import sink_complete, sink_update
from wordtally.streaming.state import BatchOutput


def running_word_counts(words: DataFrame, col: str = "word") -> DataFrame:
    """Running ``word, count`` of a word stream; emit it with a complete or update sink."""
    return word_counts(words, col)


def live_metrics(words: DataFrame, col: str = "word") -> DataFrame:
    """One row: total tokens and the six filtered counts, as a running aggregate."""
    return words.agg(*token_metric_columns(col))


def multi_metric_fanout(words: DataFrame, checkpoint_root: str | None = None, fmt: str = "console",
                        trigger: dict | None = None, col: str = "word",
                        names: tuple[str, str] = ("word_counts", "word_metrics")) -> list[StreamingQuery]:
    """Start the word-count table (complete mode) and the metrics row (update mode).

    Pair with :func:`wordtally.streaming.runner.await_any_then_stop`, so that both
    outputs stop when either fails.
    """
    def checkpoint(name: str) -> str | None:
        return f"{checkpoint_root}/{name}" if checkpoint_root else None
    counts = sink_complete(running_word_counts(words, col), fmt, checkpoint(names[0]), trigger,
                           query_name=names[0] if fmt == "memory" else None)
    metrics = sink_update(live_metrics(words, col), fmt, checkpoint(names[1]), trigger,
                          query_name=names[1] if fmt == "memory" else None)
    return [counts, metrics]


def seeded_word_counts(words: DataFrame, seed: DataFrame) -> DataFrame:
    """Running ``word, count`` of a word stream on top of a stream of seed counts.

    ``seed`` streams ``word, count`` rows, a NULL count adding 0. As part of the same query
    it is read once, whatever stops and restarts follow.
    """
    ones = words.select("word", F.lit(1).cast("bigint").alias("n"))
    start = seed.where(F.col("word").isNotNull()).select("word", F.coalesce("count", F.lit(0)).alias("n"))
    return ones.unionByName(start).groupBy("word").agg(F.sum("n").alias("count"))


def checkpointed_counts(counts: DataFrame, checkpoint: str, output: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running counts kept in Spark's checkpointed state store.

    Each trigger writes the complete table to ``output/batch_id=<id>``; a retried
    trigger overwrites its own folder. Restarting on the same ``checkpoint`` resumes
    the counts where they stopped. :func:`latest_counts` reads the current table.
    """
    def write(table: DataFrame, batch_id: int) -> None:
        table.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return (counts.writeStream.outputMode("complete")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """``word, count`` as the newest trigger of :func:`checkpointed_counts` wrote them."""
    tables = BatchOutput(spark, output, "word string, count bigint").log()
    newest = tables.agg(F.max("batch_id")).first()[0]
    return tables.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")
