"""Starting incremental jobs and waiting for them."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Run ``process(batch_df, batch_id)`` on each micro-batch of ``stream``.

    The checkpoint records the source offsets of every batch, so after a stop the
    query resumes with the next batch id and re-runs an uncommitted batch under its
    old id. ``trigger`` takes the keywords of ``DataStreamWriter.trigger``; the
    default processes what is available and stops.
    """
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything the source holds now, then stop."""
    start_batches(stream, process, checkpoint).awaitTermination()


def stop_after_first_batch(query: StreamingQuery, poll_seconds: float = 0.1) -> None:
    """Stop a running query once it has finished a micro-batch, as an operator might."""
    while query.isActive and query.lastProgress is None:
        time.sleep(poll_seconds)
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def await_any_then_stop(spark: SparkSession, queries: list[StreamingQuery],
                        timeout: float | None = None) -> None:
    """Wait until any query ends, then stop the others so no output runs alone.

    A failed query's error is raised after the others have stopped.
    """
    try:
        if any(not q.isActive for q in queries):
            return
        if timeout is None:
            spark.streams.awaitAnyTermination()
        else:
            spark.streams.awaitAnyTermination(timeout)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
        spark.streams.resetTerminated()
        for q in queries:
            error = q.exception()
            if error is not None:
                raise RuntimeError(f"streaming query {q.name or q.id} failed") from error
