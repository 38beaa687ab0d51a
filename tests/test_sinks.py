"""Sinks and plain streaming aggregations over a replayed message stream."""

import datetime as dt

import pyarrow as pa

from wordtally.operators.tokens import tokenize
from wordtally.sources.files import file_stream
from wordtally.streaming.fanout import multi_metric_fanout, running_word_counts
from wordtally.streaming.runner import await_any_then_stop

from helpers import rows, write_batches

# Three batches of messages: leading, trailing and doubled spaces, an empty value and a
# NULL value, a tab and a newline inside a token.
BATCHES = [["Spark spark stream"], ["pipeline  Programming", "river, spark "], ["", None, "a\tb\nc"]]


def message_stream(spark, folder):
    write_batches(folder, [pa.table({"value": pa.array(b, pa.string())}) for b in BATCHES])
    return file_stream(spark, folder, "value string", max_files_per_trigger=1)


def test_fanout_keeps_counts_and_metrics(spark, scratch):
    words = tokenize(message_stream(spark, f"{scratch}/in"))
    queries = multi_metric_fanout(words, f"{scratch}/ckpt", fmt="memory",
                                  trigger={"availableNow": True}, names=("fan_counts", "fan_metrics"))
    for q in queries:
        q.awaitTermination()
    await_any_then_stop(spark, queries, timeout=1)
    counts = dict(rows(spark.table("fan_counts")))
    assert counts[""] == 3 and counts["spark"] == 2 and sum(counts.values()) == 11
    # Update mode writes the metrics row once per batch: its p count goes 0, 2, 2.
    metrics = [tuple(r) for r in spark.table("fan_metrics").collect()]
    assert [m[1] for m in metrics] == ["0", "2", "2"]
    assert metrics[-1] == (11, "2", "4", "1", "2", "1", "1")


def test_checkpointed_counts_resume_without_double_counting(spark, scratch):
    from wordtally.streaming.fanout import checkpointed_counts
    write_batches(f"{scratch}/in", [pa.table({"value": pa.array(b, pa.string())}) for b in BATCHES[:2]])
    stream = lambda: tokenize(file_stream(spark, f"{scratch}/in", "value string", max_files_per_trigger=1))
    checkpointed_counts(running_word_counts(stream()), f"{scratch}/ckpt", f"{scratch}/out").awaitTermination()
    write_batches(f"{scratch}/in2", [pa.table({"value": pa.array(BATCHES[2], pa.string())})])
    import shutil
    shutil.copy(f"{scratch}/in2/part-0000.parquet", f"{scratch}/in/part-0009.parquet")
    checkpointed_counts(running_word_counts(stream()), f"{scratch}/ckpt", f"{scratch}/out").awaitTermination()
    latest = spark.read.parquet(f"{scratch}/out")
    last_id = latest.agg({"batch_id": "max"}).first()[0]
    counts = dict(rows(latest.where(f"batch_id = {last_id}").select("word", "count")))
    assert last_id == 2 and counts[""] == 3 and counts["spark"] == 2 and sum(counts.values()) == 11
