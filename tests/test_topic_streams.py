"""Topic-stream job: redeliveries across batches, quarantine, restart."""

import datetime as dt
import shutil

import pyarrow as pa

from wordtally.operators import metrics, records, tokens
from wordtally.operators.counts import word_counts
from wordtally.sources.topic import topic_file_stream
from wordtally.streaming.topic import TopicWordJob

from helpers import rows, write_batches

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def topic_table(records_):
    """Records (partition, offset, value bytes, topic)."""
    return pa.table({
        "key": pa.array([None] * len(records_), pa.binary()),
        "value": pa.array([r[2] for r in records_], pa.binary()),
        "topic": pa.array([r[3] if len(r) > 3 else "word-topic" for r in records_], pa.string()),
        "partition": pa.array([r[0] for r in records_], pa.int32()),
        "offset": pa.array([r[1] for r in records_], pa.int64()),
        "timestamp": pa.array([T0] * len(records_), pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(records_), pa.int32()),
    })


# Records made up for the test, including a value that is deliberately not UTF-8.
BATCHES = [
    [(0, 0, b"Spark spark stream"), (0, 1, b"pipeline  Programming"), (1, 0, b"river, spark ")],
    # offset (0, 1) delivered again, a bad value, another topic, an empty and a NULL value
    [(0, 1, b"pipeline  Programming"), (0, 2, b"\xc3\x28"), (0, 3, b"skip", "audit-topic"),
     (1, 1, b""), (1, 2, None)],
    [(1, 0, b"river, spark "), (1, 3, b"a\tb\nc")],
]


def test_stream_equals_batch_and_survives_restart(spark, scratch):
    write_batches(f"{scratch}/in", [topic_table(BATCHES[0]), topic_table(BATCHES[1])])
    stream = lambda: topic_file_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    TopicWordJob(spark, f"{scratch}/job").run(stream())
    write_batches(f"{scratch}/in2", [topic_table(BATCHES[2])])
    shutil.copy(f"{scratch}/in2/part-0000.parquet", f"{scratch}/in/part-0009.parquet")
    job = TopicWordJob(spark, f"{scratch}/job")
    job.run(stream())
    assert rows(job.metrics()) == [(11, "2", "4", "1", "2", "1", "1")]
    batch_tokens = tokens.tokenize(records.decoded_messages(spark.read.parquet(f"{scratch}/in")))
    assert rows(job.word_table()) == rows(word_counts(batch_tokens))
    assert rows(metrics.total_words(batch_tokens)) == [(11,)]
    quarantined = rows(job.quarantine.read_all().select("partition", "offset"))
    assert quarantined == [(0, 2)]


def test_landing_resumes_after_offsets_read(spark, scratch):
    from wordtally.operators.records import topic_records
    from wordtally.streaming.topic import TopicLandingJob
    write_batches(f"{scratch}/in", [topic_table(BATCHES[0]), topic_table(BATCHES[1])])
    stream = lambda: topic_file_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    TopicLandingJob(spark, f"{scratch}/job").run(stream())
    write_batches(f"{scratch}/in2", [topic_table(BATCHES[2])])
    shutil.copy(f"{scratch}/in2/part-0000.parquet", f"{scratch}/in/part-0009.parquet")
    job = TopicLandingJob(spark, f"{scratch}/job")
    job.run(stream())
    want = topic_records(spark.read.parquet(f"{scratch}/in"))
    assert rows(job.landed().select("partition", "offset", "value")) == rows(
        want.select("partition", "offset", "value"))
    assert job.landed().count() == 7


def test_records_out_of_order_are_all_read(spark, scratch, data_root):
    import pyarrow.parquet as pq
    from wordtally.operators.records import topic_records
    from wordtally.streaming.topic import TopicLandingJob
    table = pq.read_table(f"{data_root}/sf0.001/word_messages.parquet")
    order = [(i * 7919) % len(table) for i in range(len(table))]
    assert len(set(order)) == len(table)
    table, n = table.take(order), len(table)
    write_batches(f"{scratch}/in", [table.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3) for i in range(3)])
    stream = lambda: topic_file_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    landing, words = TopicLandingJob(spark, f"{scratch}/landing"), TopicWordJob(spark, f"{scratch}/words")
    landing.run(stream())
    words.run(stream())
    stored = spark.read.parquet(f"{scratch}/in")
    assert rows(landing.landed().select("partition", "offset")) == rows(topic_records(stored).select("partition", "offset"))
    assert rows(words.word_table()) == rows(word_counts(tokens.tokenize(records.decoded_messages(stored))))
