"""Topic jobs by arrival time: closed hours against plain Python, with stops and late records."""

import datetime as dt
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from wordtally.sources.topic import topic_file_stream
from wordtally.streaming.arrivals import ClosedHourJob, TopicBoardJob

from helpers import rows, write_batches

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def records(listed):
    """Records made up for the test: (offset, value, hours after T0)."""
    return pa.table({
        "key": pa.array([None] * len(listed), pa.binary()), "value": pa.array([v for _, v, _ in listed], pa.binary()),
        "topic": ["word-topic"] * len(listed), "partition": pa.array([0] * len(listed), pa.int32()),
        "offset": pa.array([o for o, _, _ in listed], pa.int64()),
        "timestamp": pa.array([T0 + h * HOUR for _, _, h in listed], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(listed), pa.int32())})


def expected(folder):
    """Counts per hour and late records of the stored tables."""
    first = {}
    for row in pq.read_table(f"{folder}/message_arrivals.parquet").to_pylist():
        if row["topic"] == "word-topic":
            key = row["partition"], row["offset"]
            first[key] = min(first.get(key, row["ingested_at"]), row["ingested_at"])
    counts, late = Counter(), set()
    stored = {(r["partition"], r["offset"]): r for r in pq.read_table(f"{folder}/word_messages.parquet").to_pylist()
              if r["topic"] == "word-topic"}
    for key, row in stored.items():
        try:
            (row["key"] or b"").decode()
            value = None if row["value"] is None else row["value"].decode()
        except UnicodeDecodeError:
            continue
        hour = row["timestamp"].replace(minute=0, second=0, microsecond=0)
        if key in first and first[key] >= hour + 2 * HOUR:
            late.add(key)
        elif key in first and value is not None:
            counts.update((hour.timestamp(), word) for word in value.split(" "))
    return counts, late


def test_shuffled_replay_with_stops(spark, scratch, data_root):
    folder = f"{data_root}/sf0.001"
    table = pq.read_table(f"{folder}/word_messages.parquet")
    table = table.take([(i * 7919) % len(table) for i in range(len(table))])
    third = -(-len(table) // 3)
    write_batches(f"{scratch}/all", [table.slice(i * third, third) for i in range(3)])
    log = spark.read.parquet(f"{folder}/message_arrivals.parquet")
    write_batches(f"{scratch}/in", [])
    for part in range(3):
        shutil.copy2(f"{scratch}/all/part-000{part}.parquet", f"{scratch}/in")
        job = ClosedHourJob(spark, f"{scratch}/job", log)
        job.run(topic_file_stream(spark, f"{scratch}/in", max_files_per_trigger=1))
        assert job.published().count() == 0
    job.publish()
    counts, late = expected(folder)
    found = {(r.hour_start.timestamp(), r.word): r["count"] for r in job.published().collect()}
    assert found == dict(counts)
    assert {(r.partition, r.offset) for r in job.late().collect()} == late and late


def test_published_hours_are_never_revised(spark, scratch):
    write_batches(f"{scratch}/in", [records([(0, b"a a b", 0.1), (1, b"c", 1.5), (2, b"", 5)])])
    log = spark.createDataFrame([("word-topic", 0, o, T0 + h * HOUR) for o, h in
                                 [(0, 0.2), (0, 9.0), (1, 1.6), (2, 5.1), (3, 0.3), (4, 5.2), (5, 2.0)]],
                                "topic string, partition int, offset bigint, ingested_at timestamp")
    job = ClosedHourJob(spark, f"{scratch}/job", log)
    job.run(topic_file_stream(spark, f"{scratch}/in"))
    job.publish(T0 + 3 * HOUR)
    closed = [("a", 2), ("b", 1), ("c", 1)]
    assert rows(job.published().select("word", "count")) == closed
    # Read only after its hour was published; still open; arrived just when its hour closed.
    write_batches(f"{scratch}/more", [records([(3, b"d", 0.1), (4, b"e", 5.1), (5, b"f", 0.2), (0, b"a a b", 0.1)])])
    shutil.copy(f"{scratch}/more/part-0000.parquet", f"{scratch}/in/part-0001.parquet")
    job = ClosedHourJob(spark, f"{scratch}/job", log)
    job.run(topic_file_stream(spark, f"{scratch}/in"))
    # The last micro-batch runs again, as after a failure.
    job.process(spark.read.parquet(f"{scratch}/more"), 1)
    job.publish()
    assert rows(job.published().select("word", "count")) == [("", 1), *closed, ("e", 1)]
    assert rows(job.late().select("offset", "value")) == [(3, "d"), (5, "f")]


def test_live_topic_publishes_hours_as_they_close(spark, scratch):
    write_batches(f"{scratch}/in", [records([(0, b"old", 0)])])
    now = spark.read.parquet(f"{scratch}/in").selectExpr("* except (timestamp, offset)", "current_timestamp() AS timestamp", "1L AS offset")
    job = ClosedHourJob(spark, f"{scratch}/job", grace=dt.timedelta(0))
    job.process(now.unionByName(spark.read.parquet(f"{scratch}/in")), 0)
    assert job.published().count() == 0 and job.late().count() == 1
    job.publish(dt.datetime.now() + 2 * HOUR)
    assert rows(job.published().select("word", "count")) == [("old", 1)]


def test_board_of_a_shuffled_topic_equals_one_batch(spark, scratch, data_root):
    folder = f"{data_root}/sf0.001"
    table = pq.read_table(f"{folder}/word_messages.parquet")
    log = spark.read.parquet(f"{folder}/message_arrivals.parquet")
    whole = TopicBoardJob(spark, f"{scratch}/whole", log)
    whole.run(topic_file_stream(spark, f"{folder}/word_messages.parquet"))
    table = table.take([(i * 7919) % len(table) for i in range(len(table))])
    write_batches(f"{scratch}/in", [table.slice(0, len(table) // 2), table.slice(len(table) // 2)])
    parts = TopicBoardJob(spark, f"{scratch}/parts", log)
    parts.run(topic_file_stream(spark, f"{scratch}/in", max_files_per_trigger=1))
    assert rows(parts.board.current()) == rows(whole.board.current())
