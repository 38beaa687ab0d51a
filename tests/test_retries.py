"""A batch run again under its id (as after a failure) changes nothing."""

import datetime as dt

from pyspark.sql import functions as F

from wordtally.streaming.lines import LineCountJob
from wordtally.streaming.spout import SpoutCountJob
from wordtally.streaming.topic import TopicWordJob

from helpers import rows

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def lines_df(spark, data):
    return spark.createDataFrame([(v, T0 + dt.timedelta(seconds=s)) for s, v in data],
                                 "value string, timestamp timestamp")


def test_line_job_batches_are_idempotent(spark, scratch):
    first = lines_df(spark, [(0, "The cat  the"), (0, "Dog.")])
    second = lines_df(spark, [(5, " CAT dog "), (10, "cat")])
    once = LineCountJob(spark, f"{scratch}/once", outputs=("updates", "leaderboard", "totals"))
    once.process(first, 0)
    once.process(second, 1)
    again = LineCountJob(spark, f"{scratch}/again", outputs=("updates", "leaderboard", "totals"))
    again.process(first, 0)
    again.process(second, 1)
    again.process(second, 1)  # retried after a failure
    again.process(first, 0)   # an even older batch rewritten from the same input
    again.process(second, 1)
    assert rows(again.counts()) == rows(once.counts())
    for name in ("updates", "board", "totals"):
        assert rows(getattr(again, name).current()) == rows(getattr(once, name).current())


def test_spout_job_batches_are_idempotent(spark, scratch):
    data = [(i, ["dog", "cat", "zebra", "elephant"][i % 4], T0 + dt.timedelta(seconds=i)) for i in range(40)]
    df = spark.createDataFrame(data, "seq bigint, word string, emitted_at timestamp")
    a, b = df.where("seq < 20"), df.where("seq >= 20")
    once = SpoutCountJob(spark, f"{scratch}/once")
    once.process(a, 0)
    once.process(b, 1)
    again = SpoutCountJob(spark, f"{scratch}/again")
    again.process(a, 0)
    again.process(b, 1)
    again.process(b, 1)
    assert rows(again.emitted()) == rows(once.emitted())
    assert rows(again.emitted().groupBy("word").agg(F.max("count"))) == [
        ("cat", 10), ("dog", 100), ("elephant", 10), ("zebra", 10)]


def test_topic_job_batches_are_idempotent(spark, scratch):
    schema = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")
    recs = [(None, bytearray(v.encode()), "word-topic", 0, o, T0, 0)
            for o, v in enumerate(["a b", "b", "c  a", "b"])]
    df = spark.createDataFrame(recs, schema)
    a, b = df.where("offset < 2"), df.where("offset >= 1")  # offset 1 redelivered in b
    once = TopicWordJob(spark, f"{scratch}/once")
    once.process(a, 0)
    once.process(b, 1)
    again = TopicWordJob(spark, f"{scratch}/again")
    again.process(a, 0)
    again.process(b, 1)
    again.process(b, 1)
    assert rows(again.word_table()) == rows(once.word_table()) == [("", 1), ("a", 2), ("b", 3), ("c", 1)]
    assert rows(again.metrics()) == rows(once.metrics())
