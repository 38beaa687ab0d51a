"""Late records of a topic: each once, sorted by as many tasks as their number asks for."""

import datetime as dt

from pyspark.sql import functions as F

from wordtally.operators import audit

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def test_late_records_are_listed_once_however_often_delivered(spark):
    seconds = [5, 3, 3, 9, 9, 1, 10]
    rows = [(0, offset, T0 + dt.timedelta(seconds=s)) for offset, s in enumerate(seconds)] * 2 + [(1, 7, T0)]
    late = audit.late_records(spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp"), segment_width=2)
    assert sorted((r.partition, r.offset, r.lateness_us) for r in late.collect()) == [
        (0, 1, 2_000_000), (0, 2, 2_000_000), (0, 5, 8_000_000)]


def test_more_records_are_sorted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(audit, "RECORDS_PER_TASK", 100)
    records = spark.range(2000).select((F.col("id") % 3).cast("int").alias("partition"), F.col("id").alias("offset"),
                                       F.timestamp_seconds(-F.col("id")).alias("timestamp"))
    late = audit.late_records(records, segment_width=10)
    assert late.rdd.getNumPartitions() == 21 and late.count() == 1997
