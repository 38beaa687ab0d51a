"""Topic jobs that go by the time at which records arrived.

The reader of a topic logs each delivery of a record. A record arrives with its first
delivery, wherever that stands in the log and however the records themselves are read.
Records without a delivery in the log never arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.functions.text import decode_utf8, hour_start
from wordtally.operators.records import RECORD_KEY, is_clean
from wordtally.operators.tokens import tokenize
from wordtally.sources.topic import WORD_TOPIC
from wordtally.streaming.lines import LineCountJob, token_increments
from wordtally.streaming.runner import run_until_caught_up, start_batches
from wordtally.streaming.state import BatchOutput
from wordtally.streaming.topic import OFFSETS_SCHEMA, new_records

HOUR_COUNTS_SCHEMA = "hour_start timestamp, word string, count bigint"
LATE_SCHEMA = "partition int, offset bigint, value string, timestamp timestamp, arrived_at timestamp"


def first_arrivals(log: DataFrame, topic: str = WORD_TOPIC) -> DataFrame:
    """``partition, offset, arrived_at`` of every record of ``topic`` in the reader's log."""
    return (log.where(F.col("topic") == topic).groupBy(*RECORD_KEY)
            .agg(F.min("ingested_at").alias("arrived_at")))


class _ArrivedRecords:
    """The records of each micro-batch that can be counted, once each, with their arrival."""

    def __init__(self, spark: SparkSession, folder: str, log: DataFrame | None, topic: str):
        self.log, self.topic = log, topic
        self.offsets = BatchOutput(spark, f"{folder}/state/offsets", OFFSETS_SCHEMA)

    def read(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """``partition, offset, value, timestamp, arrived_at``; without a log, records arrive now."""
        narrow = batch.where((F.col("topic") == self.topic) & is_clean()).select(*RECORD_KEY, "value", "timestamp")
        records = new_records(narrow, batch_id, self.offsets).withColumn("value", decode_utf8("value"))
        if self.log is None:
            return records.withColumn("arrived_at", F.current_timestamp())
        return records.join(first_arrivals(self.log, self.topic), RECORD_KEY)


class TopicBoardJob(LineCountJob):
    """Running token counts of a topic, reported per 5 seconds of arrival.

    Works like its parent, with case and empty tokens kept. ``log`` is the reader's table of
    deliveries; leave it out for a live topic, whose records arrive as they are read.
    """

    def __init__(self, spark: SparkSession, folder: str, log: DataFrame | None = None,
                 outputs: tuple[str, ...] = ("leaderboard",), topic: str = WORD_TOPIC, **options):
        super().__init__(spark, folder, outputs=outputs, count_words=token_increments, **options)
        self.arrived = _ArrivedRecords(spark, self.folder, log, topic)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = self.arrived.read(batch, batch_id).persist()
        try:
            super().process(records.select("value", F.col("arrived_at").alias("timestamp")), batch_id)
            self.arrived.offsets.write(records.select(*RECORD_KEY), batch_id)
        finally:
            records.unpersist()


class ClosedHourJob:
    """Token counts per hour of creation, published once when the hour closes and never revised.

    An hour closes ``grace`` after its end. Records that arrive later, or are read after their
    hour was published, go to a table of their own. Everything is stored under the id of its
    micro-batch, so one that runs again replaces its own counts and publishes the same hours.

    On a live topic (no ``log``), every trigger publishes the hours that have closed by then.
    A replay of stored records may bring them in any order, so call :meth:`publish` once it
    has caught up.
    """

    def __init__(self, spark: SparkSession, folder: str, log: DataFrame | None = None,
                 grace: dt.timedelta = dt.timedelta(hours=1), topic: str = WORD_TOPIC):
        folder = folder.rstrip("/")
        self.live = log is None
        self.open_for = dt.timedelta(hours=1) + grace
        self.checkpoint = f"{folder}/checkpoint"
        self.arrived = _ArrivedRecords(spark, folder, log, topic)
        self.counted = BatchOutput(spark, f"{folder}/state/counted", HOUR_COUNTS_SCHEMA)
        self.late_records = BatchOutput(spark, f"{folder}/out/late", LATE_SCHEMA)
        self.hours = BatchOutput(spark, f"{folder}/out/hours", HOUR_COUNTS_SCHEMA)
        self.closed = BatchOutput(spark, f"{folder}/out/closed", "until timestamp")

    def _closing(self) -> Column:
        return F.col("hour_start") + F.lit(self.open_for)

    def _closed_before(self, batch_id: int) -> Column:
        """Whether an earlier micro-batch has published a row's hour."""
        until = self.closed.log().where(F.col("batch_id") < batch_id).agg(F.max("until")).first()[0]
        return F.lit(False) if until is None else self._closing() <= F.lit(until)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Count a micro-batch's records into their hours, or set them aside."""
        records = self.arrived.read(batch, batch_id).withColumn("hour_start", hour_start("timestamp"))
        late = (F.col("arrived_at") >= self._closing()) | self._closed_before(batch_id)
        records = records.withColumn("_late", late).persist()
        try:
            self.late_records.write(records.where("_late").drop("hour_start", "_late"), batch_id)
            words = tokenize(records.where("not _late"), keep=("hour_start",))
            self.counted.write(words.groupBy("hour_start", "word").agg(F.count(F.lit(1)).alias("count")), batch_id)
            self.arrived.offsets.write(records.select(*RECORD_KEY), batch_id)
            if self.live:
                self._publish(batch_id, dt.datetime.now())
        finally:
            records.unpersist()

    def _publish(self, batch_id: int, until: dt.datetime | None) -> None:
        counted = self.counted.log().where((F.col("batch_id") <= batch_id) & ~self._closed_before(batch_id))
        if until is None:
            until = counted.agg(F.max(self._closing())).first()[0]
        if until is not None:
            done = counted.where(self._closing() <= F.lit(until))
            self.hours.write(done.groupBy("hour_start", "word").agg(F.sum("count").alias("count")), batch_id)
            # Readers see the hours once this row is there.
            self.closed.write(self.closed.spark.createDataFrame([(until,)], self.closed.schema), batch_id)

    def publish(self, until: dt.datetime | None = None) -> None:
        """Publish the hours that closed by ``until``, or every hour counted so far."""
        last = self.counted.log().agg(F.max("batch_id")).first()[0]
        if last is not None:
            self._publish(last, until)

    def published(self) -> DataFrame:
        """``hour_start, word, count`` of every published hour."""
        return self.hours.log().join(self.closed.log().select("batch_id"), "batch_id").drop("batch_id")

    def late(self) -> DataFrame:
        """The records set aside, with their arrival."""
        return self.late_records.read_all()

    def run(self, messages: DataFrame) -> None:
        """Process every record the stream holds now, then stop."""
        run_until_caught_up(messages, self.process, self.checkpoint)

    def start(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start the job on a live stream; returns the streaming query."""
        return start_batches(messages, self.process, self.checkpoint, trigger)
