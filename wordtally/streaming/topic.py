"""Live word metrics and word counts over a topic stream.

Records may be delivered again and may arrive in any order. Each micro-batch keeps the
records whose (partition, offset) no earlier batch stored, sets aside those that are not
UTF-8, and adds the rest to the running state. Stored offsets are compared only within the
range that the micro-batch spans, so a stream in offset order reads few of them.

One query produces both outputs - the seven metrics as an updated row per trigger
and the complete word-count table - so they succeed or fail together.
:class:`TopicLandingJob` lands the records themselves under the same rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import decode_utf8
from wordtally.operators.counts import word_counts
from wordtally.operators.metrics import INITIAL_LETTERS, LENGTH_NAMES, token_metric_sums
from wordtally.operators.records import RECORD_KEY, is_clean, one_per_key
from wordtally.operators.tokens import tokenize
from wordtally.sources.topic import TOPIC_SCHEMA, WORD_TOPIC
from wordtally.streaming.runner import run_until_caught_up, start_batches
from wordtally.streaming.state import BatchOutput, VersionedTable

METRIC_NAMES = ["total", *INITIAL_LETTERS, *LENGTH_NAMES.values()]
SUMS_SCHEMA = ", ".join(f"{m} bigint" for m in METRIC_NAMES)
STATS_SCHEMA = "total bigint, " + ", ".join(f"{m} string" for m in METRIC_NAMES[1:])
COUNTS_SCHEMA = "word string, count bigint"
OFFSETS_SCHEMA = "partition int, offset bigint"
QUARANTINE_SCHEMA = "partition int, offset bigint, value binary"


def new_records(batch: DataFrame, batch_id: int, stored: BatchOutput) -> DataFrame:
    """One row for each (partition, offset) of ``batch`` that no earlier batch stored."""
    fresh = one_per_key(batch, RECORD_KEY)
    if batch_id == 0:
        return fresh
    span = batch.agg(F.min("offset"), F.max("offset")).first()
    if span[0] is None:
        return fresh
    earlier = stored.log().where((F.col("batch_id") < batch_id) & F.col("offset").between(*span))
    return fresh.join(earlier.select(*RECORD_KEY), RECORD_KEY, "left_anti")


class TopicWordJob:
    """Incremental token metrics and word counts of one topic."""

    def __init__(self, spark: SparkSession, folder: str, topic: str = WORD_TOPIC,
                 stats: bool = True, counts: bool = True):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.topic = topic
        self.stats = stats
        self.counts = counts
        self.checkpoint = f"{self.folder}/checkpoint"
        self.offsets = BatchOutput(spark, f"{self.folder}/state/offsets", OFFSETS_SCHEMA)
        self.sums = VersionedTable(spark, f"{self.folder}/state/metrics", SUMS_SCHEMA)
        self.words = VersionedTable(spark, f"{self.folder}/state/words", COUNTS_SCHEMA)
        self.updated = BatchOutput(spark, f"{self.folder}/out/metrics", STATS_SCHEMA)
        self.quarantine = BatchOutput(spark, f"{self.folder}/out/quarantine", QUARANTINE_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Only the columns the outputs need are de-duplicated and cached.
        narrow = batch.where(F.col("topic") == self.topic).select(
            *RECORD_KEY, "value", is_clean().alias("_clean"))
        records = new_records(narrow, batch_id, self.offsets).persist()
        try:
            self.quarantine.write(records.where(~F.col("_clean"))
                                  .select("partition", "offset", "value"), batch_id)
            tokens = tokenize(records.where("_clean").select(decode_utf8("value").alias("value")))
            if self.stats:
                self._add_metrics(tokens, batch_id)
            if self.counts:
                added = word_counts(tokens)
                if batch_id:
                    added = (self.words.read(batch_id - 1).unionByName(added)
                             .groupBy("word").agg(F.sum("count").alias("count")))
                self.words.write(added, batch_id)
            self.offsets.write(records.select(*RECORD_KEY), batch_id)
        finally:
            records.unpersist()

    def _add_metrics(self, tokens: DataFrame, batch_id: int) -> None:
        sums = tokens.agg(*token_metric_sums("word")).select(*METRIC_NAMES)
        if batch_id:
            sums = self.sums.read(batch_id - 1).unionByName(sums)
        sums = sums.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in METRIC_NAMES])
        stored = self.sums.write(sums, batch_id)
        self.updated.write(stored.select(
            "total", *[F.col(m).cast("string").alias(m) for m in METRIC_NAMES[1:]]), batch_id)

    def run(self, messages: DataFrame) -> None:
        """Process every record the stream holds now, then stop."""
        run_until_caught_up(messages, self.process, self.checkpoint)

    def start(self, messages: DataFrame, trigger: dict | None = None):
        """Start the job on a live stream; returns the streaming query."""
        return start_batches(messages, self.process, self.checkpoint, trigger)

    def metrics(self) -> DataFrame:
        """The seven metrics after the last batch: one row, counts by letter and length as text."""
        latest = self.sums.read_latest()
        if latest is None:
            latest = self.spark.createDataFrame([tuple(0 for _ in METRIC_NAMES)], SUMS_SCHEMA)
        return latest.select("total", *[F.col(m).cast("string").alias(m) for m in METRIC_NAMES[1:]])

    def word_table(self) -> DataFrame:
        """The complete word-count table after the last batch."""
        latest = self.words.read_latest()
        return latest if latest is not None else self.spark.createDataFrame([], COUNTS_SCHEMA)


class TopicLandingJob:
    """Land the records of one topic as read, each (partition, offset) once.

    The landed table is also the memory of what was read: a record delivered again is
    found there and dropped, whatever order records arrive in. Each batch's new records
    are written under its batch id, so a retried batch replaces its own rows.
    """

    def __init__(self, spark: SparkSession, folder: str, topic: str = WORD_TOPIC):
        self.folder = folder.rstrip("/")
        self.topic = topic
        self.checkpoint = f"{self.folder}/checkpoint"
        self.records = BatchOutput(spark, f"{self.folder}/out/records", TOPIC_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = batch.where(F.col("topic") == self.topic)
        self.records.write(new_records(records, batch_id, self.records), batch_id)

    def run(self, messages: DataFrame) -> None:
        """Process every record the stream holds now, then stop."""
        run_until_caught_up(messages, self.process, self.checkpoint)

    def landed(self) -> DataFrame:
        """Every record landed so far, with the source's seven columns."""
        return self.records.read_all()
