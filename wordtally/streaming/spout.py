"""Per-tuple running counts and shard milestones over a spout stream.

The stream's order is ``seq``, but rows may arrive in any order, and a replay may turn out
to be the earlier emission. Each micro-batch stores the tuples that are new or change a
stored one, and works out the results again from the smallest ``seq`` among them. A stream
that arrives in order only ever adds results. The running sums use the segmented window of
:mod:`wordtally.operators.running`, so a word holding a quarter of all tuples is
still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.running import integer_segment, progress_milestones, running_count_per_record
from wordtally.operators.spout import assign_weight, first_emissions, length_shard
from wordtally.sources.spout import SPOUT_SCHEMA
from wordtally.streaming.runner import run_until_caught_up, start_batches
from wordtally.streaming.state import BatchOutput, RevisedOutput, VersionedTable

COUNTS_OUT = "seq bigint, word string, count bigint"
MILESTONES_OUT = "shard int, seq bigint, total bigint"


class SpoutCountJob:
    """Incremental weighted running counts of spout tuples.

    ``mode="words"`` emits ``seq, word, count`` for every tuple;
    ``mode="milestones"`` keeps one running total per shard and emits
    ``shard, seq, total`` when a total lands on a positive multiple of ``every``.
    """

    def __init__(self, spark: SparkSession, folder: str, mode: str = "words", every: int = 1000,
                 shard: Callable[[], Column] = length_shard, segment_width: int = 1 << 16):
        if mode not in ("words", "milestones"):
            raise ValueError("mode is 'words' or 'milestones'")
        self.folder = folder.rstrip("/")
        self.mode = mode
        self.every = every
        self.shard = shard
        self.segment_width = segment_width
        self.checkpoint = f"{self.folder}/checkpoint"
        self.key, key_type = ("word", "string") if mode == "words" else ("shard", "int")
        self.tuples = BatchOutput(spark, f"{self.folder}/state/tuples", SPOUT_SCHEMA)
        self.totals = VersionedTable(spark, f"{self.folder}/state/totals", f"{self.key} {key_type}, weight bigint")
        self.output = RevisedOutput(spark, f"{self.folder}/out/{mode}",
                                    COUNTS_OUT if mode == "words" else MILESTONES_OUT, "seq")

    def _weighted(self, tuples: DataFrame) -> DataFrame:
        key = F.col("word") if self.mode == "words" else self.shard()
        return assign_weight(first_emissions(tuples)).select("seq", key.alias(self.key), "weight")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        first = first_emissions(batch)
        stored = self.tuples.log().where(F.col("batch_id") < batch_id).drop("batch_id")
        if batch_id:
            span = first.agg(F.min("seq"), F.max("seq")).first()
            known = first_emissions(stored.where(F.col("seq").between(span[0] or 0, span[1] or 0)))
            # A tuple that changes nothing gives a row that is already stored.
            first = first_emissions(first.unionByName(known)).join(
                known.select("seq", F.struct("word", "emitted_at").alias("_known")), "seq", "left").where(
                ~F.struct("word", "emitted_at").eqNullSafe(F.col("_known"))).drop("_known")
        self.tuples.write(first, batch_id)
        changed = self.tuples.read_batch(batch_id)
        since = changed.agg(F.min("seq"))
        start = since.first()[0]
        sums = None
        if batch_id:
            sums = self.totals.read(batch_id - 1)
            if start is not None:
                # Totals up to the first changed tuple: all earlier ones, less what follows it.
                undone = self._weighted(stored.where(F.col("seq") >= start)).withColumn("weight", -F.col("weight"))
                sums = self._sums(sums.unionByName(undone.select(self.key, "weight")))
        current = self._weighted(stored.unionByName(changed).where(F.col("seq") >= start)).persist()
        try:
            segment = integer_segment("seq", self.segment_width)
            if self.mode == "words":
                out = running_count_per_record(current, segment=segment, initial=sums)
            else:
                out = progress_milestones(current, every=self.every, segment=segment, initial=sums)
            self.output.revise(out.select(*[field.split()[0] for field in self.output.schema.split(", ")]),
                               batch_id, since)
            added = current.select(self.key, "weight")
            self.totals.write(self._sums(added if sums is None else sums.unionByName(added)), batch_id)
        finally:
            current.unpersist()

    def _sums(self, weights: DataFrame) -> DataFrame:
        return weights.groupBy(self.key).agg(F.sum("weight").cast("bigint").alias("weight"))

    def run(self, tuples: DataFrame) -> None:
        """Process every tuple the stream holds now, then stop."""
        run_until_caught_up(tuples, self.process, self.checkpoint)

    def start(self, tuples: DataFrame, trigger: dict | None = None):
        """Start the job on a live stream; returns the streaming query."""
        return start_batches(tuples, self.process, self.checkpoint, trigger)

    def emitted(self) -> DataFrame:
        """The results for every tuple read so far."""
        return self.output.current()
