"""Running word counts of a line stream, reported per 5-second batch.

One incremental job covers the line-stream outputs: the updated counts of each batch,
the running total, the top-ten leaderboard after each batch, and the stored
word-count table. A line belongs to the 5-second batch of its receive time, however late
it is read. Every micro-batch stores its word counts per 5-second batch, and works out the
outputs again from the earliest one it touched; lines that arrive in order only add
results at the end.

Leaderboard without a global sort per batch
-------------------------------------------
Counts only grow, so the k-th best count never falls from one batch to the next. The k-th
best count before the first batch, and the k-th best among the words updated in any batch
since, are lower bounds of it. A word's count is constant between its updates; such an
interval can reach the top k only until the bound passes its count. Each interval is cut
there before it is expanded to its batches, and each batch ranks its few survivors. Work
follows the number of words near the top, not vocabulary size times batches.

Tables with one row per 5-second batch (numbering, running totals, the bound) are
ordered in a single task: their size is set by the time a micro-batch spans (17,280
rows per day), not by the data volume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.text import BATCH_SECONDS, batch_start, split_tokens
from wordtally.operators.counts import TOTAL_LABEL
from wordtally.operators.ranking import count_order
from wordtally.sources.seed import seed_state
from wordtally.streaming.runner import run_until_caught_up, start_batches
from wordtally.streaming.sinks import print_batch
from wordtally.streaming.state import BatchOutput, RevisedOutput, VersionedTable

# ``seed`` is NULL for words that the seed doesn't list; ``seen`` counts them in the lines.
WORDS_SCHEMA = "word string, seed bigint, seen bigint, last_batch timestamp"
INCREMENTS_SCHEMA = "batch_start timestamp, word string, n bigint"
UPDATES_SCHEMA = "batch_start timestamp, word string, count bigint"
BOARD_SCHEMA = "batch_start timestamp, rank int, word string, count bigint, more boolean"
TOTALS_SCHEMA = "batch_start timestamp, label string, total bigint"

REPORTS_SCHEMA = "batch_time timestamp, top array<struct<word:string,count:bigint>>, more boolean, total bigint"

OUTPUTS = ("updates", "leaderboard", "totals", "reports")


def line_increments(lines: DataFrame, when: Column) -> DataFrame:
    """``batch_start, word, n``: occurrences of each lower-cased word within each batch.

    A batch with lines but no words has one row without a word.
    """
    words = F.explode_outer(F.filter(split_tokens("value"), lambda word: word != ""))
    return (lines.select(when.alias("batch_start"), words.alias("word"))
            .groupBy("batch_start", F.lower("word").alias("word")).agg(F.count("word").alias("n")))


def token_increments(messages: DataFrame, when: Column) -> DataFrame:
    """The same for message tokens: case and empty tokens are kept."""
    return (messages.select(when.alias("batch_start"), F.explode_outer(split_tokens("value")).alias("word"))
            .groupBy("batch_start", "word").agg(F.count("word").alias("n")))


def _running(value: str, *partition: str, order: str = "batch_start") -> Column:
    return F.sum(value).over(Window.partitionBy(*partition).orderBy(order)
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def running_updates(increments: DataFrame, before: DataFrame) -> DataFrame:
    """``batch_start, word, count, is_new``: each word's count after every batch it occurs in.

    ``before`` holds ``word, count`` of every word known before the first batch. A word's
    window has at most one row per 5-second batch, so even the hottest word stays small.
    """
    known = before.select("word", F.col("count").alias("_before"))
    return (increments.where(F.col("word").isNotNull()).join(known, "word", "left")
            .select("batch_start", "word",
                    (F.coalesce("_before", F.lit(0)) + _running("n", "word")).cast("bigint").alias("count"),
                    F.col("_before").isNull().alias("is_new")))


def running_totals(increments: DataFrame, before: int, label: str = TOTAL_LABEL) -> DataFrame:
    """``batch_start, label, total``: words received up to each batch, once there is one."""
    per_batch = increments.groupBy("batch_start").agg(F.sum("n").alias("_n"))
    total = (_running("_n") + F.lit(before)).cast("bigint")
    return per_batch.select("batch_start", F.lit(label).alias("label"), total.alias("total")).where("total > 0")


def first_higher(counts: DataFrame, bound: DataFrame) -> DataFrame:
    """``count, _passed``: for each of ``counts``, the smallest ``idx`` of a higher ``bound``.

    Counts are ordered within ranges of about one percent, each in its own partition; what
    higher ranges hold is carried over from a table of one row per range.
    """
    digits = lambda column: F.floor(F.log2(F.greatest(F.col(column), F.lit(1))) * 64)
    higher = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = bound.select(digits("bound").alias("range"), "idx").unionByName(
        counts.select(digits("count").alias("range"), F.lit(None).cast("int").alias("idx")))
    above = ranges.groupBy("range").agg(F.min("idx").alias("idx")).select("range", F.min("idx").over(higher).alias("_above"))
    within = Window.partitionBy("range").orderBy(F.desc("count")).rangeBetween(Window.unboundedPreceding, -1)
    return (counts.select("count", F.lit(None).cast("int").alias("idx"), F.lit(True).alias("_ask"))
            .unionByName(bound.select(F.col("bound").alias("count"), "idx", F.lit(False).alias("_ask")))
            .withColumn("range", digits("count")).withColumn("_within", F.min("idx").over(within)).where("_ask")
            .join(above, "range").select("count", F.least("_within", "_above").alias("_passed")))


def running_leaderboard(updates: DataFrame, batches: DataFrame, before: DataFrame,
                        k: int = 10) -> tuple[DataFrame, list[DataFrame]]:
    """``batch_start, rank, word, count, more``: the top ``k`` after each of ``batches``.

    ``updates`` comes from :func:`running_updates` with the same ``before``; both are read
    several times, so pass stored or cached tables. Counts may be negative. Also returns the
    tables cached on the way, to be released once the result is written.
    """
    numbered = batches.select("batch_start", (F.row_number().over(Window.orderBy("batch_start")) - 1).alias("idx"))
    numbered = numbered.persist()
    last, known = numbered.count() - 1, before.count()
    top = before.orderBy(F.desc("count")).limit(k).agg(F.min("count"), F.count(F.lit(1))).first()
    floor = F.lit(top[0] if top[1] == k else None).cast("bigint")
    by_word, by_count = Window.partitionBy("word").orderBy("idx"), Window.partitionBy("idx").orderBy(*count_order())
    runs = (updates.join(numbered, "batch_start")
            .select("word", "count", "is_new", F.col("idx").alias("start"),
                    (F.lead("idx").over(by_word) - 1).alias("stop"),
                    (F.row_number().over(by_word) == 1).alias("is_first"))).persist()
    kth = (runs.select(F.col("start").alias("idx"), "count", "word")
           .withColumn("_rank", F.row_number().over(by_count)).where(F.col("_rank") == k)
           .select("idx", F.col("count").alias("_kth")))
    so_far = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bound = (numbered.join(kth, "idx", "left")
             .select("idx", F.greatest(floor, F.max("_kth").over(so_far)).alias("bound"))
             .where(F.col("bound").isNotNull()).groupBy("bound").agg(F.min("idx").alias("idx")))
    # Words known beforehand hold their count until their first update.
    first = runs.where("is_first").select("word", (F.col("start") - 1).alias("stop"))
    waiting = (before.where(floor.isNull() | (F.col("count") >= floor)).join(first, "word", "left")
               .select("word", "count", F.lit(0).alias("start"), "stop"))
    intervals = (runs.select("word", "count", "start", "stop").unionByName(waiting)
                 .withColumn("stop", F.coalesce("stop", F.lit(last))).where("stop >= start"))
    # For each count, the first batch whose bound is higher.
    passed = first_higher(intervals.select("count").distinct(), bound)
    alive = (intervals.join(passed, "count")
             .withColumn("stop", F.least("stop", F.col("_passed") - 1)).where("stop >= start")
             .select("word", "count", F.explode(F.sequence("start", "stop")).alias("idx")))
    ranked = alive.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= k)
    new_words = runs.where("is_new and is_first").groupBy(F.col("start").alias("idx")).agg(F.count(F.lit(1)).alias("_new"))
    sizes = numbered.join(new_words, "idx", "left").select(
        "idx", "batch_start", (F.coalesce(F.sum("_new").over(so_far), F.lit(0)) + known > k).alias("more"))
    board = ranked.join(sizes, "idx").select("batch_start", F.col("rank").cast("int").alias("rank"), "word", "count", "more")
    return board, [numbered, runs]


def word_reports(board: DataFrame, increments: DataFrame, intervals: DataFrame, before: int) -> DataFrame:
    """``batch_start, top, more, total`` for each of ``intervals``, those without lines included.

    ``board`` is their :func:`running_leaderboard`, and ``before`` the words received earlier.
    """
    tops = board.groupBy("batch_start").agg(
        F.array_sort(F.collect_list(F.struct("rank", "word", "count"))).alias("_top"), F.first("more").alias("more"))
    words = increments.groupBy("batch_start").agg(F.sum("n").alias("_n"))
    top = F.transform(F.coalesce("_top", F.array().cast("array<struct<rank:int,word:string,count:bigint>>")),
                      lambda row: F.struct(row["word"].alias("word"), row["count"].alias("count")))
    total = F.coalesce(_running("_n"), F.lit(0)) + F.lit(before)
    return (intervals.join(words, "batch_start", "left").withColumn("total", total.cast("bigint"))
            .join(tops, "batch_start", "left")
            .select("batch_start", top.alias("top"), F.coalesce("more", F.lit(False)).alias("more"), "total"))


class LineCountJob:
    """Incremental running counts of lower-cased line words, with per-batch outputs.

    ``folder`` holds the streaming checkpoint, the stored tables and the outputs.
    ``seed`` (``word, count`` rows) is the initial state, applied once: it is read
    only by the first batch, and a restart continues from the stored table.

    By default a line's batch is its receive time cut to 5 seconds. With
    ``by_arrival`` every micro-batch is one batch, labelled with its trigger time:
    started with a 5-second processing-time trigger on a live source, this cuts the
    stream by the wall clock at arrival. A trigger without lines runs no micro-batch, unless
    the stream has a heartbeat (:func:`wordtally.sources.lines.with_heartbeat`).
    ``count_words`` says what a word is, by default that of a line.

    The output ``reports`` has a row for every interval, busy or idle, under the time at which
    it ended: the top words, whether more exist, and the total. Each micro-batch also prints its
    newest report.
    """

    def __init__(self, spark: SparkSession, folder: str, seed: DataFrame | None = None,
                 outputs: tuple[str, ...] = (), k: int = 10, label: str = TOTAL_LABEL,
                 by_arrival: bool = False,
                 count_words: Callable[[DataFrame, Column], DataFrame] = line_increments):
        unknown = set(outputs) - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs {sorted(unknown)}")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.seed = seed
        self.outputs = outputs
        self.k = k
        self.label = label
        self.by_arrival = by_arrival
        self.count_words = count_words
        self.checkpoint = f"{self.folder}/checkpoint"
        self.increments = BatchOutput(spark, f"{self.folder}/state/increments", INCREMENTS_SCHEMA)
        self.words = VersionedTable(spark, f"{self.folder}/state/words", WORDS_SCHEMA)
        self.updates = RevisedOutput(spark, f"{self.folder}/out/updates", UPDATES_SCHEMA, "batch_start")
        self.board = RevisedOutput(spark, f"{self.folder}/out/leaderboard", BOARD_SCHEMA, "batch_start")
        self.totals = RevisedOutput(spark, f"{self.folder}/out/totals", TOTALS_SCHEMA, "batch_start")
        self.reports = RevisedOutput(spark, f"{self.folder}/out/reports", REPORTS_SCHEMA, "batch_time")

    def _prior(self, batch_id: int) -> DataFrame:
        """The word table before a micro-batch."""
        if batch_id:
            return self.words.read(batch_id - 1)
        if self.seed is None:
            return self.spark.createDataFrame([], WORDS_SCHEMA)
        return seed_state(self.seed).select("word", F.col("count").alias("seed"), F.lit(0).cast("bigint").alias("seen"),
                                            F.lit(None).cast("timestamp").alias("last_batch"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's word counts and bring the outputs and the word table up to date."""
        when = F.current_timestamp() if self.by_arrival else batch_start("timestamp")
        self.increments.write(self.count_words(batch, when), batch_id)
        added = self.increments.read_batch(batch_id)
        prior = self._prior(batch_id)
        if self.outputs:
            self._emit(added, prior, batch_id)
        changed = added.where(F.col("word").isNotNull()).select(
            "word", F.lit(None).cast("bigint").alias("seed"), F.col("n").alias("seen"), F.col("batch_start").alias("last_batch"))
        table = prior.unionByName(changed).groupBy("word").agg(
            F.max("seed").alias("seed"), F.sum("seen").alias("seen"), F.max("last_batch").alias("last_batch"))
        self.words.write(table, batch_id)

    def _emit(self, added: DataFrame, prior: DataFrame, batch_id: int) -> None:
        """Write the outputs of every 5-second batch from the earliest one touched on."""
        since = added.agg(F.min("batch_start"))
        touched = F.col("batch_start") >= F.lit(since.first()[0])
        increments = added
        seen = prior.select("word", "seed", "seen")
        if batch_id:
            later = self.increments.log().where(touched & (F.col("batch_id") < batch_id)).drop("batch_id")
            increments = added.unionByName(later).groupBy("batch_start", "word").agg(F.sum("n").alias("n"))
            undone = later.where(F.col("word").isNotNull()).select("word", F.lit(None).cast("bigint").alias("seed"), (-F.col("n")).alias("seen"))
            seen = seen.unionByName(undone).groupBy("word").agg(F.max("seed").alias("seed"), F.sum("seen").alias("seen"))
        increments = increments.persist()
        before = (seen.where("seed is not null or seen > 0")
                  .select("word", (F.coalesce("seed", F.lit(0)) + F.col("seen")).alias("count"), "seen").persist())
        cached = [increments, before]
        try:
            if "totals" in self.outputs or "reports" in self.outputs:
                total = before.agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
            if "totals" in self.outputs:
                self.totals.revise(running_totals(increments, total, self.label), batch_id, since)
            if {"updates", "leaderboard", "reports"} & set(self.outputs):
                updates = running_updates(increments, before).persist()
                cached.append(updates)
                if "updates" in self.outputs:
                    self.updates.revise(updates.drop("is_new"), batch_id, since)
                if "leaderboard" in self.outputs:
                    batches = increments.select("batch_start").distinct()
                    board, tables = running_leaderboard(updates, batches, before, self.k)
                    cached += tables
                    self.board.revise(board, batch_id, since)
                if "reports" in self.outputs:
                    intervals = self._intervals(increments, batch_id)
                    board, tables = running_leaderboard(updates, intervals, before, self.k)
                    cached += tables
                    self._report(word_reports(board, increments, intervals, total), intervals, batch_id)
        finally:
            for table in cached:
                table.unpersist()

    def _intervals(self, increments: DataFrame, batch_id: int) -> DataFrame:
        """``batch_start`` of the intervals to report on, from the end of the last report if that is earlier."""
        if self.by_arrival:
            return increments.select("batch_start").distinct()
        start, stop = increments.agg(F.min(F.unix_micros("batch_start")), F.max(F.unix_micros("batch_start"))).first()
        if start is None:
            return increments.select("batch_start").limit(0)
        reported = self.reports.log().where(F.col("batch_id") < batch_id).agg(F.max(F.unix_micros("batch_time"))).first()[0]
        start, step = min(start, reported or start), BATCH_SECONDS * 1_000_000
        return self.spark.range((stop - start) // step + 1).select(
            F.timestamp_micros(F.col("id") * step + F.lit(start)).alias("batch_start"))

    def _report(self, reports: DataFrame, intervals: DataFrame, batch_id: int) -> None:
        """Store the reports of ``intervals`` and print the newest one."""
        seconds = 0 if self.by_arrival else BATCH_SECONDS
        end = F.timestamp_micros(F.unix_micros("batch_start") + seconds * 1_000_000).alias("batch_time")
        self.reports.revise(reports.select(end, "top", "more", "total"), batch_id, intervals.select(end).agg(F.min("batch_time")))
        for report in self.reports.read_batch(batch_id).orderBy(F.desc("batch_time")).limit(1).collect():
            print_batch(report.batch_time, report.top, report.more)
            print_batch(report.batch_time, [(self.label, report.total)])

    def run(self, lines: DataFrame) -> None:
        """Process every line the stream holds now, then stop."""
        run_until_caught_up(lines, self.process, self.checkpoint)

    def start(self, lines: DataFrame, trigger: dict | None = None):
        """Start the job on a live stream; returns the streaming query."""
        return start_batches(lines, self.process, self.checkpoint, trigger)

    def counts(self) -> DataFrame:
        """The stored word-count table ``word, count, last_batch`` after the last batch."""
        version = self.words.latest_version()
        words = self._prior(0 if version is None else version + 1)
        return words.select("word", (F.coalesce("seed", F.lit(0)) + F.col("seen")).cast("bigint").alias("count"), "last_batch")
