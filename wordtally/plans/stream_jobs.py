"""Streaming jobs run over stored tables replayed as streams.

Each job starts a Structured Streaming query on the file source, processes what the
table holds, stops, and returns what it wrote. Checkpoints, state and outputs go to
a fresh folder below ``spark.checkpoint.dir``; starting the same job on that folder
again would resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import floor_time
from wordtally.operators.counts import batch_word_counts
from wordtally.operators.tokens import line_words
from wordtally.plans.line_jobs import WORDS_CTE
from wordtally.plans.topic_jobs import MESSAGE_WORD_COUNTS_SQL, MESSAGE_WORD_STATS_SQL
from wordtally.session import new_run_folder, table_path
from wordtally.sources.files import file_stream
from wordtally.sources.lines import lines_file_stream, read_lines_table
from wordtally.sources.seed import SEED_SCHEMA, read_seed
from wordtally.sources.spout import spout_file_stream
from wordtally.sources.topic import topic_file_stream
from wordtally.streaming.arrivals import ClosedHourJob, TopicBoardJob
from wordtally.streaming.audit import audit_counts, refuse_if_differing, saved_word_counts
from wordtally.streaming.fanout import (
    checkpointed_counts,
    latest_counts,
    running_word_counts,
    seeded_word_counts,
)
from wordtally.streaming.lines import LineCountJob
from wordtally.streaming.runner import stop_after_first_batch
from wordtally.streaming.spout import SpoutCountJob
from wordtally.streaming.topic import METRIC_NAMES, TopicWordJob

DAY_SECONDS = 86_400


def _line_job(spark: SparkSession, data_dir: str, name: str, outputs: tuple[str, ...],
              seeded: bool = False) -> LineCountJob:
    seed = read_seed(spark, table_path(data_dir, "seed_counts")) if seeded else None
    job = LineCountJob(spark, new_run_folder(spark, name), seed=seed, outputs=outputs)
    job.run(lines_file_stream(spark, table_path(data_dir, "socket_lines")))
    return job


def message_word_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven live token metrics of the word topic after the whole stream."""
    job = TopicWordJob(spark, new_run_folder(spark, "topic_stats"), counts=False)
    job.run(topic_file_stream(spark, table_path(data_dir, "word_messages")))
    return job.metrics()


def message_word_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete token-count table of the word topic after the whole stream."""
    job = TopicWordJob(spark, new_run_folder(spark, "topic_counts"), stats=False)
    job.run(topic_file_stream(spark, table_path(data_dir, "word_messages")))
    return job.word_table()


def topic_live_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``output, word, count``: what the eight live outputs of the word topic hold at the end.

    One query feeds them all, so they stop together when any fails.
    """
    job = TopicWordJob(spark, new_run_folder(spark, "topic_outputs"))
    job.run(topic_file_stream(spark, table_path(data_dir, "word_messages")))
    metrics = job.metrics().select(F.explode(F.create_map(
        *[part for name in METRIC_NAMES for part in (F.lit(name), F.col(name).cast("bigint"))])).alias("output", "count"))
    return job.word_table().select(F.lit("words").alias("output"), "word", "count").unionByName(
        metrics.select("output", F.lit(None).cast("string").alias("word"), "count"))


def _arrival_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "message_arrivals"))


def message_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trigger_start, rank, word, count``: the top ten tokens after each trigger of the word topic.

    Triggers are 5 seconds of arrival time. The job is stopped after its first micro-batch and resumed.
    """
    job = TopicBoardJob(spark, new_run_folder(spark, "topic_board"), _arrival_log(spark, data_dir))
    messages = lambda: topic_file_stream(spark, table_path(data_dir, "word_messages"))
    stop_after_first_batch(job.start(messages(), {"processingTime": "0 seconds"}))
    job.run(messages())
    return job.board.current().drop("more").withColumnRenamed("batch_start", "trigger_start")


def closed_hour_word_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hour_start, word, count``: token counts of each hour of the word topic, final an hour after it ends.

    Later records are set aside in a table of their own. The job is stopped after its first
    micro-batch and resumed from its checkpoint.
    """
    job = ClosedHourJob(spark, new_run_folder(spark, "closed_hours"), _arrival_log(spark, data_dir))
    messages = lambda: topic_file_stream(spark, table_path(data_dir, "word_messages"))
    stop_after_first_batch(job.start(messages(), {"processingTime": "0 seconds"}))
    job.run(messages())
    job.publish()
    return job.published()


def socket_word_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_time, top, more, total``: the whole socket word job's report for every 5 seconds.

    The job is stopped after its first micro-batch and resumed from its checkpoint.
    """
    job = LineCountJob(spark, new_run_folder(spark, "word_report"), outputs=("reports",))
    lines = lambda: lines_file_stream(spark, table_path(data_dir, "socket_lines"))
    stop_after_first_batch(job.start(lines(), {"processingTime": "0 seconds"}))
    job.run(lines())
    return job.reports.current()


def line_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count``: the running line-word counts after the whole stream."""
    folder = new_run_folder(spark, "line_counts")
    words = line_words(lines_file_stream(spark, table_path(data_dir, "socket_lines")))
    checkpointed_counts(running_word_counts(words), f"{folder}/checkpoint", f"{folder}/out").awaitTermination()
    return latest_counts(spark, f"{folder}/out")


def word_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """``stopped_at, words, total, differing``: the saved state of the word job at each midnight.

    The job reads one day of lines, stops, and goes on only if its state equals a recount.
    Lines are recounted once, per day.
    """
    folder = new_run_folder(spark, "state_audit")
    day = floor_time("timestamp", DAY_SECONDS).alias("day")
    lines = read_lines_table(spark, table_path(data_dir, "socket_lines"))
    batch_word_counts(line_words(lines.select(day, "value"), keep=("day",)), "day").write.parquet(f"{folder}/recount")
    recount = spark.read.parquet(f"{folder}/recount")
    stops = []
    for start, in lines.select(F.unix_micros(day).alias("start")).distinct().orderBy("start").collect():
        stop = F.timestamp_micros(F.lit(start + DAY_SECONDS * 1_000_000))
        of_day = (F.col("timestamp") >= F.timestamp_micros(F.lit(start))) & (F.col("timestamp") < stop)
        lines.where(of_day).write.mode("append").parquet(f"{folder}/lines")
        counts = running_word_counts(line_words(lines_file_stream(spark, f"{folder}/lines")))
        checkpointed_counts(counts, f"{folder}/checkpoint", f"{folder}/out").awaitTermination()
        expected = recount.where(F.col("day") < stop).groupBy("word").agg(F.sum("count").alias("count"))
        table = f"{folder}/differing/{len(stops)}"
        found = audit_counts(saved_word_counts(spark, f"{folder}/checkpoint"), expected, table)
        refuse_if_differing(found[2], table)
        stops.append((start + DAY_SECONDS * 1_000_000, *found))
    return (spark.createDataFrame(stops, "stop bigint, words bigint, total bigint, differing bigint")
            .select(F.timestamp_micros("stop").alias("stopped_at"), "words", "total", "differing"))


def upsert_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count, last_batch``: the stored word-count table after the whole stream."""
    return _line_job(spark, data_dir, "line_upsert", ()).counts()


def updated_counts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_start, word, count``: each batch's updated running counts."""
    return _line_job(spark, data_dir, "line_updates", ("updates",)).updates.current()


def socket_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_start, rank, word, count, more``: the running top ten after each batch."""
    return _line_job(spark, data_dir, "line_board", ("leaderboard",)).board.current()


def socket_total_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_start, label, total``: words received up to each batch."""
    return _line_job(spark, data_dir, "line_total", ("totals",)).totals.current()


def seeded_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running top ten after each batch, starting from the seed counts."""
    return _line_job(spark, data_dir, "seeded_board", ("leaderboard",), seeded=True).board.current()


def socket_counts_seeded_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count``: seed counts plus line words, after the whole stream.

    The job is stopped after its first micro-batch and resumed from its checkpoint.
    """
    folder = new_run_folder(spark, "seeded_counts")

    def start(**trigger):
        words = line_words(lines_file_stream(spark, table_path(data_dir, "socket_lines")))
        seed = file_stream(spark, table_path(data_dir, "seed_counts"), SEED_SCHEMA)
        return checkpointed_counts(seeded_word_counts(words, seed), f"{folder}/checkpoint", f"{folder}/out", trigger)

    stop_after_first_batch(start(processingTime="0 seconds"))
    start(availableNow=True).awaitTermination()
    return latest_counts(spark, f"{folder}/out")


def spout_running_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, word, count`` for every distinct tuple: its word's weighted count so far."""
    job = SpoutCountJob(spark, new_run_folder(spark, "spout_counts"), mode="words")
    job.run(spout_file_stream(spark, table_path(data_dir, "spout_tuples")))
    return job.emitted()


def spout_milestones_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``shard, seq, total`` whenever a shard's running total lands on a multiple of 1000."""
    job = SpoutCountJob(spark, new_run_folder(spark, "spout_milestones"), mode="milestones")
    job.run(spout_file_stream(spark, table_path(data_dir, "spout_tuples")))
    return job.emitted()


# ---- DuckDB SQL stating what a job above returns, used by the tests ------------------

TOPIC_LIVE_OUTPUTS_SQL = f"""
WITH counts AS ({MESSAGE_WORD_COUNTS_SQL}), stats AS ({MESSAGE_WORD_STATS_SQL})
SELECT 'words' AS output, word, count FROM counts
UNION ALL
SELECT name, NULL, n::BIGINT FROM (
    SELECT total::VARCHAR AS total, p, s, r, six, eight, eleven FROM stats
) UNPIVOT (n FOR name IN (total, p, s, r, six, eight, eleven))
"""

CLOSED_HOUR_WORD_COUNTS_SQL = """
WITH arrivals AS (
    SELECT partition, "offset", min(ingested_at) AS arrived_at
    FROM message_arrivals WHERE topic = 'word-topic' GROUP BY ALL
), records AS (
    SELECT partition, "offset", any_value(value) AS value, any_value(key) AS key, any_value(timestamp) AS ts
    FROM word_messages WHERE topic = 'word-topic' GROUP BY partition, "offset"
), counted AS (
    SELECT date_trunc('hour', ts) AS hour_start, value
    FROM records JOIN arrivals USING (partition, "offset")
    WHERE arrived_at < date_trunc('hour', ts) + INTERVAL 2 HOURS
      AND (value IS NULL OR try(decode(value)) IS NOT NULL) AND (key IS NULL OR try(decode(key)) IS NOT NULL)
)
SELECT hour_start, word, count(*) AS count
FROM (SELECT hour_start, unnest(string_split(decode(value), ' ')) AS word FROM counted) GROUP BY ALL
"""

WORD_STATE_AUDIT_SQL = WORDS_CTE + """, stops AS (
    SELECT DISTINCT epoch_us("timestamp") // 86400000000 AS day FROM socket_lines
), daily AS (
    SELECT epoch_us(batch_start) // 86400000000 AS day, word FROM words
)
SELECT make_timestamptz((s.day + 1) * 86400000000) AS stopped_at, count(DISTINCT word) AS words, count(word) AS total,
       0::BIGINT AS differing
FROM stops s LEFT JOIN daily d ON d.day <= s.day GROUP BY s.day
"""
