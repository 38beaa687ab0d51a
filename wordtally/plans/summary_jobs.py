"""Reports answered from stored hourly summaries instead of words or their counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import decode_utf8, floor_time, hour_start
from wordtally.operators.records import clean_records
from wordtally.operators.summaries import (
    frequent_word_summaries,
    rolling_top_words,
    vocabulary_changes,
    vocabulary_summaries,
)
from wordtally.operators.tokens import line_words, tokenize
from wordtally.session import new_run_folder, table_path
from wordtally.sources.lines import read_lines_table
from wordtally.sources.topic import read_topic_table


def _stored(summaries: DataFrame, name: str) -> DataFrame:
    folder = new_run_folder(summaries.sparkSession, name)
    summaries.write.parquet(folder)
    return summaries.sparkSession.read.parquet(folder)


def daily_vocabulary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day_start, words, added, kept, gone``: how the word topic's vocabulary changes from day to day.

    Estimates from one stored summary per hour; a word is added if the calendar day before lacks it.
    """
    records = clean_records(read_topic_table(spark, table_path(data_dir, "word_messages")))
    hours = records.select(hour_start("timestamp").alias("hour_start"), decode_utf8("value").alias("value"))
    summaries = _stored(vocabulary_summaries(tokenize(hours, keep=("hour_start",))), "vocabularies")
    return vocabulary_changes(summaries, floor_time("hour_start", 86_400), F.expr("INTERVAL 24 HOURS"), "day_start")


def rolling_day_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """``window_end, rank, word, count``: every hour, the top ten line words of the last 24 hours.

    Estimates from one stored summary per hour, each within 0.2% of the words in its window.
    """
    lines = read_lines_table(spark, table_path(data_dir, "socket_lines"))
    hours = lines.select(hour_start("timestamp").alias("hour_start"), "value")
    # Hours whose lines hold no word still end a window.
    empty = hours.select("hour_start", F.lit(None).cast("string").alias("word")).distinct()
    words = line_words(hours, keep=("hour_start",)).unionByName(empty)
    return rolling_top_words(_stored(frequent_word_summaries(words), "frequent_words"))
