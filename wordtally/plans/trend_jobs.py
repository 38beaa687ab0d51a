"""Batch jobs that compare hours of the socket lines, or one run of the word job with the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.text import hour_start
from wordtally.operators.counts import batch_word_counts, word_counts
from wordtally.operators.tokens import line_words
from wordtally.plans.line_jobs import LOWER, WORDS_CTE
from wordtally.session import new_run_folder, table_path
from wordtally.sources.lines import read_lines_table
from wordtally.sources.seed import SEED_SCHEMA, read_seed


def line_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hour_start, word, count``: lower-cased words of the lines received in each hour."""
    lines = read_lines_table(spark, table_path(data_dir, "socket_lines"))
    words = line_words(lines.select(hour_start("timestamp").alias("hour_start"), "value"), keep=("hour_start",))
    return batch_word_counts(words, "hour_start")


def trending_line_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``hour_start, rank, word, count, rise``: words whose share of an hour's words rose most.

    The hour before is shifted forward and joined by word. Within an hour both totals are
    fixed, so ``count * total before - count before * total`` orders the exact fractions.
    """
    counts = line_words_per_hour(spark, data_dir)
    totals = counts.groupBy("hour_start").agg(F.sum("count").alias("total"))
    next_hour = F.timestamp_micros(F.unix_micros("hour_start") + 3_600_000_000).alias("hour_start")
    before = counts.select(next_hour, "word", F.col("count").alias("before"))
    pairs = totals.join(totals.select(next_hour, F.col("total").alias("total_before")), "hour_start")
    exact = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(19,0)")
    gain = exact("count") * exact("total_before") - exact("before") * exact("total")
    rise = F.col("count") / F.col("total") - F.coalesce("before", F.lit(0)) / F.col("total_before")
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("gain"), "word"))
    return (counts.join(before, ["hour_start", "word"], "left").join(pairs, "hour_start")
            .withColumns({"gain": gain, "rise": rise}).where("gain > 0")
            .withColumn("rank", rank).where(F.col("rank") <= k)
            .select("hour_start", "rank", "word", "count", "rise"))


def next_run_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count``: the seed that the next run of the socket word job starts from.

    Carried-over counts, their words lower-cased, and the words of the lines are added up.
    The result is stored as a table; seed rows with a NULL or negative count are kept in
    another one beside it.
    """
    folder = new_run_folder(spark, "next_seed")
    seed = read_seed(spark, table_path(data_dir, "seed_counts"))
    seed.where("count is null or count < 0").write.parquet(f"{folder}/rejected")
    lines = read_lines_table(spark, table_path(data_dir, "socket_lines")).select("value")
    carried = seed.where("count >= 0 and word is not null").select(F.lower("word").alias("word"), "count")
    merged = (carried.unionByName(word_counts(line_words(lines))).groupBy("word")
              .agg(F.sum("count").alias("count")).where("count > 0"))
    merged.write.parquet(f"{folder}/seed")
    return spark.read.schema(SEED_SCHEMA).parquet(f"{folder}/seed")


# ---- DuckDB SQL stating what each job above returns, used by the tests --------------

_HOURS_CTE = WORDS_CTE + """, hours AS (
    SELECT make_timestamptz(epoch_us(batch_start) - epoch_us(batch_start) % 3600000000) AS hour_start,
           word, count(*)::BIGINT AS count
    FROM words GROUP BY ALL
)
"""

LINE_WORDS_PER_HOUR_SQL = _HOURS_CTE + "SELECT hour_start, word, count FROM hours"

TRENDING_LINE_WORDS_SQL = _HOURS_CTE + """, totals AS (
    SELECT hour_start, sum(count)::HUGEINT AS total FROM hours GROUP BY 1
), changes AS (
    SELECT h.hour_start, h.word, h.count, h.count * b.total - coalesce(p.count, 0) * t.total AS gain,
           h.count / t.total - coalesce(p.count, 0) / b.total AS rise
    FROM hours h JOIN totals t ON t.hour_start = h.hour_start
    JOIN totals b ON b.hour_start = h.hour_start - INTERVAL 1 HOUR
    LEFT JOIN hours p ON p.hour_start = h.hour_start - INTERVAL 1 HOUR AND p.word = h.word
)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY gain DESC, word)::INTEGER AS rank, word, count, rise
FROM changes WHERE gain > 0 QUALIFY rank <= 10
"""

NEXT_RUN_SEED_SQL = WORDS_CTE + f"""
SELECT word, sum(n)::BIGINT AS count FROM (
    SELECT word, 1 AS n FROM words
    UNION ALL SELECT {LOWER}, count FROM (SELECT word AS w, count FROM seed_counts) WHERE count >= 0
) GROUP BY 1 HAVING sum(n) > 0
"""
