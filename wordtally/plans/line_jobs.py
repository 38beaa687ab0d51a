"""Batch jobs over stored socket lines (table ``socket_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import batch_start, split_tokens
from wordtally.operators import sketches
from wordtally.operators.counts import batch_word_counts, distinct_words, total_from_counts, word_counts
from wordtally.operators.ranking import rank_all, top_words, top_words_per_group
from wordtally.operators.running import running_aggregate, time_segment
from wordtally.operators.tokens import line_words
from wordtally.session import table_path
from wordtally.sources.lines import read_lines_table, with_batch_start
from wordtally.sources.seed import read_seed, seed_state
from wordtally.streaming.sinks import topic_messages

TABLE = "socket_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines_table(spark, table_path(data_dir, TABLE))


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_words(_lines(spark, data_dir).select("value"))


def _batch_words(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir).select(batch_start("timestamp").alias("batch_start"), "value")
    return line_words(lines, keep=("batch_start",))


def read_socket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each received line unchanged with its receive time and 5-second batch."""
    return with_batch_start(_lines(spark, data_dir))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_start, word``: every lower-cased, non-empty word occurrence."""
    return _batch_words(spark, data_dir)


def line_counts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_start, word, count`` within each 5-second batch alone."""
    return batch_word_counts(_batch_words(spark, data_dir))


def line_word_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, total``: all word occurrences under the fixed label; no row without words."""
    return total_from_counts(_words(spark, data_dir).select(F.lit(1).alias("count")))


def ranked_line_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, word, count`` for every word, ranked by count then word."""
    return rank_all(word_counts(_words(spark, data_dir)))


def top_line_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``rank, word, count`` of the ``k`` most frequent lower-cased words."""
    return top_words(word_counts(_words(spark, data_dir)), k)


def top_words_per_batch(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``batch_start, rank, word, count``: the top ``k`` words of each 5-second batch alone."""
    return top_words_per_group(batch_word_counts(_batch_words(spark, data_dir)), "batch_start", k)


def distinct_line_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``distinct_words``: size of the lower-cased vocabulary."""
    return distinct_words(_words(spark, data_dir))


def approx_distinct_line_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``distinct_words``: a HyperLogLog++ estimate of the vocabulary size."""
    return sketches.approx_distinct_words(_words(spark, data_dir))


def line_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_start, lines, words, empty_lines`` per 5-second batch.

    Word counts per line come from the split array, so lines are never exploded.
    """
    per_line = _lines(spark, data_dir).select(
        batch_start("timestamp").alias("batch_start"),
        F.size(F.filter(split_tokens("value"), lambda w: w != "")).alias("_words"))
    return per_line.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_words").cast("bigint").alias("words"),
        F.count_if(F.col("_words") == 0).cast("bigint").alias("empty_lines"))


def word_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyless UTF-8 message on topic word-topic per lower-cased line word.

    These are the rows :func:`wordtally.streaming.sinks.kafka_sink` publishes.
    """
    return topic_messages(_words(spark, data_dir))



def line_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_start, new_words, known_words`` for each 5-second batch with lines: words
    first seen in the batch, and distinct words seen up to and including it.

    The running total over batches uses the segmented running sum, so a long stream of
    batches is not numbered in a single task.
    """
    firsts = _batch_words(spark, data_dir).groupBy("word").agg(F.min("batch_start").alias("batch_start"))
    new = firsts.groupBy("batch_start").agg(F.count(F.lit(1)).alias("_new"))
    batches = _lines(spark, data_dir).select(batch_start("timestamp").alias("batch_start")).distinct()
    per_batch = (batches.join(new, "batch_start", "left")
                 .select("batch_start", F.coalesce("_new", F.lit(0)).cast("bigint").alias("new_words"),
                         F.lit(0).alias("_all")))
    grown = running_aggregate(per_batch, "new_words", ["_all"], ["batch_start"],
                              time_segment("batch_start", 86400), "known_words")
    return grown.select("batch_start", "new_words", F.col("known_words").cast("bigint").alias("known_words"))



def seed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, seed_count, line_count`` for every seed word: its carried-over count (NULL
    adding 0) and its occurrences among the lower-cased words of the socket lines.

    Seed words are compared exactly as written, so a capitalized seed word never meets
    a line word; such words show a line count of 0.
    """
    seed = seed_state(read_seed(spark, table_path(data_dir, "seed_counts")))
    lines = word_counts(_words(spark, data_dir)).withColumnRenamed("count", "_line")
    return (seed.join(lines, "word", "left")
            .select("word", F.col("count").alias("seed_count"),
                    F.coalesce("_line", F.lit(0)).cast("bigint").alias("line_count")))


# ---- DuckDB SQL stating what each job above returns, used by the tests --------------

# Lower-casing with Unicode full case mapping: DuckDB's lower maps dotted capital I to a
# plain i and a final capital sigma to σ, so those two are mapped first.
LOWER = ("lower(regexp_replace(replace(w, 'İ', 'i' || chr(775)), '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))")

WORDS_CTE = f"""
WITH lines AS (
    SELECT value, "timestamp",
           make_timestamptz(epoch_us("timestamp") - epoch_us("timestamp") % 5000000) AS batch_start
    FROM socket_lines
),
words AS (
    SELECT batch_start, {LOWER} AS word
    FROM (SELECT batch_start, unnest(string_split(value, ' ')) AS w FROM lines)
    WHERE w <> ''
),
counts AS (SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word),
batch_counts AS (SELECT batch_start, word, count(*)::BIGINT AS count FROM words GROUP BY ALL)
"""

READ_SOCKET_LINES_SQL = WORDS_CTE + 'SELECT value, "timestamp", batch_start FROM lines'

LINE_TOKENS_SQL = WORDS_CTE + "SELECT batch_start, word FROM words"

LINE_COUNTS_PER_BATCH_SQL = WORDS_CTE + "SELECT batch_start, word, count FROM batch_counts"

LINE_WORD_TOTAL_SQL = WORDS_CTE + """
SELECT 'Numero total de palavras' AS label, sum(count)::BIGINT AS total FROM counts HAVING count(*) > 0
"""

RANKED_LINE_WORDS_SQL = WORDS_CTE + """
SELECT row_number() OVER (ORDER BY count DESC, word)::BIGINT AS rank, word, count FROM counts
"""

TOP_LINE_WORDS_SQL = WORDS_CTE + """
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 10
"""

TOP_WORDS_PER_BATCH_SQL = WORDS_CTE + """
SELECT batch_start, rank::INTEGER AS rank, word, count FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY count DESC, word) AS rank
    FROM batch_counts) WHERE rank <= 10
"""

DISTINCT_LINE_WORDS_SQL = WORDS_CTE + "SELECT count(DISTINCT word)::BIGINT AS distinct_words FROM words"

LINE_BATCH_SIZES_SQL = WORDS_CTE + """
SELECT batch_start, count(*)::BIGINT AS lines, sum(n)::BIGINT AS words,
       (count(*) FILTER (n = 0))::BIGINT AS empty_lines
FROM (SELECT batch_start, len(list_filter(string_split(value, ' '), lambda x: x <> '')) AS n FROM lines)
GROUP BY batch_start
"""

WORD_PUBLISH_SQL = WORDS_CTE + """
SELECT 'word-topic' AS topic, NULL::BLOB AS key, encode(word) AS value FROM words
"""

LINE_WORD_COUNTS_SQL = WORDS_CTE + "SELECT word, count FROM counts"

UPSERT_LINE_COUNTS_SQL = WORDS_CTE + """
SELECT word, count(*)::BIGINT AS count, max(batch_start) AS last_batch FROM words GROUP BY word
"""

UPDATED_COUNTS_PER_BATCH_SQL = WORDS_CTE + """
SELECT batch_start, word, (sum(count) OVER (PARTITION BY word ORDER BY batch_start))::BIGINT AS count
FROM batch_counts
"""

SOCKET_TOTAL_STREAM_SQL = WORDS_CTE + """
SELECT batch_start, 'Numero total de palavras' AS label, total FROM (
    SELECT batch_start, (sum(coalesce(n, 0)) OVER (ORDER BY batch_start))::BIGINT AS total
    FROM (SELECT DISTINCT batch_start FROM lines)
    LEFT JOIN (SELECT batch_start, count(*) AS n FROM words GROUP BY 1) USING (batch_start))
WHERE total > 0
"""

SEEDED_COUNTS_SQL = WORDS_CTE + """
SELECT word, sum(count)::BIGINT AS count FROM (
    SELECT word, coalesce(count, 0) AS count FROM seed_counts WHERE word IS NOT NULL
    UNION ALL SELECT word, count FROM counts)
GROUP BY word
"""

LINE_VOCABULARY_GROWTH_SQL = WORDS_CTE + """
, firsts AS (SELECT word, min(batch_start) AS batch_start FROM words GROUP BY word),
new AS (SELECT batch_start, count(*) AS n FROM firsts GROUP BY 1)
SELECT batch_start, coalesce(n, 0)::BIGINT AS new_words,
       (sum(coalesce(n, 0)) OVER (ORDER BY batch_start))::BIGINT AS known_words
FROM (SELECT DISTINCT batch_start FROM lines) LEFT JOIN new USING (batch_start)
"""

SEED_COVERAGE_SQL = WORDS_CTE + """
SELECT s.word, s.seed_count, coalesce(c.count, 0)::BIGINT AS line_count
FROM (SELECT word, coalesce(sum(count), 0)::BIGINT AS seed_count FROM seed_counts WHERE word IS NOT NULL GROUP BY word) s
LEFT JOIN counts c USING (word)
"""
