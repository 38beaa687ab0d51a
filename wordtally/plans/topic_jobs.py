"""Batch jobs over the stored records of the message topic (table ``word_messages``).

Every job reads the whole table; filters on the topic reach the Parquet scan and only
the columns a job uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import hour_start
from wordtally.operators import audit, metrics, records, sketches, tokens
from wordtally.operators.counts import batch_word_counts, distinct_words, word_counts
from wordtally.operators.ranking import top_words, top_words_per_group
from wordtally.operators.upsert import append_new_keys
from wordtally.session import new_run_folder, table_path
from wordtally.sources.topic import WORD_TOPIC, read_topic_table, topic_file_stream
from wordtally.streaming.topic import TopicLandingJob

TABLE = "word_messages"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_table(spark, table_path(data_dir, TABLE))


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.decoded_messages(_messages(spark, data_dir))


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every clean word-topic record: ``word``."""
    return tokens.tokenize(_decoded(spark, data_dir).select("value"))


def read_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of topic word-topic with the source's seven columns, each record once.

    The stored records are read as a stream by a landing job that drops any record it has
    landed already, so a restart on its folder adds nothing twice.
    """
    job = TopicLandingJob(spark, new_run_folder(spark, "topic_landing"))
    job.run(topic_file_stream(spark, table_path(data_dir, TABLE)))
    return job.landed()


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``partition, offset, key, value`` with key and value decoded from UTF-8.

    Records that are not UTF-8 are written to a quarantine table of this run instead.
    """
    quarantine = new_run_folder(spark, "quarantine") + "/records"
    return records.decode_with_quarantine(_messages(spark, data_dir), quarantine)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-topic records whose key or value is not well-formed UTF-8, bytes unchanged,
    written to a quarantine table and read back from it."""
    quarantine = new_run_folder(spark, "quarantine") + "/records"
    records.quarantined_records(_messages(spark, data_dir)).write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``partition, offset, pos, token`` for every token of every clean record."""
    return tokens.tokenize_with_position(_decoded(spark, data_dir))


def tokens_by_initial(spark: SparkSession, data_dir: str, letter: str = "p") -> DataFrame:
    """Tokens whose lower-cased first character is ``letter``, with their position."""
    return tokens.filter_by_initial(message_tokens(spark, data_dir), letter)


def tokens_by_length(spark: SparkSession, data_dir: str, n: int = 11) -> DataFrame:
    """Tokens of exactly ``n`` code points, with their position."""
    return tokens.filter_by_length(message_tokens(spark, data_dir), n)


def message_token_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``count``: all tokens, empty ones included."""
    return metrics.total_words(_tokens(spark, data_dir))


def message_initial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``p, s, r``: tokens by lower-cased first character, as text."""
    return metrics.count_by_initial(_tokens(spark, data_dir))


def message_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``six, eight, eleven``: tokens by length in code points, as text."""
    return metrics.count_by_length(_tokens(spark, data_dir))


def top_message_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``rank, word, count`` of the ``k`` most frequent tokens, case-sensitive."""
    return top_words(word_counts(_tokens(spark, data_dir)), k)


def initial_letter_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``initial, count`` for every lower-cased first character."""
    return metrics.initial_histogram(_tokens(spark, data_dir))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``length, count`` for every token length."""
    return metrics.length_histogram(_tokens(spark, data_dir))


def distinct_message_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``distinct_tokens``: distinct tokens, the empty token counting as one.

    Copies of a record add no new token, so the records are not de-duplicated first.
    """
    messages = _messages(spark, data_dir)
    delivered = messages.where(F.col("topic") == WORD_TOPIC).where(records.is_clean())
    toks = tokens.tokenize(delivered.select(F.col("value").cast("string").alias("value")))
    return distinct_words(toks, out="distinct_tokens")


def approx_top_message_words(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """``word, count`` of tokens holding at least ``share`` of all tokens."""
    return sketches.heavy_hitters(_tokens(spark, data_dir), share)


def message_stats_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven token metrics per hour of record creation time.

    ``explode_outer`` keeps a record without tokens as one NULL token, so an hour whose
    records hold no token still has its row with zero counts.
    """
    decoded = records.clean_records(_messages(spark, data_dir)).select(
        hour_start("timestamp").alias("hour_start"), F.col("value").cast("string").alias("value"))
    toks = decoded.select("hour_start", F.explode_outer(F.split("value", " ", -1)).alias("word"))
    return toks.groupBy("hour_start").agg(*metrics.token_metric_columns("word"))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic, partition, offset, copies`` of records delivered more than once."""
    return audit.redelivered(_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-topic records created before a record with a lower offset in their partition."""
    return audit.late_records(_messages(spark, data_dir).where(F.col("topic") == WORD_TOPIC))


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: rows, records, offset range and missing offsets."""
    return audit.partition_offset_summary(_messages(spark, data_dir))


def land_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land word-topic records in a stored table keyed by (partition, offset).

    The records are loaded twice - the second load is a rerun of the first - and the
    table read back after both; the rerun adds nothing.
    """
    table = new_run_folder(spark, "landed_topic") + "/records"
    landed = _messages(spark, data_dir).where(F.col("topic") == WORD_TOPIC).select(
        "partition", "offset", "key", "value", "timestamp")
    for _ in range(2):
        stored = append_new_keys(spark, landed, table, ["partition", "offset"], range_key="offset")
    return stored



def top_message_words_per_hour(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``hour_start, rank, word, count``: the ``k`` most frequent tokens of each hour of
    record creation time, case-sensitive, the empty token included."""
    decoded = records.clean_records(_messages(spark, data_dir)).select(
        hour_start("timestamp").alias("hour_start"), F.col("value").cast("string").alias("value"))
    counts = batch_word_counts(tokens.tokenize(decoded, keep=("hour_start",)), "hour_start")
    return top_words_per_group(counts, "hour_start", k)


def producer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer key of the word topic (NULL for keyless records): records, tokens,
    and the first and last creation time.

    Token counts come from the split array of each record, so records are not exploded.
    """
    recs = records.clean_records(_messages(spark, data_dir)).select(
        F.col("key").cast("string").alias("key"), "timestamp",
        F.coalesce(F.size(F.split(F.col("value").cast("string"), " ", -1)), F.lit(0)).alias("_tokens"))
    return recs.groupBy("key").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.sum("_tokens").cast("bigint").alias("tokens"),
        F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))


# ---- DuckDB SQL stating what each job above returns, used by the tests --------------

# Clean word-topic records once per (partition, offset), and their tokens with positions.
_TOKENS_CTE = """
WITH recs AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value, "timestamp"
    FROM word_messages
    WHERE topic = 'word-topic'
      AND (key IS NULL OR try(decode(key)) IS NOT NULL)
      AND (value IS NULL OR try(decode(value)) IS NOT NULL)
),
decoded AS (
    SELECT partition, "offset", decode(key) AS key, decode(value) AS value, "timestamp" FROM recs
),
toks AS (
    SELECT partition, "offset", unnest(range(len(parts)))::INTEGER AS pos, unnest(parts) AS token
    FROM (SELECT partition, "offset", string_split(value, ' ') AS parts FROM decoded WHERE value IS NOT NULL)
)
"""

# Lower-casing of a first character with Unicode full case mapping for dotted capital I.
_INITIAL = "lower(replace(left(token, 1), 'İ', 'i' || chr(775)))"

READ_TOPIC_MESSAGES_SQL = """
SELECT DISTINCT ON (partition, "offset") key, value, topic, partition, "offset", "timestamp", timestampType
FROM word_messages WHERE topic = 'word-topic'
"""

DECODE_MESSAGES_SQL = _TOKENS_CTE + 'SELECT partition, "offset", key, value FROM decoded'

MESSAGE_QUARANTINE_SQL = """
SELECT DISTINCT ON (partition, "offset") partition, "offset", value
FROM word_messages
WHERE topic = 'word-topic'
  AND ((key IS NOT NULL AND try(decode(key)) IS NULL) OR (value IS NOT NULL AND try(decode(value)) IS NULL))
"""

MESSAGE_TOKENS_SQL = _TOKENS_CTE + 'SELECT partition, "offset", pos, token FROM toks'

TOKENS_BY_INITIAL_SQL = _TOKENS_CTE + f"SELECT partition, \"offset\", pos, token FROM toks WHERE {_INITIAL} = 'p'"

TOKENS_BY_LENGTH_SQL = _TOKENS_CTE + 'SELECT partition, "offset", pos, token FROM toks WHERE length(token) = 11'

MESSAGE_TOKEN_TOTAL_SQL = _TOKENS_CTE + "SELECT count(*)::BIGINT AS count FROM toks"

MESSAGE_INITIAL_COUNTS_SQL = _TOKENS_CTE + f"""
SELECT (count(*) FILTER ({_INITIAL} = 'p'))::VARCHAR AS p,
       (count(*) FILTER ({_INITIAL} = 's'))::VARCHAR AS s,
       (count(*) FILTER ({_INITIAL} = 'r'))::VARCHAR AS r
FROM toks
"""

MESSAGE_LENGTH_COUNTS_SQL = _TOKENS_CTE + """
SELECT (count(*) FILTER (length(token) = 6))::VARCHAR AS six,
       (count(*) FILTER (length(token) = 8))::VARCHAR AS eight,
       (count(*) FILTER (length(token) = 11))::VARCHAR AS eleven
FROM toks
"""

MESSAGE_WORD_STATS_SQL = _TOKENS_CTE + f"""
SELECT count(*)::BIGINT AS total,
       (count(*) FILTER ({_INITIAL} = 'p'))::VARCHAR AS p,
       (count(*) FILTER ({_INITIAL} = 's'))::VARCHAR AS s,
       (count(*) FILTER ({_INITIAL} = 'r'))::VARCHAR AS r,
       (count(*) FILTER (length(token) = 6))::VARCHAR AS six,
       (count(*) FILTER (length(token) = 8))::VARCHAR AS eight,
       (count(*) FILTER (length(token) = 11))::VARCHAR AS eleven
FROM toks
"""

MESSAGE_WORD_COUNTS_SQL = _TOKENS_CTE + "SELECT token AS word, count(*)::BIGINT AS count FROM toks GROUP BY token"

TOP_MESSAGE_WORDS_SQL = _TOKENS_CTE + """
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count
FROM (SELECT token AS word, count(*)::BIGINT AS count FROM toks GROUP BY token)
ORDER BY count DESC, word LIMIT 10
"""

INITIAL_LETTER_HISTOGRAM_SQL = _TOKENS_CTE + f"""
SELECT {_INITIAL} AS initial, count(*)::BIGINT AS count FROM toks GROUP BY 1
"""

TOKEN_LENGTH_HISTOGRAM_SQL = _TOKENS_CTE + """
SELECT length(token)::INTEGER AS length, count(*)::BIGINT AS count FROM toks GROUP BY 1
"""

DISTINCT_MESSAGE_WORDS_SQL = _TOKENS_CTE + "SELECT count(DISTINCT token)::BIGINT AS distinct_tokens FROM toks"

HEAVY_MESSAGE_WORDS_SQL = _TOKENS_CTE + """
SELECT token AS word, count(*)::DOUBLE AS count FROM toks GROUP BY token
HAVING count(*) >= 0.01 * (SELECT count(*) FROM toks)
"""

MESSAGE_STATS_PER_HOUR_SQL = _TOKENS_CTE + f"""
, hours AS (
    SELECT DISTINCT make_timestamptz(epoch_us("timestamp") - epoch_us("timestamp") % 3600000000) AS hour_start,
           partition, "offset"
    FROM decoded
)
SELECT hour_start,
       count(token)::BIGINT AS total,
       (count(*) FILTER ({_INITIAL} = 'p'))::VARCHAR AS p,
       (count(*) FILTER ({_INITIAL} = 's'))::VARCHAR AS s,
       (count(*) FILTER ({_INITIAL} = 'r'))::VARCHAR AS r,
       (count(*) FILTER (length(token) = 6))::VARCHAR AS six,
       (count(*) FILTER (length(token) = 8))::VARCHAR AS eight,
       (count(*) FILTER (length(token) = 11))::VARCHAR AS eleven
FROM hours LEFT JOIN toks USING (partition, "offset")
GROUP BY hour_start
"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, partition, "offset", count(*)::BIGINT AS copies
FROM word_messages GROUP BY ALL HAVING count(*) > 1
"""

LATE_MESSAGES_SQL = """
WITH recs AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp"
    FROM word_messages WHERE topic = 'word-topic'
),
scan AS (
    SELECT *, max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM recs
)
SELECT partition, "offset", "timestamp", (epoch_us(latest_before) - epoch_us("timestamp"))::BIGINT AS lateness_us
FROM scan WHERE latest_before > "timestamp"
"""

PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, partition, count(*)::BIGINT AS rows_read, count(DISTINCT "offset")::BIGINT AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing
FROM word_messages GROUP BY topic, partition
"""

LANDED_TOPIC_MESSAGES_SQL = """
SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value, "timestamp"
FROM word_messages WHERE topic = 'word-topic'
"""

TOP_MESSAGE_WORDS_PER_HOUR_SQL = _TOKENS_CTE + """
, hourly AS (
    SELECT make_timestamptz(epoch_us(d."timestamp") - epoch_us(d."timestamp") % 3600000000) AS hour_start,
           token AS word, count(*)::BIGINT AS count
    FROM toks JOIN decoded d USING (partition, "offset") GROUP BY ALL
)
SELECT hour_start, rank::INTEGER AS rank, word, count FROM (
    SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY count DESC, word) AS rank FROM hourly)
WHERE rank <= 10
"""

PRODUCER_ACTIVITY_SQL = _TOKENS_CTE + """
SELECT key, count(*)::BIGINT AS records,
       sum(coalesce(len(string_split(value, ' ')), 0))::BIGINT AS tokens,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM decoded GROUP BY key
"""
