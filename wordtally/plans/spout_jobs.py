"""Batch jobs over stored spout emissions (table ``spout_tuples``) and seed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators import audit, spout
from wordtally.operators.counts import weighted_word_counts
from wordtally.operators.partitioning import word_placement
from wordtally.operators.running import progress_milestones, running_count_per_record, time_segment
from wordtally.session import table_path
from wordtally.sources.seed import read_seed
from wordtally.sources.spout import read_spout_table

TABLE = "spout_tuples"


def _tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spout_table(spark, table_path(data_dir, TABLE))


def _weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return spout.assign_weight(spout.first_emissions(_tuples(spark, data_dir)))


def spout_cycle_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, word``: the cycle's word for each distinct emission number."""
    return spout.cycle_words(_tuples(spark, data_dir))


def cycle_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, word, expected`` where the first emission differs from the cycle."""
    return spout.cycle_mismatches(spout.first_emissions(_tuples(spark, data_dir)))


def tuple_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emission numbers emitted more than once, with first and last emission times."""
    return spout.tuple_replays(_tuples(spark, data_dir))


def weighted_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, word, weight`` for each distinct emission number."""
    return _weighted(spark, data_dir).select("seq", "word", "weight")


def weighted_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count``: each word's final weighted count."""
    return weighted_word_counts(_weighted(spark, data_dir))


def shard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``shard, total, tuples`` for shards by word length modulo 2."""
    return spout.shard_totals(_weighted(spark, data_dir))


def spout_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, part, tuples``: the one of two hash partitions holding each word."""
    return word_placement(spout.first_emissions(_tuples(spark, data_dir)), n=2)


def spout_counts_as_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row running weighted counts in emission-time order, replays counted again.

    A word's rows are ordered ten minutes at a time, each in a task of its own.
    """
    weighted = spout.assign_weight(_tuples(spark, data_dir))
    counted = running_count_per_record(weighted, order=("emitted_at", "seq"),
                                       segment=time_segment("emitted_at", 600))
    return counted.select("seq", "emitted_at", "word", "count")


def seed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed words listed more than once or with a NULL, zero or negative count."""
    return audit.seed_problems(read_seed(spark, table_path(data_dir, "seed_counts")))


def engine_hash_milestones(spark: SparkSession, data_dir: str, every: int = 1000) -> DataFrame:
    """Milestones per counting task when tasks get words by Spark's hash partitioning."""
    keyed = _weighted(spark, data_dir).select("seq", spout.hash_shard("word").alias("shard"), "weight")
    return progress_milestones(keyed, every=every)




def spout_seq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row about the emission numbers: ``rows, seqs, min_seq, max_seq, missing,
    replayed`` - rows read, distinct seqs, their range, seqs absent from the range, and
    seqs emitted more than once. The spout's counterpart of the offset summary."""
    per_seq = _tuples(spark, data_dir).groupBy("seq").agg(F.count(F.lit(1)).alias("_copies"))
    summary = per_seq.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("seqs"),
        F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"),
        F.count_if(F.col("_copies") > 1).cast("bigint").alias("replayed"))
    missing = F.coalesce(F.col("max_seq") - F.col("min_seq") + 1 - F.col("seqs"), F.lit(0))
    return summary.select("rows", "seqs", "min_seq", "max_seq", missing.cast("bigint").alias("missing"),
                          "replayed")


# ---- DuckDB SQL stating what each job above returns, used by the tests --------------

# First emission of each seq (earliest time, then smallest word, NULL last) and its weight.
_FIRST_CTE = """
WITH firsts AS (
    SELECT seq, word, emitted_at FROM (
        SELECT *, row_number() OVER (PARTITION BY seq ORDER BY emitted_at, word NULLS LAST) AS r
        FROM spout_tuples) WHERE r = 1
),
weighted AS (
    SELECT seq, word, (CASE WHEN word = 'dog' THEN 10 ELSE 1 END)::BIGINT AS weight,
           (coalesce(length(word), 0) % 2)::INTEGER AS shard
    FROM firsts
)
"""

SPOUT_CYCLE_WORDS_SQL = """
SELECT seq, ['dog', 'cat', 'zebra', 'elephant'][(seq % 4) + 1] AS word FROM (SELECT DISTINCT seq FROM spout_tuples)
"""

CYCLE_MISMATCHES_SQL = _FIRST_CTE + """
SELECT seq, word, expected FROM (
    SELECT seq, word, ['dog', 'cat', 'zebra', 'elephant'][(seq % 4) + 1] AS expected FROM firsts)
WHERE word IS DISTINCT FROM expected
"""

TUPLE_REPLAYS_SQL = """
SELECT seq, (array_agg(word ORDER BY emitted_at, word NULLS LAST))[1] AS word, count(*)::BIGINT AS copies,
       min(emitted_at) AS first_at, max(emitted_at) AS last_at,
       (count(DISTINCT word) + (count(*) > count(word))::INTEGER) = 1 AS same_word
FROM spout_tuples GROUP BY seq HAVING count(*) > 1
"""

WEIGHTED_TUPLES_SQL = _FIRST_CTE + "SELECT seq, word, weight FROM weighted"

WEIGHTED_WORD_TOTALS_SQL = _FIRST_CTE + "SELECT word, sum(weight)::BIGINT AS count FROM weighted GROUP BY word"

SHARD_TOTALS_SQL = _FIRST_CTE + """
SELECT shard, sum(weight)::BIGINT AS total, count(DISTINCT seq)::BIGINT AS tuples FROM weighted GROUP BY shard
"""

SPOUT_COUNTS_AS_RECEIVED_SQL = """
SELECT seq, emitted_at, word,
       (sum(CASE WHEN word = 'dog' THEN 10 ELSE 1 END) OVER (
            PARTITION BY word ORDER BY emitted_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS count
FROM spout_tuples
"""

SPOUT_RUNNING_COUNTS_SQL = _FIRST_CTE + """
SELECT seq, word, (sum(weight) OVER (PARTITION BY word ORDER BY seq))::BIGINT AS count FROM weighted
"""

SPOUT_MILESTONES_SQL = _FIRST_CTE + """
SELECT shard, seq, total FROM (
    SELECT shard, seq, (sum(weight) OVER (PARTITION BY shard ORDER BY seq))::BIGINT AS total FROM weighted)
WHERE total > 0 AND total % 1000 = 0
"""

SEED_VALIDATION_SQL = """
SELECT word, count(*)::BIGINT AS rows, count(DISTINCT count)::BIGINT AS counts,
       (count(*) FILTER (count IS NULL))::BIGINT AS nulls,
       (count(*) FILTER (count <= 0))::BIGINT AS nonpositive
FROM seed_counts GROUP BY word
HAVING count(*) > 1 OR count(*) FILTER (count IS NULL) > 0 OR count(*) FILTER (count <= 0) > 0
"""

SPOUT_SEQ_SUMMARY_SQL = """
SELECT coalesce(sum(c), 0)::BIGINT AS rows, count(*)::BIGINT AS seqs, min(seq) AS min_seq, max(seq) AS max_seq,
       coalesce(max(seq) - min(seq) + 1 - count(*), 0)::BIGINT AS missing,
       (count(*) FILTER (c > 1))::BIGINT AS replayed
FROM (SELECT seq, count(*) AS c FROM spout_tuples GROUP BY seq)
"""
