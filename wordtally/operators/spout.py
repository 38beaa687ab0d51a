"""Spout tuples: first emissions, weights, shards, cycle checks and replays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.sources.spout import CYCLE_WORDS, cycle_word

# Increment of each word in the weighted count; every other word, NULL included, adds 1.
DEFAULT_WEIGHTS = {"dog": 10}


def _first_key() -> Column:
    """Sort key of an emission: earliest time, then smallest word, NULL last."""
    return F.struct(F.col("emitted_at"), F.col("word").isNull(), F.col("word"))


def first_emissions(tuples: DataFrame) -> DataFrame:
    """One row per ``seq``: the word and time of its earliest emission; replays dropped.

    An aggregation on ``seq``: map-side partial minimums, then a shuffle on a key that
    is nearly unique, so no task gets more than its share.
    """
    first = tuples.groupBy("seq").agg(F.min(_first_key()).alias("_first"))
    return first.select("seq", F.col("_first.word").alias("word"),
                        F.col("_first.emitted_at").alias("emitted_at"))


def weight_of(word: Column | str, weights: dict[str, int] | None = None, default: int = 1) -> Column:
    """Increment of a word: compared exactly, so ``Dog`` and ``dog `` weigh ``default``."""
    word = F.col(word) if isinstance(word, str) else word
    expr = F.lit(default)
    for w, v in (weights if weights is not None else DEFAULT_WEIGHTS).items():
        expr = F.when(word == F.lit(w), F.lit(v)).otherwise(expr)
    return expr.cast("bigint")


def assign_weight(tuples: DataFrame, weights: dict[str, int] | None = None,
                  default: int = 1) -> DataFrame:
    """Add ``weight``: 10 for ``dog``, 1 for anything else."""
    return tuples.withColumn("weight", weight_of("word", weights, default))


def length_shard(word: Column | str = "word", n: int = 2) -> Column:
    """Shard of a word: its length in code points modulo ``n``; NULL goes to shard 0."""
    word = F.col(word) if isinstance(word, str) else word
    return F.coalesce(F.pmod(F.length(word), F.lit(n)), F.lit(0)).cast("int")


def hash_shard(word: Column | str = "word", n: int = 2) -> Column:
    """The task Spark's hash partitioning sends a word to: ``pmod(hash(word), n)``."""
    word = F.col(word) if isinstance(word, str) else word
    return F.pmod(F.hash(word), F.lit(n)).cast("int")


def shard_totals(weighted: DataFrame, shard: Column | None = None) -> DataFrame:
    """``shard, total, tuples``: weight sum and tuple count of each shard."""
    shard = shard if shard is not None else length_shard()
    return (weighted.groupBy(shard.alias("shard"))
            .agg(F.sum("weight").cast("bigint").alias("total"),
                 F.count_distinct("seq").cast("bigint").alias("tuples")))


def cycle_words(seqs: DataFrame, words: tuple[str, ...] = CYCLE_WORDS) -> DataFrame:
    """``seq, word`` for each distinct emission number, from the word cycle."""
    return seqs.select("seq").distinct().select("seq", cycle_word("seq", words).alias("word"))


def cycle_mismatches(first: DataFrame, words: tuple[str, ...] = CYCLE_WORDS) -> DataFrame:
    """``seq, word, expected`` where the emitted word is not the cycle's; NULL always differs."""
    expected = cycle_word("seq", words)
    return (first.select("seq", "word", expected.alias("expected"))
            .where(~F.col("word").eqNullSafe(F.col("expected"))))


def tuple_replays(tuples: DataFrame) -> DataFrame:
    """``seq, word, copies, first_at, last_at, same_word`` for seqs emitted more than once."""
    nulls = F.count_if(F.col("word").isNull())
    copies = F.count(F.lit(1))
    same = (nulls == copies) | ((nulls == 0) & (F.min("word") == F.max("word")))
    grouped = tuples.groupBy("seq").agg(
        F.min(_first_key()).alias("_first"), copies.alias("copies"),
        F.min("emitted_at").alias("first_at"), F.max("emitted_at").alias("last_at"),
        same.alias("same_word"))
    return (grouped.where(F.col("copies") > 1)
            .select("seq", F.col("_first.word").alias("word"), "copies", "first_at", "last_at",
                    "same_word"))
