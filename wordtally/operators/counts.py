"""Word counts: per word, per batch, weighted, distinct, and their totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOTAL_LABEL = "Numero total de palavras"


def word_counts(words: DataFrame, col: str = "word") -> DataFrame:
    """``word, count``: occurrences of each token, case-sensitive.

    Spark combines map-side before the shuffle on ``word``, so a hot word costs one
    partial row per task, not one row per occurrence.
    """
    return words.groupBy(F.col(col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def batch_word_counts(words: DataFrame, batch_col: str = "batch_start",
                      col: str = "word") -> DataFrame:
    """``batch, word, count``: occurrences within each batch, not carried across batches."""
    return (words.groupBy(batch_col, F.col(col).alias("word"))
            .agg(F.count(F.lit(1)).alias("count")))


def weighted_word_counts(weighted: DataFrame, col: str = "word",
                         weight: str = "weight") -> DataFrame:
    """``word, count``: the sum of each word's weights; NULL is a word of its own."""
    return (weighted.groupBy(F.col(col).alias("word"))
            .agg(F.sum(weight).cast("bigint").alias("count")))


def total_from_counts(counts: DataFrame, label: str = TOTAL_LABEL) -> DataFrame:
    """``label, total``: occurrences summed over all words; no row when there are none."""
    return (counts.groupBy(F.lit(label).alias("label"))
            .agg(F.sum("count").cast("bigint").alias("total")))


def distinct_words(words: DataFrame, col: str = "word", out: str = "distinct_words") -> DataFrame:
    """One row: the exact number of distinct values of ``col``; 0 when there are none.

    Planned as a partial aggregation on the word followed by a count, so no single
    task holds the vocabulary.
    """
    return words.agg(F.count_distinct(col).cast("bigint").alias(out))
