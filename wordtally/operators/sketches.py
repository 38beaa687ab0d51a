"""Bounded-memory estimates: vocabulary size and heavy-hitter words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.operators.counts import word_counts

# HyperLogLog sketch size: 2^16 buckets give a relative standard error near 0.4%,
# so a 2% bound lies about five standard errors away.
DISTINCT_LG_BUCKETS = 16


def approx_distinct_words(words: DataFrame, col: str = "word", lg_buckets: int = DISTINCT_LG_BUCKETS,
                          out: str = "distinct_words") -> DataFrame:
    """One row: an estimate of the number of distinct words, from HyperLogLog sketches.

    Each task builds a sketch of fixed size (2^lg_buckets buckets) and only sketches
    are merged, so memory does not grow with the data. 0 for no words.

    Spark's DataSketches aggregate keeps its sketch as an object; the HyperLogLog++
    of ``approx_count_distinct`` at this precision copies a 2^16-register buffer and
    was about ten times slower here.
    """
    sketch = F.hll_sketch_agg(F.col(col), lg_buckets)
    return words.agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias(out))


def heavy_hitters(words: DataFrame, share: float = 0.01, col: str = "word") -> DataFrame:
    """``word, count`` for words holding at least ``share`` of all occurrences.

    Counts are combined map-side, so the shuffle carries one partial count per word and
    task; the threshold is a one-row total applied to the aggregated counts. Reported
    counts are exact, which is within any stated error.
    """
    counts = word_counts(words, col)
    total = counts.agg(F.sum("count").alias("_n"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("count") >= F.lit(share) * F.col("_n"))
            .select("word", F.col("count").cast("double").alias("count")))
