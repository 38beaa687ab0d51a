"""Small summaries of each hour's words, stored so that any later question reads them alone.

A summary has a bounded size however many words its hour holds. Summaries of several hours
merge into one of the same size, so a report over any range of hours needs neither the words
nor their counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Theta sketches of 2^15 hashes estimate a set's size with a standard error of about 0.6%.
THETA_LG_ENTRIES = 15
# Frequent-item sketches that track 3,000 words use maps of 4,096 places and miscount a word by
# at most 3.5/4,096 of all words, well below 0.2%.
TRACKED_WORDS = 3000
DAY_HOURS = 24


def vocabulary_summaries(words: DataFrame, period: str = "hour_start") -> DataFrame:
    """``period, vocabulary``: a theta sketch of the distinct words of each period."""
    return words.groupBy(period).agg(F.theta_sketch_agg("word", THETA_LG_ENTRIES).alias("vocabulary"))


def vocabulary_changes(summaries: DataFrame, into: Column, step: Column, out: str) -> DataFrame:
    """``out, words, added, kept, gone``: each period's vocabulary beside that of the period before.

    ``into`` names the period of a summary, ``step`` the length of a period. All numbers are
    estimates; a period before without words counts as an empty vocabulary.
    """
    merged = summaries.groupBy(into.alias(out)).agg(F.theta_union_agg("vocabulary", THETA_LG_ENTRIES).alias("now"))
    before = merged.select((F.col(out) + step).alias(out), F.col("now").alias("before"))
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    return merged.join(before, out, "left").select(
        out, size("now").alias("words"),
        F.when(F.col("before").isNull(), size("now")).otherwise(size(F.theta_difference("now", "before"))).alias("added"),
        size(F.theta_intersection("now", "before")).alias("kept"), size(F.theta_difference("before", "now")).alias("gone"))


def frequent_word_summaries(words: DataFrame, period: str = "hour_start") -> DataFrame:
    """``period, frequent``: a sketch of the most frequent words of each period."""
    return words.groupBy(period).agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})").alias("frequent"))


def rolling_top_words(summaries: DataFrame, hours: int = DAY_HOURS, k: int = 10) -> DataFrame:
    """``window_end, rank, word, count``: the top words of the last ``hours`` hours, for each hour.

    ``summaries`` holds ``hour_start, frequent``; null words don't count. Every hour from the first
    to the last one ends a window, those without words too. Counts are estimates; ties go to the smaller word.
    """
    last = summaries.agg(F.max("hour_start").alias("last"))
    ends = F.explode(F.sequence(F.lit(1), F.lit(hours)))
    windows = (summaries.select("hour_start", "frequent", ends.alias("after"))
               .select(F.timestamp_micros(F.unix_micros("hour_start") + F.col("after") * 3_600_000_000).alias("window_end"), "frequent")
               .join(F.broadcast(last), F.expr("window_end <= last + INTERVAL 1 HOUR")))
    merged = windows.groupBy("window_end").agg(F.expr(f"approx_top_k_combine(frequent, {TRACKED_WORDS})").alias("frequent"))
    found = F.filter(F.expr(f"approx_top_k_estimate(frequent, {10 * k})"), lambda item: item["item"].isNotNull())
    order = F.transform(found, lambda item: F.struct((-item["count"]).alias("order"), item["item"].alias("word"), item["count"].alias("count")))
    top = merged.select("window_end", F.posexplode(F.slice(F.array_sort(order), 1, k)).alias("place", "top"))
    return top.select("window_end", (F.col("place") + 1).alias("rank"), "top.word", "top.count")
