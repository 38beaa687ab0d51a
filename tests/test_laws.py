"""Laws that tie the jobs together, checked on tables with dirty rows."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordtally.operators.tokens import line_words
from wordtally.plans import line_jobs, spout_jobs, stream_jobs, topic_jobs

from helpers import rows


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.001")
    return folder


def test_histograms_sum_to_token_total(spark, odd):
    total = topic_jobs.message_token_total(spark, odd).first()[0]
    assert topic_jobs.initial_letter_histogram(spark, odd).agg(F.sum("count")).first()[0] == total
    assert topic_jobs.token_length_histogram(spark, odd).agg(F.sum("count")).first()[0] == total
    stats = topic_jobs.message_stats_per_hour(spark, odd).agg(F.sum("total")).first()[0]
    assert stats == total


def test_running_line_counts_sum_to_line_total(spark, odd):
    total = line_jobs.line_word_total(spark, odd).first()["total"]
    counts = stream_jobs.line_word_counts(spark, odd)
    assert counts.agg(F.sum("count")).first()[0] == total


def test_last_running_count_is_weighted_total(spark, odd):
    running = spout_jobs.spout_counts_as_received(spark, odd)
    last = dict(rows(running.groupBy("word").agg(F.max("count"))))
    weights = spout_jobs.spout_counts_as_received(spark, odd).select("word").withColumn(
        "w", F.when(F.col("word") == "dog", 10).otherwise(1))
    assert last == dict(rows(weights.groupBy("word").agg(F.sum("w"))))
    per_seq = dict(rows(stream_jobs.spout_running_counts_stream(spark, odd).groupBy("word").agg(F.max("count"))))
    assert per_seq == dict(rows(spout_jobs.weighted_word_totals(spark, odd)))


def test_placement_covers_every_seq_once(spark, odd):
    seqs = spout_jobs.spout_cycle_words(spark, odd).count()
    assert spout_jobs.spout_partitioning(spark, odd).agg(F.sum("tuples")).first()[0] == seqs


def test_published_messages_decode_to_word_counts(spark, odd):
    published = line_jobs.word_publish(spark, odd).select(F.col("value").cast("string").alias("word"))
    decoded = dict(rows(published.groupBy("word").count()))
    counted = dict(rows(line_jobs.ranked_line_words(spark, odd).select("word", "count")))
    assert decoded == counted


# Lines made up for the test from characters that matter to the word rules: spaces,
# tabs, CR, a no-break space, letters with special lower-case forms, and punctuation.
LINE_CHARS = st.sampled_from(list("aB ΣΑΟ İẞÉ\t\r .,é😀") + ["é"])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(LINE_CHARS, max_size=12).map("".join), min_size=1, max_size=6))
def test_line_words_follow_python_split_and_lower(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = sorted(r.word for r in line_words(df).collect())
    want = sorted(w.lower() for v in lines for w in v.split(" ") if w != "")
    assert got == want
