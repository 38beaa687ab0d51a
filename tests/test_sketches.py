"""Estimates stay within their stated error."""

from wordtally.plans import line_jobs


def test_approx_distinct_within_two_percent(spark, data_root):
    exact = line_jobs.distinct_line_words(spark, f"{data_root}/sf0.01").first()[0]
    estimate = line_jobs.approx_distinct_line_words(spark, f"{data_root}/sf0.01").first()[0]
    assert abs(estimate - exact) <= 0.02 * exact


def test_approx_distinct_of_nothing_is_zero(spark):
    from wordtally.operators.sketches import approx_distinct_words
    empty = spark.createDataFrame([], "word string")
    assert approx_distinct_words(empty).first()[0] == 0.0
