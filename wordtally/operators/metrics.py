"""Token metrics: totals, counts by initial letter and by length, and their histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import code_points, initial

INITIAL_LETTERS = ("p", "s", "r")
# Token lengths reported, with the column name each is reported under.
LENGTH_NAMES = {6: "six", 8: "eight", 11: "eleven"}


def label_count(count: Column, name: str) -> Column:
    """A count as a decimal string, named after its metric."""
    return count.cast("string").alias(name)


def initial_count(token: str, letter: str) -> Column:
    """Count of tokens whose lower-cased first character is ``letter``."""
    return F.count_if(initial(token) == F.lit(letter))


def length_count(token: str, n: int) -> Column:
    """Count of tokens of exactly ``n`` code points."""
    return F.count_if(code_points(token) == F.lit(n))


def total_words(tokens: DataFrame, col: str = "word") -> DataFrame:
    """One row ``count``: all tokens, empty ones included; 0 when there are none."""
    return tokens.agg(F.count(col).alias("count"))


def count_by_initial(tokens: DataFrame, col: str = "word",
                     letters: tuple[str, ...] = INITIAL_LETTERS) -> DataFrame:
    """One row with a string count per initial letter, all in one aggregation."""
    return tokens.agg(*[label_count(initial_count(col, c), c) for c in letters])


def count_by_length(tokens: DataFrame, col: str = "word",
                    lengths: dict[int, str] | None = None) -> DataFrame:
    """One row with a string count per token length, all in one aggregation."""
    lengths = lengths or LENGTH_NAMES
    return tokens.agg(*[label_count(length_count(col, n), name) for n, name in lengths.items()])


def token_metric_columns(col: str = "word") -> list[Column]:
    """The seven live metrics as aggregate columns: total, p, s, r, six, eight, eleven.

    ``count(col)`` skips the NULL token that ``explode_outer`` gives a record without
    tokens, so records without tokens still form their group.
    """
    return ([F.count(col).alias("total")]
            + [label_count(initial_count(col, c), c) for c in INITIAL_LETTERS]
            + [label_count(length_count(col, n), name) for n, name in LENGTH_NAMES.items()])


def token_metric_sums(col: str = "word") -> list[Column]:
    """The seven metrics as numeric partial sums, for adding batches together."""
    return ([F.count(col).alias("total")]
            + [initial_count(col, c).alias(c) for c in INITIAL_LETTERS]
            + [length_count(col, n).alias(name) for n, name in LENGTH_NAMES.items()])


def initial_histogram(tokens: DataFrame, col: str = "word") -> DataFrame:
    """``initial, count`` for every lower-cased first character that occurs ('' for empty)."""
    return tokens.groupBy(initial(col).alias("initial")).agg(F.count(F.lit(1)).alias("count"))


def length_histogram(tokens: DataFrame, col: str = "word") -> DataFrame:
    """``length, count`` for every token length in code points that occurs."""
    return (tokens.groupBy(code_points(col).cast("int").alias("length"))
            .agg(F.count(F.lit(1)).alias("count")))
