"""Tokenizing: message tokens with positions, and lower-cased line words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import code_points, initial, split_tokens


def tokenize(df: DataFrame, text: str = "value", out: str = "word",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per U+0020-separated token, empty tokens and case kept; NULL text gives none."""
    return df.select(*keep, F.explode(split_tokens(text)).alias(out))


def tokenize_with_position(df: DataFrame, text: str = "value",
                           keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Tokens with their 0-based position in the text: ``*keep, pos, token``."""
    return df.select(*keep, F.posexplode(split_tokens(text)).alias("pos", "token"))


def drop_empty_words(words: DataFrame, col: str = "word") -> DataFrame:
    """Remove empty tokens."""
    return words.where(F.col(col) != "")


def lowercase_words(words: DataFrame, col: str = "word") -> DataFrame:
    """Lower-case each token with Unicode full case mapping."""
    return words.withColumn(col, F.lower(col))


def line_words(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lower-cased, non-empty words of each line, one row per occurrence: ``*keep, word``.

    Empty pieces are dropped before lower-casing, which cannot empty a word.
    """
    words = tokenize(lines, text, "word", keep)
    return lowercase_words(drop_empty_words(words))


def filter_by_initial(tokens: DataFrame, letter: str = "p", col: str = "token") -> DataFrame:
    """Tokens whose lower-cased first character equals ``letter``.

    The argument is compared as given, so ``"P"`` or ``"pr"`` match nothing, and the
    empty token never matches.
    """
    return tokens.where(initial(col) == F.lit(letter))


def filter_by_length(tokens: DataFrame, n: int = 11, col: str = "token") -> DataFrame:
    """Tokens of exactly ``n`` code points."""
    return tokens.where(code_points(col) == F.lit(n))
