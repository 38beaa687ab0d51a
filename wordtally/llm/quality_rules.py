"""Quality rules as a ledger: measure each document once, store one failure bit per rule.

Policies are sets of rules. Applying another policy, or asking what a policy would keep
without one of its rules, reads the stored bits and never the texts.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.texts import WORD, read_documents, text_function

MEASURES = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
            "n_repeat_words long, n_letter_words long, n_upper_words long")
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Rule name -> condition under which a document fails it. A rule's bit is its position
# here, so new rules go to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "few_letter_words": "2 * n_letter_words < n_words",
    "shouting": "2 * n_upper_words > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

# Versioned policies: a document is kept if it passes every rule named.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "standard": tuple(RULES),
}


def measure_text(text: str) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``.

    ``n_repeat_words`` counts words that lie in a window of five words found twice or
    more in the text. ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    words = WORD.findall(text)
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    counts = Counter(windows)
    if len(counts) < len(windows):
        end = 0  # words before this position are counted
        for start, window in enumerate(windows):
            if counts[window] > 1:
                repeated += start + WINDOW - max(end, start)
                end = start + WINDOW
    lines = [line for line in text.split("\n") if WORD.search(line)]
    letters = [word for word in words if any(map(str.isalpha, word))]
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated, len(letters),
            sum(len(word) > 1 and word.isupper() for word in letters))


def _bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(map(_bit, rules))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without their text, plus every measure and the bitmask ``failures``.

    A null text is measured as an empty one. New columns replace old ones of the same name.
    """
    measured = docs.withColumn("_measures", text_function(lambda: measure_text, MEASURES)(text))
    names = [field.split()[0] for field in MEASURES.split(", ")]
    measured = measured.drop(text).withColumns({name: F.col(f"_measures.{name}") for name in names})
    bits = [F.when(F.expr(condition), F.lit(_bit(rule))).otherwise(F.lit(0)).cast("long")
            for rule, condition in RULES.items()]
    return measured.drop("_measures").withColumn("failures", reduce(Column.bitwiseOR, bits))


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """``rule, kept, kept_without, failed_alone`` for each rule of a policy.

    ``kept`` counts documents under the whole policy, ``kept_without`` those under the
    policy less this rule, and ``failed_alone`` those that only this rule rejects. The
    ledger is first reduced to one row per distinct bitmask.
    """
    masks = entries.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(_bit(rule)).cast("long").alias("bit"))
                      for rule in POLICIES[policy]])
    failed = F.col("failures").bitwiseAND(F.lit(policy_mask(POLICIES[policy])))
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return (masks.select("n", failed.alias("failed"), F.inline(rules))
            .groupBy("rule")
            .agg(count(F.col("failed") == 0).alias("kept"),
                 count(F.col("failed").isin(0) | (F.col("failed") == F.col("bit"))).alias("kept_without"),
                 count(F.col("failed") == F.col("bit")).alias("failed_alone")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, failure bits and verdicts of every document.

    ``base_failed`` applies the policy ``base``, ``kept`` the policy ``standard``, which
    includes it.
    """
    entries = ledger(read_documents(spark, data_dir).select("doc_id", "text"))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          "n_repeat_words", (~passes("base")).alias("base_failed"),
                          passes("standard").alias("kept"), "failures")
