"""The quality ledger against a plain recount, and policies read from its bits."""

import re

from wordtally.llm.quality_rules import POLICIES, RULES, ablations, ledger, measure_text, passes


def recount(text):
    """Words, repeated words by marking each window's positions, and repeated lines."""
    words = re.findall(r"[^ \t\n\v\f\r]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    marked = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(marked), repeated


TEXTS = ["", " \n\t ", "one", "a b c d e a b c d e f", "x " * 40, "same line\nsame line\n\nsame line\r\n",
         "a b c d e f a b c d e g h i a b c d e", "no break é 中 #*$", "1 2 3 4 5 6\n" * 3]


def test_measures_match_a_recount():
    for text in TEXTS:
        n_words, chars, _, _, dup_lines, repeated, _, _ = measure_text(text)
        assert (n_words, chars, repeated, dup_lines) == recount(text), text


def test_ledger_keeps_rows_and_replaces_clashing_columns(spark):
    rows = [(1, "word " * 12, "x"), (1, "word " * 12, "x"), (2, None, "y"), (None, "ten good words stand here for all of us today", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, failures string")
    found = ledger(docs).withColumn("kept", passes("standard")).collect()
    assert len(found) == 4 and "text" not in found[0].asDict()
    assert [row.kept for row in found] == [False, False, False, True]
    assert found[2].n_words == 0 and found[2].failures & 1
    assert ledger(docs.limit(0)).count() == 0


def test_ablations_recount_the_policy(spark):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string")
    entries = ledger(docs)
    bits = [row.failures for row in entries.collect()]
    position = {rule: i for i, rule in enumerate(RULES)}
    for row in ablations(entries, "standard").collect():
        others = [position[rule] for rule in POLICIES["standard"] if rule != row.rule]
        assert row.kept == bits.count(0)
        assert row.kept_without == sum(not any(b >> i & 1 for i in others) for b in bits)
        assert row.failed_alone == row.kept_without - row.kept
