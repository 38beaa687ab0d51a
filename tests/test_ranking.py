"""Top-k and full rankings against brute force."""

from collections import Counter

from wordtally.operators.counts import word_counts
from wordtally.operators.ranking import rank_all, top_words, top_words_per_group
from wordtally.operators.tokens import line_words
from wordtally.session import table_path
from wordtally.sources.lines import read_lines_table

from helpers import rows


def _python_counts(lines):
    return Counter(w.lower() for v in lines if v is not None for w in v.split(" ") if w != "")


def test_rank_all_matches_sorted_counts(spark, data_root):
    lines = read_lines_table(spark, table_path(f"{data_root}/sf0.001", "socket_lines"))
    counts = _python_counts([r.value for r in lines.collect()])
    want = [(i + 1, w, c) for i, (w, c) in enumerate(sorted(counts.items(), key=lambda t: (-t[1], t[0])))]
    got = rows(rank_all(word_counts(line_words(lines))).orderBy("rank"), order="keep")
    assert got == want


def test_top_words_ties_by_word(spark):
    df = spark.createDataFrame([("l k j i h g f e d c b a",)], "value string")
    got = rows(top_words(word_counts(line_words(df))), order="keep")
    assert [r[1] for r in sorted(got)] == list("abcdefghij")


def test_top_words_per_group(spark):
    data = [("g1", "x", 3), ("g1", "y", 3), ("g1", "z", 1), ("g2", "x", 5)]
    df = spark.createDataFrame(data, "g string, word string, count bigint")
    got = rows(top_words_per_group(df, "g", k=2))
    assert got == [("g1", 1, "x", 3), ("g1", 2, "y", 3), ("g2", 1, "x", 5)]
