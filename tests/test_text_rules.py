"""Tokenizing, decoding and metric rules on small hand-made inputs."""

from pyspark.sql import functions as F

from wordtally.functions.text import batch_start, utf8_ok
from wordtally.operators import metrics, tokens
from wordtally.operators.counts import word_counts

from helpers import rows

# Messages of three batches, made up for the test; the tokens and metrics follow from
# the word rules.
THREE_BATCH_MESSAGES = ["Spark spark stream", "pipeline  Programming", "river, spark ", "", None, "a\tb\nc"]


def messages(spark):
    return spark.createDataFrame([(v,) for v in THREE_BATCH_MESSAGES], "value string")


def test_tokens_keep_empty_pieces_and_case(spark):
    toks = tokens.tokenize(messages(spark))
    counts = dict(rows(word_counts(toks)))
    assert counts[""] == 3 and counts["spark"] == 2 and counts["Spark"] == 1
    assert counts["a\tb\nc"] == 1 and counts["river,"] == 1
    assert sum(counts.values()) == 11


def test_metrics_of_messages(spark):
    toks = tokens.tokenize(messages(spark))
    assert rows(metrics.total_words(toks)) == [(11,)]
    assert rows(metrics.count_by_initial(toks)) == [("2", "4", "1")]
    assert rows(metrics.count_by_initial(toks, letters=("P", "pr"))) == [("0", "0")]
    assert rows(metrics.count_by_length(toks)) == [("2", "1", "1")]


def test_positions_start_at_zero(spark):
    df = spark.createDataFrame([(1, 0, " a  b")], "partition int, offset bigint, value string")
    got = rows(tokens.tokenize_with_position(df))
    assert got == [(1, 0, 0, ""), (1, 0, 1, "a"), (1, 0, 2, ""), (1, 0, 3, "b")]


def test_unicode_lower_and_length(spark):
    words = ["ẞÉ", "\U0001F600", "é", "İx", "ΟΔΟΣ"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = df.select(F.lower("word"), F.length("word")).collect()
    assert [tuple(r) for r in got] == [("ßé", 2), ("\U0001F600", 1), ("é", 2),
                                       ("i̇x", 2), ("οδος", 4)]


def test_line_words_lower_after_split(spark):
    # Lower-casing each word equals Python's full case mapping, also for final sigma
    # before a space and dotted capital I.
    lines = ["ΟΔΟΣ ΑΒ  İzmora\tX", " CAT dog ", "", "   "]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = sorted(r.word for r in tokens.line_words(df).collect())
    want = sorted(w.lower() for v in lines for w in v.split(" ") if w != "")
    assert got == want


def test_utf8_validity(spark):
    # Byte strings made up for the test: overlong, surrogate and cut sequences are invalid.
    values = [b"ok", b"\xc3\x28", b"\xc0\xaf", b"\xed\xa0\x80", b"\xe2\x82", b"", None,
              "ẞ😀".encode()]
    df = spark.createDataFrame([(bytearray(v) if v is not None else None,) for v in values], "b binary")
    got = [r[0] for r in df.select(utf8_ok("b")).collect()]
    assert got == [True, False, False, False, False, True, True, True]


def test_batch_start_is_utc_five_seconds(spark):
    df = spark.sql("SELECT TIMESTAMP'2026-05-04 00:00:09.999999' AS ts")
    assert df.select(batch_start("ts").cast("string")).first()[0] == "2026-05-04 00:00:05"
