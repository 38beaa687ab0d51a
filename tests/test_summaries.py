"""Reports from hourly summaries against exact counts."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from wordtally.operators.summaries import frequent_word_summaries, rolling_top_words
from wordtally.plans import topic_jobs, trend_jobs
from wordtally.plans.summary_jobs import daily_vocabulary_changes, rolling_day_leaderboard

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_daily_vocabulary(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    tokens = topic_jobs.message_tokens(spark, folder).join(
        topic_jobs.read_topic_messages(spark, folder).selectExpr("partition", "offset", "date_trunc('day', timestamp) AS day"),
        ["partition", "offset"]).select("day", "token").distinct()
    days = defaultdict(set)
    for row in tokens.collect():
        days[row.day].add(row.token)
    found = {row.day_start: row[1:] for row in daily_vocabulary_changes(spark, folder).collect()}
    assert set(found) == set(days)
    for day, words in days.items():
        before = days.get(day - DAY, set())
        want = len(words), len(words - before), len(words & before), len(before - words)
        assert all(abs(a - b) <= 0.03 * len(words | before) for a, b in zip(found[day], want))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_rolling_day(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    hours = defaultdict(Counter)
    for row in trend_jobs.line_words_per_hour(spark, folder).collect():
        hours[row.hour_start][row.word] += row["count"]
    found = defaultdict(list)
    for row in rolling_day_leaderboard(spark, folder).orderBy("window_end", "rank").collect():
        found[row.window_end].append((row.rank, row.word, row["count"]))
    end = min(hours) + HOUR
    while end <= max(hours) + HOUR:
        exact = sum((hours[end - i * HOUR] for i in range(1, 25) if end - i * HOUR in hours), Counter())
        allowed = 0.002 * sum(exact.values())
        top = found.pop(end, [])
        assert [rank for rank, _, _ in top] == list(range(1, min(10, len(exact)) + 1))
        assert [(-c, w) for _, w, c in top] == sorted((-c, w) for _, w, c in top)
        assert all(abs(exact[word] - count) <= allowed for _, word, count in top)
        left_out = [count for word, count in exact.items() if word not in {w for _, w, _ in top}]
        assert not left_out or max(left_out) <= min(exact[w] for _, w, _ in top) + allowed
        end += HOUR
    assert not found


def test_windows_without_words(spark):
    at = lambda hour: dt.datetime(2026, 5, 4) + hour * HOUR
    words = spark.createDataFrame([(at(0), "b"), (at(0), "a"), (at(3), "c"), (at(3), None), (at(6), None)], "hour_start timestamp, word string")
    found = rolling_top_words(frequent_word_summaries(words), hours=2).collect()
    assert sorted((row.window_end, row.rank, row.word, row["count"]) for row in found) == [
        (at(1), 1, "a", 1), (at(1), 2, "b", 1), (at(2), 1, "a", 1), (at(2), 2, "b", 1), (at(4), 1, "c", 1), (at(5), 1, "c", 1)]
