"""Line-stream jobs: per-batch leaderboards, totals, seeds and restarts."""

import datetime as dt
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from wordtally.sources.lines import lines_file_stream, with_heartbeat
from wordtally.streaming.lines import LineCountJob
from wordtally.streaming.runner import stop_after_first_batch

from helpers import rows, write_batches

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def line_table(batches):
    """Lines of several 5-second batches: a list of (second offset, [lines])."""
    values, stamps = [], []
    for second, lines in batches:
        for line in lines:
            values.append(line)
            stamps.append(T0 + dt.timedelta(seconds=second))
    return pa.table({"value": pa.array(values, pa.string()),
                     "timestamp": pa.array(stamps, pa.timestamp("us", tz="UTC"))})


THREE_BATCHES = [(0, ["The cat  the", "Dog."]), (5, [" CAT dog ", ""]), (10, ["cat"])]


def run_job(spark, scratch, tables, outputs, seed=None, files_per_trigger=1):
    write_batches(f"{scratch}/in", tables)
    job = LineCountJob(spark, f"{scratch}/job", seed=seed, outputs=outputs)
    job.run(lines_file_stream(spark, f"{scratch}/in", max_files_per_trigger=files_per_trigger))
    return job


def brute_force_board(values, stamps, seed=None, k=10):
    """Top k after each batch, by re-sorting every word's count."""
    counts = Counter()
    counts.update(seed or {})
    for word in seed or {}:
        counts.setdefault(word, 0)
    by_batch = {}
    for v, ts in zip(values, stamps):
        micros = int(ts.timestamp() * 1_000_000)
        by_batch.setdefault(micros - micros % 5_000_000, []).append(v)
    out = []
    for b in sorted(by_batch):
        for v in by_batch[b]:
            counts.update(w.lower() for w in v.split(" ") if w != "")
        ranked = sorted(counts.items(), key=lambda t: (-t[1], t[0]))
        out += [(b, i + 1, w, c, len(counts) > k) for i, (w, c) in enumerate(ranked[:k])]
    return out


def micros_rows(df):
    return rows(df.selectExpr("unix_micros(batch_start)", "rank", "word", "count", "more"))


def test_leaderboard_updates_and_totals_over_three_batches(spark, scratch):
    tables = [line_table([b]) for b in THREE_BATCHES]
    job = run_job(spark, scratch, tables, ("updates", "leaderboard", "totals"))
    board = micros_rows(job.board.current())
    b0, b1, b2 = (int((T0 + dt.timedelta(seconds=s)).timestamp() * 1e6) for s in (0, 5, 10))
    assert board == sorted([
        (b0, 1, "the", 2, False), (b0, 2, "cat", 1, False), (b0, 3, "dog.", 1, False),
        (b1, 1, "cat", 2, False), (b1, 2, "the", 2, False), (b1, 3, "dog", 1, False), (b1, 4, "dog.", 1, False),
        (b2, 1, "cat", 3, False), (b2, 2, "the", 2, False), (b2, 3, "dog", 1, False), (b2, 4, "dog.", 1, False)])
    totals = rows(job.totals.current().selectExpr("unix_micros(batch_start)", "total"))
    assert totals == [(b0, 4), (b1, 6), (b2, 7)]
    updates = rows(job.updates.current().selectExpr("unix_micros(batch_start)", "word", "count"))
    assert updates == sorted([(b0, "the", 2), (b0, "cat", 1), (b0, "dog.", 1),
                              (b1, "cat", 2), (b1, "dog", 1), (b2, "cat", 3)])


def test_leaderboard_matches_brute_force_whatever_the_batching(spark, scratch, data_root):
    table = pq.read_table(f"{data_root}/sf0.001/socket_lines.parquet")
    table = table.sort_by("timestamp")
    values = table.column("value").to_pylist()
    stamps = table.column("timestamp").to_pylist()
    want = brute_force_board(values, stamps)
    # Three files cut at arbitrary rows, so a 5-second batch may straddle two files.
    cut1, cut2 = len(values) // 3, 2 * len(values) // 3
    parts = [table.slice(0, cut1), table.slice(cut1, cut2 - cut1), table.slice(cut2)]
    job = run_job(spark, scratch, parts, ("leaderboard",))
    assert sorted(micros_rows(job.board.current())) == sorted(want)


def test_seed_applied_once_across_restart(spark, scratch):
    seed = spark.createDataFrame([("cat", 5), ("owl", 2)], "word string, count bigint")
    write_batches(f"{scratch}/in", [line_table([THREE_BATCHES[0]]), line_table([THREE_BATCHES[1]])])
    stream = lambda: lines_file_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    LineCountJob(spark, f"{scratch}/job", seed=seed).run(stream())
    pq.write_table(line_table([THREE_BATCHES[2]]), f"{scratch}/in/part-9999.parquet")
    job = LineCountJob(spark, f"{scratch}/job", seed=seed)
    job.run(stream())
    got = rows(job.counts().select("word", "count"))
    assert got == sorted([("cat", 8), ("owl", 2), ("the", 2), ("dog", 1), ("dog.", 1)])


def test_seeded_leaderboard_counts_seed_words(spark, scratch):
    seed = spark.createDataFrame([("cat", 5), ("owl", 2), ("Cat", None), ("owl", 0)],
                                 "word string, count bigint")
    job = run_job(spark, scratch, [line_table([THREE_BATCHES[0]])], ("leaderboard",), seed=seed)
    got = [r[1:] for r in micros_rows(job.board.current())]
    assert got == [(1, "cat", 6, False), (2, "owl", 2, False), (3, "the", 2, False),
                   (4, "dog.", 1, False), (5, "Cat", 0, False)]


def test_no_words_gives_no_board_and_no_total(spark, scratch):
    job = run_job(spark, scratch, [line_table([(0, ["", "   "])])], ("leaderboard", "totals"))
    assert job.board.current().count() == 0
    assert job.totals.current().count() == 0


def test_seeded_leaderboard_matches_brute_force(spark, scratch, data_root):
    from wordtally.sources.seed import read_seed
    table = pq.read_table(f"{data_root}/sf0.001/socket_lines.parquet").sort_by("timestamp")
    seed_rows = pq.read_table(f"{data_root}/sf0.001/seed_counts.parquet").to_pylist()
    seed = Counter()
    for r in seed_rows:
        seed[r["word"]] += r["count"] or 0
    for r in seed_rows:  # a word listed only with NULL or 0 still exists, at 0
        seed.setdefault(r["word"], 0)
    want = brute_force_board(table.column("value").to_pylist(), table.column("timestamp").to_pylist(),
                             seed=dict(seed))
    seed_df = read_seed(spark, f"{data_root}/sf0.001/seed_counts.parquet")
    job = run_job(spark, scratch, [table], ("leaderboard",), seed=seed_df)
    assert sorted(micros_rows(job.board.current())) == sorted(want)


def test_arrival_batches_follow_micro_batches(spark, scratch):
    # All lines carry one receive time; only the arrival order separates the batches.
    tables = [line_table([(0, lines)]) for _, lines in THREE_BATCHES]
    write_batches(f"{scratch}/in", tables)
    job = LineCountJob(spark, f"{scratch}/job", outputs=("leaderboard",), by_arrival=True)
    job.run(lines_file_stream(spark, f"{scratch}/in", max_files_per_trigger=1))
    board = job.board.current().orderBy("batch_start", "rank").collect()
    per_batch = {}
    for r in board:
        per_batch.setdefault(r["batch_start"], []).append((r["word"], r["count"]))
    assert list(per_batch.values()) == [
        [("the", 2), ("cat", 1), ("dog.", 1)],
        [("cat", 2), ("the", 2), ("dog", 1), ("dog.", 1)],
        [("cat", 3), ("the", 2), ("dog", 1), ("dog.", 1)]]


def test_late_line_counts_in_its_own_batch(spark, scratch):
    # The second file holds a line received before the first file's last batch.
    first = line_table([(0, ["a b"]), (5, ["b"])])
    second = line_table([(2, ["c"]), (10, ["b"])])
    job = run_job(spark, scratch, [first, second], ("updates", "totals", "leaderboard"))
    b0, b5, b10 = (int((T0 + dt.timedelta(seconds=s)).timestamp() * 1e6) for s in (0, 5, 10))
    updates = rows(job.updates.current().selectExpr("unix_micros(batch_start)", "word", "count"))
    assert updates == sorted([(b0, "a", 1), (b0, "b", 1), (b0, "c", 1), (b5, "b", 2), (b10, "b", 3)])
    totals = rows(job.totals.current().selectExpr("unix_micros(batch_start)", "total"))
    assert totals == [(b0, 3), (b5, 4), (b10, 5)]
    board = [r[1:4] for r in micros_rows(job.board.current())]
    assert board == [(1, "a", 1), (2, "b", 1), (3, "c", 1)] + [(1, "b", 2), (2, "a", 1), (3, "c", 1)] + [
        (1, "b", 3), (2, "a", 1), (3, "c", 1)]
    assert rows(job.counts().selectExpr("word", "count", "unix_micros(last_batch)")) == [
        ("a", 1, b0), ("b", 3, b10), ("c", 1, b0)]


def test_stored_order_cut_into_files_changes_nothing(spark, scratch, data_root):
    table = pq.read_table(f"{data_root}/sf0.001/socket_lines.parquet")
    n, outputs = len(table), ("updates", "leaderboard", "totals")
    parts = [table.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3) for i in range(3)]
    cut = run_job(spark, f"{scratch}/cut", parts, outputs)
    whole = run_job(spark, f"{scratch}/whole", [table], outputs)
    for name in outputs:
        name = name.replace("leader", "")
        assert rows(getattr(cut, name).current()) == rows(getattr(whole, name).current())
    assert rows(cut.counts()) == rows(whole.counts())


def test_short_seed_with_a_negative_count(spark, scratch):
    seed = {"cat": 5, "owl": -3}
    table = line_table([(0, ["owl a"]), (5, ["b b"]), (10, ["owl " * 9])])
    job = run_job(spark, scratch, [table], ("leaderboard",),
                  seed=spark.createDataFrame(list(seed.items()), "word string, count bigint"))
    want = brute_force_board(table.column("value").to_pylist(), table.column("timestamp").to_pylist(), seed=seed)
    assert micros_rows(job.board.current()) == sorted(want)


def test_many_micro_batches_and_a_restart(spark, scratch, data_root):
    table = pq.read_table(f"{data_root}/sf0.001/socket_lines.parquet").sort_by("timestamp")
    n = len(table)
    cuts = [i * n // 7 for i in range(8)]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(7)]
    write_batches(f"{scratch}/in", parts[:4])
    stream = lambda: lines_file_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    outputs = ("updates", "leaderboard", "totals")
    LineCountJob(spark, f"{scratch}/job", outputs=outputs).run(stream())
    write_batches(f"{scratch}/in_more", parts[4:])
    import os
    import shutil
    now = time.time()
    for i in range(3):
        target = f"{scratch}/in/part-{100 + i:04d}.parquet"
        shutil.copy(f"{scratch}/in_more/part-{i:04d}.parquet", target)
        os.utime(target, (now + i, now + i))
    job = LineCountJob(spark, f"{scratch}/job", outputs=outputs)
    job.run(stream())
    whole = run_job(spark, f"{scratch}/whole", [table], outputs)
    assert rows(job.counts()) == rows(whole.counts())
    assert sorted(micros_rows(job.board.current())) == sorted(
        micros_rows(whole.board.current()))
    assert rows(job.totals.current()) == rows(whole.totals.current())


def test_text_files_give_one_record_per_line(spark, scratch):
    import os
    from wordtally.sources.lines import text_file_stream
    os.makedirs(f"{scratch}/text")
    # Lines made up for the test: LF and CR LF line ends, and an empty line.
    with open(f"{scratch}/text/a.txt", "w", newline="") as fh:
        fh.write("The cat  the\nDog.\r\n\n")
    job = LineCountJob(spark, f"{scratch}/job", outputs=("totals",))
    job.run(text_file_stream(spark, f"{scratch}/text"))
    assert rows(job.counts().select("word", "count")) == [("cat", 1), ("dog.", 1), ("the", 2)]
    assert [r["total"] for r in job.totals.current().collect()] == [4]


def test_reports_cover_idle_intervals(spark, scratch, capfd):
    # The second file leaves a gap after the first, the third holds a late line.
    write_batches(f"{scratch}/in", [line_table([(0, [" "]), (10, ["b a"])]), line_table([(25, ["A"])]), line_table([(10, ["c c"])])])
    stream = lambda: lines_file_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    job = LineCountJob(spark, f"{scratch}/job", outputs=("reports",), k=2)
    stop_after_first_batch(job.start(stream(), {"processingTime": "0 seconds"}))
    job = LineCountJob(spark, f"{scratch}/job", outputs=("reports",), k=2)
    job.run(stream())
    found = job.reports.current().orderBy("batch_time").collect()
    top = [[tuple(word) for word in row.top] for row in found]
    assert top == [[], [], [("c", 2), ("a", 1)], [("c", 2), ("a", 1)], [("c", 2), ("a", 1)], [("a", 2), ("c", 2)]]
    assert [(row.more, row.total) for row in found] == [(False, 0)] * 2 + [(True, 4)] * 3 + [(True, 5)]
    assert found[-1].batch_time - found[0].batch_time == dt.timedelta(seconds=25)
    printed = capfd.readouterr().out
    assert f"Time: {found[-1].batch_time}" in printed and "('Numero total de palavras', 5)" in printed and "..." in printed


def test_idle_triggers_of_a_live_stream_report_too(spark, scratch):
    write_batches(f"{scratch}/in", [line_table([(0, ["b a b"])])])
    job = LineCountJob(spark, f"{scratch}/job", outputs=("reports",), by_arrival=True)
    query = job.start(with_heartbeat(lines_file_stream(spark, f"{scratch}/in")), {"processingTime": "2 seconds"})
    try:
        deadline = time.time() + 90
        while job.reports.starts.log().count() < 3 and time.time() < deadline:
            time.sleep(1)
    finally:
        query.stop()
    found = job.reports.current().orderBy("batch_time").collect()
    assert len(found) >= 3 and {row.total for row in found[-2:]} == {3}
    assert [tuple(word) for word in found[-1].top] == [("b", 2), ("a", 1)]


def test_word_reports_and_topic_leaderboard_match_brute_force(spark, data_root):
    from wordtally.plans.stream_jobs import message_leaderboard_stream, socket_word_report_stream
    folder = f"{data_root}/sf0.001"
    table = pq.read_table(f"{folder}/socket_lines.parquet")
    want = {b: [(w, c) for b2, _, w, c, _ in group] for b, group in _grouped(
        brute_force_board(table.column("value").to_pylist(), table.column("timestamp").to_pylist()))}
    found = socket_word_report_stream(spark, folder).selectExpr("unix_micros(batch_time) - 5000000 AS b", "top").collect()
    assert len(found) == (max(want) - min(want)) // 5_000_000 + 1
    assert {r.b: [tuple(word) for word in r.top] for r in found if r.b in want} == want

    first = {}
    for row in pq.read_table(f"{folder}/message_arrivals.parquet").to_pylist():
        if row["topic"] == "word-topic":
            key = row["partition"], row["offset"]
            first[key] = min(first.get(key, row["ingested_at"]), row["ingested_at"])
    counts, triggers = Counter(), {}
    for row in pq.read_table(f"{folder}/word_messages.parquet").to_pylist():
        when = first.pop((row["partition"], row["offset"]), None) if row["topic"] == "word-topic" else None
        try:
            text = [part and part.decode() for part in (row["key"], row["value"])][1]
        except UnicodeDecodeError:
            continue
        if when is not None:
            micros = int(when.timestamp()) * 1_000_000 + when.microsecond
            triggers.setdefault(micros - micros % 5_000_000, []).extend([] if text is None else text.split(" ") if text else [""])
    expected = []
    for trigger in sorted(triggers):
        counts.update(triggers[trigger])
        top = sorted(counts.items(), key=lambda t: (-t[1], t[0]))[:10]
        expected += [(trigger, i, w, c) for i, (w, c) in enumerate(top, 1)]
    board = message_leaderboard_stream(spark, folder).selectExpr("unix_micros(trigger_start)", "rank", "word", "count")
    assert rows(board) == sorted(expected)


def _grouped(board):
    from itertools import groupby
    return [(b, list(group)) for b, group in groupby(board, key=lambda row: row[0])]
