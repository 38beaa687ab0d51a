"""Targets, schedule and words taken, against plain recounts."""

import glob
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wordtally.llm.source_mix import (
    WEIGHTS,
    document_mix,
    lay_out,
    mix_documents,
    schedule,
    scheduled_pieces,
    source_targets,
    taken_words,
)


def plain_targets(sizes, percent=150, limit=2):
    """Share by weight again and again; a source that would exceed its limit stops there."""
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s == "", s)))}
    left, target, open_ = sum(sizes.values()) * percent / 100, {}, set(sizes)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] >= limit * sizes[s]}
        for s in full or open_:
            target[s] = limit * sizes[s] if full else unit * weight[s]
            left -= target[s]
        open_ -= full or open_
    return target


@pytest.mark.parametrize("sizes", [{"=a": 100, "=b": 100, "=c": 100}, {"=a": 10, "=b": 1000, "=c": 5, "=d": 70, "": 30},
                                   {"=a": 7}, {"=a": 0, "=b": 9}, {"=é": 3, "=z": 400, "=Z": 20, "=": 60}])
def test_targets_match_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source_key string, size long")
    found = {r.source_key: r.target for r in source_targets(rows).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_schedule_serves_sources_evenly(spark):
    targets = spark.createDataFrame([("=a", 6000.0), ("=b", 2000.0), ("=c", 40.0)], "source_key string, target double")
    slots = schedule(targets, block_words=10).orderBy("slot").collect()
    assert Counter(r.source_key for r in slots) == {"=a": 600, "=b": 200, "=c": 4}
    seen = Counter()
    for done, row in enumerate(slots, 1):
        assert row.block == seen[row.source_key]  # blocks are served in order
        seen[row.source_key] += 1
        assert abs(seen["=a"] - done * 600 / 804) < 8
    assert len({r.slot for r in slots}) == len(slots)


ROWS = ([(i, f"w{i} " * (i % 9 + 1), "a" if i % 3 else "b") for i in range(60)]
        + [(1, "w1 " * 2, "a")] * 2 + [(100, None, "a"), (101, "  ", None), (102, "null source", None), (None, "no id", "b")])


def test_pieces_cover_each_source_up_to_its_target(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    laid = lay_out(docs, ["doc_id"]).cache()
    pieces = scheduled_pieces(laid, block_words=7)
    taken = pieces.groupBy("source_key").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    targets = {r.source_key: int(r.target) for r in laid.select("source_key", "target").distinct().collect()}
    assert {r.source_key: r.taken for r in taken.collect()} == targets
    in_slot = pieces.groupBy("slot").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("n")).collect()
    assert max(r.n for r in in_slot) == 7 and sum(r.n < 7 for r in in_slot) <= len(targets)


def test_words_and_slots_match_a_plain_schedule(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    laid, block_words = lay_out(docs, ["doc_id"]).cache(), 7
    by_source = {}
    for row in laid.where("size > 0").orderBy("start").collect():
        by_source.setdefault(row.source_key, []).append(row)
    blocks = {key: -(-int(rows[0].target) // block_words) for key, rows in by_source.items()}
    owner = [(key, block) for key in sorted(blocks) for block in range(blocks[key])]
    bits = (len(owner) - 1).bit_length()
    reverse = lambda position: int(f"{position:0{bits}b}"[::-1], 2)
    served = {}
    for position in sorted(range(len(owner)), key=reverse):  # the blocks of a source take its slots in order
        served.setdefault(owner[position][0], []).append(reverse(position))
    want = {}
    for key, rows in by_source.items():
        axis = [row.start for row in rows for _ in range(row.size)]
        assert [row.start for row in rows] == [sum(r.size for r in rows[:i]) for i in range(len(rows))]
        for at, start in enumerate((axis * 2)[:int(rows[0].target)]):
            taken, first = want.get((key, start), (0, 1 << bits))
            want[key, start] = taken + 1, min(first, served[key][at // block_words])
    found = taken_words(laid, block_words).collect()
    assert {(r.source_key, r.start): (r.taken, r.first_slot) for r in found} == want


def test_mixed_documents_keep_columns_and_repeat(spark):
    docs = spark.createDataFrame([(*row, i) for i, row in enumerate(ROWS)], "doc_id long, text string, source string, size int")
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    words = lambda text: len((text or "").split())
    by_row = {i: words(row[1]) for i, row in enumerate(ROWS)}
    taken = Counter()
    for row in mixed.collect():
        taken[row.size] += words(row.text)
    assert all(0 < n <= 2 * by_row[i] for i, n in taken.items())
    assert abs(sum(taken.values()) - 1.5 * sum(by_row.values())) < 4
    assert mix_documents(docs.limit(0)).count() == 0


def test_mixed_documents_are_interleaved_and_whole(spark, scratch):
    rows = [(i, " \n".join(f"{i}.{k}" for k in range(i % 9 + 1)), "a" if i % 4 else "b") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix_documents(docs, block_words=7).write.parquet(f"{scratch}/mix")
    mixed = [row for part in sorted(glob.glob(f"{scratch}/mix/*.parquet")) for row in pq.read_table(part).to_pylist()]
    total, done, seen = sum(len(r["text"].split()) for r in mixed), 0, Counter()
    share = sum(len(r["text"].split()) for r in mixed if r["source"] == "a") / total
    for row in mixed:
        words = len(row["text"].split())
        done, seen[row["source"]] = done + words, seen[row["source"]] + words
        assert abs(seen["a"] - done * share) < 7 * 8
    texts, joined = {i: text for i, text, _ in rows}, {}
    for row in mixed:
        joined[row["doc_id"]] = joined.get(row["doc_id"], "") + row["text"]
    assert sum(text in (texts[i], texts[i] * 2) for i, text in joined.items()) >= len(joined) - 2


def test_stored_documents_rerun_alike(spark, data_root):
    first = sorted(map(tuple, document_mix(spark, f"{data_root}/sf0.001").collect()))
    assert first == sorted(map(tuple, document_mix(spark, f"{data_root}/sf0.001").collect()))
    assert all(taken <= 2 * size for _, size, _, _, taken, _ in first)
