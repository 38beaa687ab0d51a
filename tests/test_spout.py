"""Spout jobs: cycle, weights, per-tuple running counts and milestones."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from wordtally.operators.running import integer_segment, progress_milestones, running_count_per_record
from wordtally.operators.spout import assign_weight, first_emissions, length_shard, tuple_replays
from wordtally.sources.spout import cyclic_source, spout_file_stream
from wordtally.streaming.spout import SpoutCountJob

from helpers import rows, write_batches

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def cycle(spark, n):
    return assign_weight(cyclic_source(spark.range(n).withColumnRenamed("id", "seq")))


def test_weighted_running_count_over_the_cycle(spark):
    got = rows(running_count_per_record(cycle(spark, 9)).select("seq", "word", "count"))
    assert [r[2] for r in got] == [10, 1, 1, 1, 20, 2, 2, 2, 30]


def test_segments_do_not_change_running_counts(spark):
    weighted = cycle(spark, 5000)
    narrow = running_count_per_record(weighted, segment=integer_segment("seq", 7))
    wide = running_count_per_record(weighted, segment=integer_segment("seq", 1 << 20))
    assert rows(narrow) == rows(wide)


def test_milestones_skip_jumped_multiples(spark):
    keyed = cycle(spark, 4000).select("seq", length_shard("word").alias("shard"), "weight")
    got = rows(progress_milestones(keyed, segment=integer_segment("seq", 333)))
    assert got == [(0, 3999, 1000), (1, 998, 3000), (1, 1998, 6000), (1, 2998, 9000), (1, 3998, 12000)]


def spout_table(rows_):
    return pa.table({"seq": pa.array([r[0] for r in rows_], pa.int64()),
                     "word": pa.array([r[1] for r in rows_], pa.string()),
                     "emitted_at": pa.array([T0 + dt.timedelta(seconds=r[2]) for r in rows_],
                                            pa.timestamp("us", tz="UTC"))})


def test_first_emission_and_replays(spark):
    df = spark.createDataFrame(spout_table([(1, "dog", 5), (1, None, 1), (2, "cat", 3), (2, "cat", 9),
                                            (3, "b", 4), (3, "a", 4)]).to_pandas())
    assert rows(first_emissions(df).select("seq", "word")) == [(1, None), (2, "cat"), (3, "a")]
    replays = rows(tuple_replays(df).select("seq", "word", "copies", "same_word"))
    assert replays == [(1, None, 2, False), (2, "cat", 2, True), (3, "a", 2, False)]


def test_stream_counts_equal_batch_across_boundaries_and_restart(spark, scratch):
    words = ["dog", "cat", "zebra", "elephant"]
    data = [(i, words[i % 4] if i % 11 else "Dog", i) for i in range(60)]
    data += [(7, "cat", 100), (30, None, 200)]  # replays of counted tuples, made up for the test
    parts = [spout_table(data[:20]), spout_table(data[20:45])]
    write_batches(f"{scratch}/in", parts)
    stream = lambda: spout_file_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    SpoutCountJob(spark, f"{scratch}/job").run(stream())
    write_batches(f"{scratch}/in2", [spout_table(data[45:])])
    import shutil
    shutil.copy(f"{scratch}/in2/part-0000.parquet", f"{scratch}/in/part-0009.parquet")
    job = SpoutCountJob(spark, f"{scratch}/job")
    job.run(stream())
    table = spark.createDataFrame(spout_table(data).to_pandas())
    want = running_count_per_record(assign_weight(first_emissions(table))).select("seq", "word", "count")
    assert rows(job.emitted()) == rows(want)
    assert job.emitted().count() == 60
    milestones = SpoutCountJob(spark, f"{scratch}/job_m", mode="milestones", every=10)
    milestones.run(stream())
    keyed = assign_weight(first_emissions(table)).select("seq", length_shard("word").alias("shard"), "weight")
    assert rows(milestones.emitted()) == rows(progress_milestones(keyed, every=10))


def test_tuples_out_of_order_and_an_earlier_replay(spark, scratch):
    words = ["dog", "cat", "zebra", "elephant"]
    data = [(i, words[i % 4], 100 + i) for i in range(60)]
    order = [(i * 37) % 60 for i in range(60)]
    late = [(8, "cat", 1), (59, "dog", 999)]  # the first was emitted before the stored tuple 8
    parts = [[data[i] for i in order[:25]], [data[i] for i in order[25:]], late]
    write_batches(f"{scratch}/in", [spout_table(part) for part in parts])
    stream = lambda: spout_file_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    tuples = first_emissions(spark.createDataFrame(spout_table(data + late).to_pandas()))
    job = SpoutCountJob(spark, f"{scratch}/job")
    job.run(stream())
    want = running_count_per_record(assign_weight(tuples)).select("seq", "word", "count")
    assert rows(job.emitted()) == rows(want)
    milestones = SpoutCountJob(spark, f"{scratch}/job_m", mode="milestones", every=10)
    milestones.run(stream())
    keyed = assign_weight(tuples).select("seq", length_shard("word").alias("shard"), "weight")
    assert rows(milestones.emitted()) == rows(progress_milestones(keyed, every=10))


def test_time_segments_of_any_size_give_the_same_counts(spark, data_root):
    from wordtally.operators.running import time_segment
    from wordtally.sources.spout import read_spout_table
    tuples = assign_weight(read_spout_table(spark, f"{data_root}/sf0.001/spout_tuples.parquet"))
    order = ("emitted_at", "seq")
    small = running_count_per_record(tuples, order=order,
                                     segment=time_segment("emitted_at", 50))
    one = running_count_per_record(tuples, order=order, segment=F.lit(0))
    assert rows(small) == rows(one)
    last = dict(rows(small.groupBy("word").agg(F.max("count"))))
    totals = dict(rows(tuples.groupBy("word").agg(F.sum("weight"))))
    assert last == totals
