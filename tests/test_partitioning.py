"""Placement and balance: equal words share a partition, hot keys are split."""

from pyspark.sql import functions as F

from wordtally.operators.partitioning import partition_by_word, word_placement
from wordtally.operators.running import integer_segment, running_count_per_record

from helpers import rows


def test_placement_matches_hash_partitioning(spark):
    words = ["dog", "cat", "zebra", "elephant", None, "Dog", "dog "]
    df = spark.createDataFrame([(i, words[i % len(words)]) for i in range(70)], "seq bigint, word string")
    placed = dict((w, p) for w, p, _ in rows(word_placement(df)))
    moved = partition_by_word(df).select("word", F.spark_partition_id().alias("p")).distinct()
    assert dict(rows(moved)) == placed
    assert sum(t for _, _, t in rows(word_placement(df))) == 70


def test_hot_key_is_split_into_segments(spark):
    # One word holds every row; the window must be partitioned by segment as well.
    df = spark.range(10_000).select(F.col("id").alias("seq"), F.lit("the").alias("word"),
                                    F.lit(1).cast("bigint").alias("weight"))
    counted = running_count_per_record(df, segment=integer_segment("seq", 1000))
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "_segment" in plan.split("Window")[1].split("\n")[0]
    assert counted.where("count != seq + 1").count() == 0


def test_hash_milestones_follow_physical_placement(spark, data_root):
    from wordtally.plans.spout_jobs import engine_hash_milestones
    from wordtally.sources.spout import read_spout_table
    tuples = read_spout_table(spark, f"{data_root}/sf0.001/spout_tuples.parquet").collect()
    first = {}
    for r in tuples:
        key = (r["emitted_at"], r["word"] is None, r["word"] or "")
        if r["seq"] not in first or key < first[r["seq"]][0]:
            first[r["seq"]] = (key, r["word"])
    words = spark.createDataFrame([(w,) for w in {w for _, w in first.values()}], "word string")
    shard_of = dict(rows(partition_by_word(words).select("word", F.spark_partition_id())))
    totals, want = {0: 0, 1: 0}, []
    for seq in sorted(first):
        word = first[seq][1]
        shard = shard_of[word]
        totals[shard] += 10 if word == "dog" else 1
        if totals[shard] % 1000 == 0:
            want.append((shard, seq, totals[shard]))
    assert rows(engine_hash_milestones(spark, f"{data_root}/sf0.001")) == sorted(want)
    assert want
