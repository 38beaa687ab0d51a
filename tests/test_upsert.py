"""Landing records in a stored table keyed by (partition, offset)."""

from pyspark.sql import functions as F

from wordtally.operators.upsert import append_new_keys

from helpers import rows


def test_overlapping_loads_and_reruns_add_nothing(spark, scratch):
    data = [(p, o, f"v{p}-{o}".encode()) for p in range(3) for o in range(40)]
    df = spark.createDataFrame(data, "partition int, offset bigint, value binary")
    table = f"{scratch}/landed"
    first = df.where(F.col("offset") < 25)
    second = df.where(F.col("offset") >= 10)
    append_new_keys(spark, first.unionByName(first), table, ["partition", "offset"], range_key="offset")
    append_new_keys(spark, second, table, ["partition", "offset"], range_key="offset")
    stored = append_new_keys(spark, df, table, ["partition", "offset"], range_key="offset")
    assert rows(stored) == rows(df)
    plain = append_new_keys(spark, df, f"{scratch}/plain", ["partition", "offset"])
    assert rows(plain) == rows(df)
