"""Idempotent merges into stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.records import one_per_key


def _read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # Spark reports a missing folder as an analysis error
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def append_new_keys(spark: SparkSession, rows: DataFrame, table: str,
                    keys: Sequence[str], range_key: str | None = None) -> DataFrame:
    """Add to the Parquet table at ``table`` the rows whose ``keys`` it does not hold yet.

    ``rows`` is reduced to one row per key first, so repeated deliveries inside a load
    add nothing, and a left anti join against the stored keys makes a rerun of the same
    load a no-op. Returns the stored table as read back after the load.

    With ``range_key`` (a key column that rises within the other keys, like a topic
    offset within its partition), only stored keys inside the load's range per group
    are shuffled for the anti join; the ranges table has one row per group.
    """
    keys = list(keys)
    fresh = one_per_key(rows, keys)
    stored = _read_if_present(spark, table, rows.schema)
    if stored is not None:
        stored_keys = stored.select(*keys)
        if range_key:
            # Copies do not change a range, so it comes from the raw rows' keys alone.
            groups = [k for k in keys if k != range_key]
            ranges = rows.groupBy(*groups).agg(F.min(range_key).alias("_lo"),
                                               F.max(range_key).alias("_hi"))
            stored_keys = (stored_keys.join(ranges, groups)
                           .where(F.col(range_key).between(F.col("_lo"), F.col("_hi")))
                           .select(*keys))
        fresh = fresh.join(stored_keys, keys, "left_anti")
    fresh.write.mode("append").parquet(table)
    return spark.read.schema(rows.schema).parquet(table)
