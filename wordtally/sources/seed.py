"""Carried-over word counts used as the initial state of a running count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEED_SCHEMA = "word string, count bigint"


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """Seed rows ``word, count`` as stored, repeats and NULL counts included."""
    return spark.read.schema(SEED_SCHEMA).parquet(path)


def seed_state(seed: DataFrame) -> DataFrame:
    """One row per seed word, exactly as written: the sum of its counts, NULL adding 0."""
    return (seed.where(F.col("word").isNotNull())
            .groupBy("word")
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("count")))
