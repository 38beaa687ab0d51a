"""Running aggregates in stream order that stay balanced when one key holds most rows.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to one task,
so a key holding a third of the rows makes one task do a third of the work. Here the
order is cut into segments (ranges of a monotone segment expression). Each
(key, segment) is a separate window partition; the totals of earlier segments of the
same key are computed on a small per-(key, segment) table and added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = "_segment"


def integer_segment(col: str, width: int = 1 << 16) -> Column:
    """Segment of an integer order column: ranges of ``width`` values."""
    return F.floor(F.col(col) / F.lit(width)).cast("bigint")


def time_segment(col: str, seconds: int = 3600) -> Column:
    """Segment of a timestamp order column: ranges of ``seconds``."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(seconds * 1_000_000)).cast("bigint")


def running_aggregate(df: DataFrame, value: str, keys: Sequence[str], order: Sequence[str],
                      segment: Column, out: str, how: str = "sum", inclusive: bool = True,
                      initial: DataFrame | None = None, once: bool = False,
                      tasks: int | None = None) -> DataFrame:
    """Add ``out``: the running ``how`` ("sum" or "max") of ``value`` per ``keys`` in ``order``.

    ``segment`` must not decrease along ``order``. ``inclusive`` counts the current
    row; otherwise the aggregate covers the rows strictly before it (NULL if none).
    ``initial`` (``*keys, value``) gives each key a starting value, for example state
    carried over from earlier stream batches. With ``once``, the first of the rows that
    share keys and order stays; the same sort finds it. ``tasks`` fixes how many tasks sort
    the rows; by default, it follows from the session's settings.

    The per-segment totals are combined map-side, so their shuffle is small. The rows
    themselves are shuffled once, on (key, segment): the join with the earlier
    segments' totals uses the same columns as the window, so the window reuses the
    join's partitioning, or a broadcast join leaves that single shuffle to the window.
    Keys are compared with NULL equal to NULL through non-null stand-in columns.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    types = dict(df.dtypes)
    # Non-null stand-ins for the keys, so that equi-joins keep the partitioning.
    stand_ins = [F.coalesce(F.col(k), F.lit(0).cast(types[k])).alias(f"_k{i}") for i, k in enumerate(keys)]
    null_flags = [F.col(k).isNull().alias(f"_n{i}") for i, k in enumerate(keys)]
    part_cols = [f"_k{i}" for i in range(len(keys))] + [f"_n{i}" for i in range(len(keys))] + [SEGMENT]
    keyed = df.select("*", *stand_ins, *null_flags, segment.alias(SEGMENT))
    per_segment = keyed.groupBy(*part_cols).agg(agg(value).alias("_segment_value"))
    key_cols = part_cols[:-1]
    earlier = agg("_segment_value").over(
        Window.partitionBy(*key_cols).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1))
    priors = per_segment.select(*part_cols, earlier.alias("_prior"))
    if initial is not None:
        start = initial.select(
            *[F.coalesce(F.col(k), F.lit(0).cast(types[k])).alias(f"_k{i}") for i, k in enumerate(keys)],
            *[F.col(k).isNull().alias(f"_n{i}") for i, k in enumerate(keys)],
            F.col(value).alias("_initial"))
        priors = priors.join(start, key_cols, "left")
        combine = (F.coalesce(F.col("_prior"), F.lit(0)) + F.coalesce(F.col("_initial"), F.lit(0))
                   if how == "sum" else F.greatest(F.col("_prior"), F.col("_initial")))
        priors = priors.select(*part_cols, combine.alias("_prior"))
    if tasks:
        keyed = keyed.repartition(tasks, *part_cols)
    joined = keyed.join(priors, part_cols, "left")
    frame_end = Window.currentRow if inclusive else -1
    in_order = Window.partitionBy(*part_cols).orderBy(*order)
    within = agg(value).over(in_order.rowsBetween(Window.unboundedPreceding, frame_end))
    if how == "sum":
        result = F.coalesce(F.col("_prior"), F.lit(0)) + F.coalesce(within, F.lit(0))
        if not inclusive:
            result = F.when(F.col("_prior").isNull() & within.isNull(), None).otherwise(result)
    else:
        result = F.greatest(F.col("_prior"), within)
    if once:
        first = F.row_number().over(in_order) == F.rank().over(in_order)
        return joined.select(*df.columns, result.alias(out), first.alias("_first")).where("_first").drop("_first")
    return joined.withColumn(out, result).select(*df.columns, out)


def running_count_per_record(weighted: DataFrame, order: Sequence[str] = ("seq",),
                             segment: Column | None = None, key: str = "word",
                             weight: str = "weight", out: str = "count",
                             initial: DataFrame | None = None) -> DataFrame:
    """One row per input row with its key's weighted count so far, in ``order``."""
    segment = segment if segment is not None else integer_segment(order[0])
    result = running_aggregate(weighted, weight, [key], list(order), segment, out,
                               how="sum", initial=initial)
    return result.withColumn(out, F.col(out).cast("bigint"))


def progress_milestones(weighted: DataFrame, shard: str = "shard", order: str = "seq",
                        weight: str = "weight", every: int = 1000,
                        segment: Column | None = None,
                        initial: DataFrame | None = None) -> DataFrame:
    """``shard, seq, total`` whenever a shard's running total lands exactly on a
    positive multiple of ``every``. A step that jumps over a multiple reports nothing."""
    segment = segment if segment is not None else integer_segment(order)
    totals = running_aggregate(weighted, weight, [shard], [order], segment, "total",
                               how="sum", initial=initial)
    return (totals.where((F.col("total") > 0) & (F.pmod(F.col("total"), F.lit(every)) == 0))
            .select(shard, order, F.col("total").cast("bigint").alias("total")))
