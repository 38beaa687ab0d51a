"""How well inputs are delivered: delays from creation to arrival, and lines per client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.text import hour_start

MICROS = 1_000_000
HOUR = "1 hour"


def delays_per_hour(records: DataFrame, arrivals: DataFrame, keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """``partition, hour_start, delay`` of each record: microseconds from ``timestamp`` to its first arrival.

    A record that never arrived has no delay; arrivals without a record count for nothing.
    """
    first = arrivals.groupBy(*keys).agg(F.min("ingested_at").alias("arrived"))
    return records.join(first, list(keys), "left").select(
        "partition", hour_start("timestamp").alias("hour_start"),
        (F.unix_micros("arrived") - F.unix_micros("timestamp")).alias("delay"))


def exact_percentiles(rows: DataFrame, groups: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """One row per group: for each name the smallest value that at least so many percent don't exceed.

    Values are first counted in steps of a million, which finds the step that holds each
    percentile. Only the values of those steps are then sorted, so a group may hold most rows.
    """
    step = F.floor(F.col(value) / MICROS)
    steps = rows.where(F.col(value).isNotNull()).groupBy(*groups, step.alias("step")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*groups)
    upto = F.sum("n").over(group.orderBy("step"))
    ranks = F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.expr(f"({percent} * total + 99) div 100").alias("rank")) for name, percent in percents.items()]))
    wanted = (steps.withColumns({"upto": upto, "total": F.sum("n").over(group)}).select("*", ranks.alias("wanted"))
              .where(F.col("wanted.rank").between(F.col("upto") - F.col("n") + 1, F.col("upto")))
              .select(*groups, "step", "wanted.name", (F.col("wanted.rank") - F.col("upto") + F.col("n")).alias("rank")))
    values = (rows.withColumn("step", step).join(wanted, [*groups, "step"])
              .groupBy(*groups, "name", "rank", value).agg(F.count(F.lit(1)).alias("n")))
    reached = F.sum("n").over(Window.partitionBy(*groups, "name").orderBy(value)) >= F.col("rank")
    return values.withColumn("reached", reached).where("reached").groupBy(*groups).agg(
        *[F.min(F.when(F.col("name") == name, F.col(value))).alias(name) for name in percents])


def delay_report(delays: DataFrame) -> DataFrame:
    """Per partition and hour: records, those that never arrived, and median, 99th percentile and highest delay."""
    groups = ["partition", "hour_start"]
    counts = delays.groupBy(*groups).agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("delay").isNull()).alias("missing"),
                                         F.max("delay").alias("max_us"))
    typical = exact_percentiles(delays, groups, "delay", {"median_us": 50, "p99_us": 99})
    return counts.join(typical, groups, "left").select(*groups, "records", "missing", "median_us", "p99_us", "max_us")


def _overlap(start: Column, end: Column, hour: Column) -> Column:
    """Microseconds of an hour between two times."""
    return (F.unix_micros(F.least(end, hour + F.expr(f"INTERVAL {HOUR}"))) - F.unix_micros(F.greatest(start, hour)))


def client_rates(lines: DataFrame, connections: DataFrame) -> DataFrame:
    """Per client and hour: lines received, seconds connected and lines a second.

    A connection that isn't closed counts as open until the latest line. Lines are summed per
    connection and hour before they meet their client, so a busy client is no hot key.
    Lines of unknown connections aren't counted. Without connected time there is no rate.
    """
    counted = (lines.groupBy("connection", hour_start("timestamp").alias("hour_start")).agg(F.count(F.lit(1)).alias("lines"))
               .join(connections.select("connection", "client"), "connection")
               .select("client", "hour_start", "lines", F.lit(0).cast("long").alias("micros")))
    latest = lines.agg(F.max("timestamp")).scalar()
    spans = connections.select("client", F.col("opened_at").alias("start"), F.coalesce("closed_at", latest).alias("end"))
    hours = F.explode(F.sequence(hour_start("start"), hour_start("end"), F.expr(f"INTERVAL {HOUR}")))
    connected = (spans.where("end > start").withColumn("hour_start", hours)
                 .select("client", "hour_start", F.lit(0).cast("long").alias("lines"),
                         _overlap(F.col("start"), F.col("end"), F.col("hour_start")).alias("micros"))
                 .where("micros > 0"))
    total = counted.unionByName(connected).groupBy("client", "hour_start").agg(F.sum("lines").alias("lines"), F.sum("micros").alias("micros"))
    seconds = F.col("micros") / MICROS
    return total.select("client", "hour_start", "lines", seconds.alias("connected_seconds"),
                        F.when(F.col("micros") > 0, F.col("lines") / seconds).alias("lines_per_second"))
