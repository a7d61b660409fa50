"""Counting overlaps of time intervals without comparing pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_overlaps(intervals: DataFrame, keys: list[str], start: str = "start_time", end: str = "end_time", into: str = "overlaps") -> DataFrame:
    """Add how many other intervals of the same ``keys`` each one overlaps.

    Intervals are distinct rows that include their start but not their end. One overlaps
    all that start before it ends, less those that end by its start. Both numbers are
    running counts over the keys' moments in order. They are kept per day and carried from
    day to day, so one key with very many intervals is spread over its days.
    """
    columns = intervals.columns
    moments = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("starts")), F.struct(F.col(end).alias("at"), F.lit(0).alias("starts")))
    events = intervals.select(*columns, F.explode(moments).alias("event")).withColumn("day", F.to_date("event.at"))
    starts, ends = F.sum("event.starts"), F.sum(1 - F.col("event.starts"))
    days = events.groupBy(*keys, "day").agg(starts.alias("day_starts"), ends.alias("day_ends"))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(*keys, "day", *[F.coalesce(F.sum(f"day_{n}").over(earlier), F.lit(0)).alias(f"{n}_before") for n in ("starts", "ends")])
    # At one moment ends come first: intervals that only touch don't overlap.
    today = Window.partitionBy(*keys, "day").orderBy("event.at", "event.starts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumns({"starts_today": starts.over(today), "ends_today": ends.over(today)}).join(before, [*keys, "day"])
    so_far = F.when(F.col("event.starts") == 0, F.col("starts_before") + F.col("starts_today")).otherwise(-F.col("ends_before") - F.col("ends_today"))
    return counted.groupBy(*columns).agg((F.sum(so_far) - 1).alias(into))
