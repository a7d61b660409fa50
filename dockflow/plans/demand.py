"""Jobs on demand and supply of bikes: overlapping trips, demand levels, night moves.

Trips are first reduced to one row per station and day. What remains is bounded by the
network and the calendar, and each station's or day's small problem is solved on its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.columns import trip_time
from dockflow.operators.intervals import count_overlaps
from dockflow.operators.transport import cheapest_moves
from dockflow.sources.tables import stations, trips

# Trips of one bike that share a moment, compared pair by pair.
OVERLAPPING_BIKE_TRIPS_SQL = """
WITH t AS (
  SELECT DISTINCT trip_id, bike_number AS bike_id,
         coalesce(try_strptime(start_date, '%m/%d/%Y %H:%M'), try_strptime(start_date, '%Y-%m-%d %H:%M:%S')) AS start_time,
         coalesce(try_strptime(end_date, '%m/%d/%Y %H:%M'), try_strptime(end_date, '%Y-%m-%d %H:%M:%S')) AS end_time
  FROM trip_data)
SELECT a.*, count(*) AS overlaps
FROM t a JOIN t b ON a.bike_id = b.bike_id AND a.trip_id <> b.trip_id AND a.start_time < b.end_time AND b.start_time < a.end_time
WHERE a.end_time > a.start_time AND b.end_time > b.start_time
GROUP BY ALL
"""


def overlapping_trips(trip_rows: DataFrame) -> DataFrame:
    """Trips during which the same bike was on other trips, and how many.

    A trip without id, bike or one of its times, or that doesn't end after its start, is
    left out. Versions of one trip id never overlap each other.
    """
    timed = (
        trip_rows.select("trip_id", F.col("bike_number").alias("bike_id"), trip_time("start_date").alias("start_time"), trip_time("end_date").alias("end_time"))
        .where("trip_id is not null and bike_id is not null and end_time > start_time")
        .distinct()
    )
    same = ["trip_id", "bike_id"]
    versions = timed.join(timed.groupBy(*same).count().where("count > 1").select(*same), same, "left_semi")
    own = count_overlaps(versions, same, into="own")
    others = F.col("overlaps") - F.coalesce("own", F.lit(0))
    return count_overlaps(timed, ["bike_id"]).join(own, timed.columns, "left").select(*timed.columns, others.alias("overlaps")).where("overlaps > 0")


def overlapping_bike_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlapping_trips(trips(spark, tables_dir))


def demand_periods(counts: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series into periods of steady level: first and last place of each.

    The squared distance from the periods' means, plus a price per period that grows with
    the noise between neighbours, is least. Of equal cuts the fewest and earliest win.
    """
    n = len(counts)
    price = 3 * (np.mean(np.diff(counts) ** 2) / 2 if n > 1 else 0.0) * math.log(n)
    sums, squares = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (counts, counts**2))
    cost, periods, cut = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    slack = 1e-9 * max(1.0, squares[-1])
    for first in range(n - 1, -1, -1):
        after = np.arange(first + 1, n + 1)
        total = sums[after] - sums[first]
        costs = squares[after] - squares[first] - total**2 / (after - first) + price + cost[after]
        near = after[costs <= costs.min() + slack]
        cut[first] = near[np.lexsort((near, periods[near]))[0]]
        cost[first], periods[first] = costs.min(), periods[cut[first]] + 1
    found, at = [], 0
    while at < n:
        found.append((at, int(cut[at]) - 1))
        at = int(cut[at])
    return found


def demand_shifts(trip_rows: DataFrame) -> DataFrame:
    """Per station the periods in which its weekly departures kept one level.

    Only weeks in which the system ran on all seven days count. A station without a
    departure in them is left out.
    """
    start = trip_time("start_date")
    days = (
        trip_rows.select(F.col("start_terminal").alias("station_id"), F.to_date(start).alias("day"))
        .where("day is not null")
        .groupBy("station_id", F.trunc("day", "week").alias("week"), "day")
        .count()
    )
    # One row per week of the calendar.
    whole = days.groupBy("week").agg(F.count_distinct("day").alias("days")).where("days = 7").orderBy("week")
    weeks = [row.week for row in whole.collect()]

    @F.arrow_udf("array<struct<first_week:date,last_week:date,weekly_departures:double,change:double>>")
    def cut(known: pa.Array) -> pa.Array:
        rows = []
        for station in known.to_pylist():
            by_week = {w["week"]: w["departures"] for w in station}
            counts = np.array([by_week.get(w, 0) for w in weeks], np.int64)
            levels = [(a, b, float(counts[a : b + 1].mean())) for a, b in demand_periods(counts)]
            before = [None, *(level for *_, level in levels)]
            rows.append(
                [
                    {"first_week": weeks[a], "last_week": weeks[b], "weekly_departures": level, "change": None if old is None else level - old}
                    for (a, b, level), old in zip(levels, before)
                ]
            )
        number = pa.float64()
        fields = [("first_week", pa.date32()), ("last_week", pa.date32()), ("weekly_departures", number), ("change", number)]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    weekly = days.where(F.col("week").isin(weeks) if weeks else F.lit(False)).groupBy("station_id", "week").agg(F.sum("count").alias("departures"))
    series = weekly.groupBy("station_id").agg(F.collect_list(F.struct("week", "departures")).alias("known"))
    return series.select("station_id", F.inline(cut("known")))


def station_demand_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_shifts(trips(spark, tables_dir))


def night_moves(trip_rows: DataFrame, station_list: DataFrame) -> DataFrame:
    """Per day the moves from stations that gained bikes to stations that lost them, over the fewest bike-kilometres."""
    sides = [
        trip_rows.select(F.col(f"{side}_terminal").alias("station_id"), F.to_date(trip_time(f"{side}_date")).alias("day"), F.lit(n).alias("n"))
        for side, n in (("start", -1), ("end", 1))
    ]
    net = sides[0].unionByName(sides[1]).where("day is not null").groupBy("day", "station_id").agg(F.sum("n").alias("bikes")).where("bikes <> 0")
    placed = net.join(station_list.select("station_id", "lat", "long"), "station_id")
    held = F.collect_list(F.struct("station_id", "lat", "long", "bikes")).alias("held")

    @F.arrow_udf("array<struct<from_station:long,to_station:long,bikes:long,distance_km:double>>")
    def planned(days: pa.Array) -> pa.Array:
        rows = []
        for day in days.to_pylist():
            day.sort(key=lambda s: s["station_id"])
            full, empty = ([s for s in day if s["bikes"] * sign > 0] for sign in (1, -1))
            distance = kilometres(full, empty)
            moves = cheapest_moves(np.array([s["bikes"] for s in full]), np.array([-s["bikes"] for s in empty]), distance)
            rows.append(
                [
                    {"from_station": full[i]["station_id"], "to_station": empty[j]["station_id"], "bikes": int(moves[i, j]), "distance_km": float(distance[i, j])}
                    for i, j in np.argwhere(moves > 0)
                ]
            )
        fields = [(n, pa.float64() if n == "distance_km" else pa.int64()) for n in ("from_station", "to_station", "bikes", "distance_km")]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return placed.groupBy("day").agg(held).select("day", F.inline(planned("held")))


def kilometres(left: list[dict], right: list[dict]) -> np.ndarray:
    """Great-circle distances between all stations of two lists."""
    (lat_a, long_a), (lat_b, long_b) = (np.radians([[s["lat"] for s in side], [s["long"] for s in side]]) for side in (left, right))
    half = np.sin((lat_b - lat_a[:, None]) / 2) ** 2 + np.cos(lat_a)[:, None] * np.cos(lat_b) * np.sin((long_b - long_a[:, None]) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.minimum(1.0, np.sqrt(half)))


def rebalancing_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return night_moves(trips(spark, tables_dir), stations(spark, tables_dir))
