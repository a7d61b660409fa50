"""Streaming jobs that follow bikes: which stand idle, and how soon taken ones are replaced.

Trips may be recorded very late, so nothing is dropped by a watermark. State stays small
because trips are merged into blocks of time before they are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import trip_time
from dockflow.session import scratch_database, unique_suffix, work_path
from dockflow.sources.tables import TRIP_SCHEMA
from dockflow.streaming.runner import complete_aggregate, file_stream, latest_updates, published, run, update_aggregate

TRIPS = "trip_data.parquet"
REPLACED_WITHIN = 30 * 60

_TIMES = """
SELECT *, coalesce(try_strptime(start_date, '%m/%d/%Y %H:%M'), try_strptime(start_date, '%Y-%m-%d %H:%M:%S')) AS s,
       coalesce(try_strptime(end_date, '%m/%d/%Y %H:%M'), try_strptime(end_date, '%Y-%m-%d %H:%M:%S')) AS e
FROM trip_data
"""

# Ends of rides after which the bike has no ride that starts within a day and goes on.
BIKE_IDLE_ALERT_SQL = f"""
WITH rides AS (SELECT * FROM ({_TIMES}) WHERE bike_number IS NOT NULL AND e >= s),
stops AS (SELECT bike_number, e, arg_max(end_terminal, (trip_id, end_terminal)) AS station_id FROM rides GROUP BY ALL)
SELECT bike_number AS bike_id, e AS idle_since, station_id FROM stops t
WHERE e + INTERVAL 24 HOUR <= (SELECT max(e) FROM rides)
  AND NOT EXISTS (SELECT 1 FROM rides r WHERE r.bike_number = t.bike_number AND r.e > t.e AND r.s < t.e + INTERVAL 24 HOUR)
"""

# Each departure with the earliest arrival at its station in the half hour after it.
MISSED_BIKE_SQL = f"""
WITH t AS ({_TIMES}),
d AS (SELECT DISTINCT trip_id, start_terminal AS station_id, s AS departure_time FROM t WHERE s IS NOT NULL),
a AS (SELECT DISTINCT end_terminal, e FROM t WHERE e IS NOT NULL)
SELECT trip_id, station_id, departure_time, min(e) AS next_arrival_time
FROM d LEFT JOIN a ON end_terminal = station_id AND e > departure_time AND e <= departure_time + INTERVAL 30 MINUTE
GROUP BY ALL
"""


def busy_blocks(rides: DataFrame, idle_hours: int) -> DataFrame:
    """Per bike and block of ``idle_hours`` the first start and the last stop of the rides that start in it.

    Rides that start in one block are never separated by an idle time, so the block
    stands for all of them, however many there are.
    """
    timed = rides.select("trip_id", "end_terminal", F.col("bike_number").alias("bike_id"), trip_time("start_date").alias("start"), trip_time("end_date").alias("end"))
    block = F.floor(F.col("start").cast("long") / (3600 * idle_hours))
    return (
        timed.where("bike_id is not null and end >= start")
        .groupBy("bike_id", block.alias("block"))
        .agg(F.min("start").alias("start"), F.max(F.struct("end", "trip_id", "end_terminal")).alias("stop"))
    )


def idle_alerts(blocks: DataFrame, idle_hours: int) -> DataFrame:
    """Stops after which a bike isn't ridden for ``idle_hours``, as far as the trips tell."""
    by_bike = Window.partitionBy("bike_id").orderBy("block")
    latest = blocks.agg(F.max("stop.end").alias("latest"))
    idle_until = F.col("last.end") + F.expr(f"interval {int(idle_hours)} hours")
    return (
        blocks.select("bike_id", F.max("stop").over(by_bike).alias("last"), F.lead("start").over(by_bike).alias("next_start"))
        .crossJoin(F.broadcast(latest))  # one row
        .where((F.col("next_start").isNull() | (F.col("next_start") >= idle_until)) & (idle_until <= F.col("latest")))
        .select("bike_id", F.col("last.end").alias("idle_since"), F.col("last.end_terminal").alias("station_id"))
    )


def bike_idle_alert_stream(
    spark: SparkSession,
    tables_dir: str,
    idle_hours: int = 24,
    database: str | None = None,
    checkpoint: str | None = None,
    pattern: str = TRIPS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bikes that nobody has ridden for ``idle_hours``, and the station where each was left.

    State holds one entry per bike and block of that length, in the checkpoint. A ride that
    is recorded late joins its block, and an alert that it disproves is gone from the next
    result. Rerunning with the same checkpoint resumes without counting a file twice.
    """
    database = database or scratch_database(spark, "idle_stream")
    checkpoint = checkpoint or work_path(spark, "streams/idle_stream")
    table = f"{database}.bike_busy_blocks"
    stream = file_stream(spark, tables_dir, TRIP_SCHEMA, pattern, max_files_per_trigger)
    run(complete_aggregate(busy_blocks(stream, idle_hours), table, checkpoint, f"idle_{unique_suffix()}"))
    return idle_alerts(published(spark, table), idle_hours)


def station_meetings(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Distinct departures per station and half hour, with the times of arrivals that may follow them.

    An arrival belongs to its own half hour and to the one before. Copies and arrivals at
    the same moment are merged before they are kept.
    """
    leave, arrive = trip_time("start_date"), trip_time("end_date")
    half_hour = lambda time: F.floor(time.cast("long") / REPLACED_WITHIN)
    left = departures.select(
        F.col("start_terminal").alias("station_id"), half_hour(leave).alias("block"), F.struct("trip_id", leave.alias("time")).alias("departure"), F.lit(None).cast("timestamp").alias("arrival")
    ).where("departure.time is not null")
    came = arrivals.select(F.col("end_terminal").alias("station_id"), arrive.alias("arrival")).where("arrival is not null").select(
        "station_id", F.explode(F.array(half_hour(F.col("arrival")), half_hour(F.col("arrival")) - 1)).alias("block"),
        F.lit(None).cast("struct<trip_id:bigint,time:timestamp>").alias("departure"), "arrival",
    )
    return left.unionByName(came).groupBy("station_id", "block").agg(F.collect_set("departure").alias("departures"), F.collect_set("arrival").alias("arrivals"))


def missed_bike_stream(
    spark: SparkSession,
    tables_dir: str,
    checkpoint: str | None = None,
    pattern: str = TRIPS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every departure with the next bike to reach that station within half an hour, if any.

    Departures and arrivals are two streams that meet per station and half hour. Both wait
    in the checkpoint for rows that are recorded later. Each micro-batch writes the half
    hours it changed, under its own number, so a repeated one replaces itself.
    """
    checkpoint = checkpoint or work_path(spark, "streams/missed_stream")
    departures, arrivals = (file_stream(spark, tables_dir, TRIP_SCHEMA, pattern, max_files_per_trigger) for _ in range(2))
    results = f"{checkpoint.rstrip('/')}-results"
    run(update_aggregate(station_meetings(departures, arrivals), results, checkpoint, f"missed_{unique_suffix()}"))
    met = latest_updates(spark, results, ["station_id", "block"], "departures array<struct<trip_id:bigint,time:timestamp>>, arrivals array<timestamp>")
    departed, window = F.col("departure.time"), F.expr(f"interval {REPLACED_WITHIN} seconds")
    return met.select("station_id", "arrivals", F.explode("departures").alias("departure")).select(
        F.col("departure.trip_id").alias("trip_id"), "station_id", departed.alias("departure_time"),
        F.array_min(F.filter("arrivals", lambda a: (a > departed) & (a <= departed + window))).alias("next_arrival_time"),
    )
