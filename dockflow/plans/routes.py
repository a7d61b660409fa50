"""Route summaries: trips per ordered station pair and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.columns import rider_type, trip_time
from dockflow.operators.summary import busiest_first, count_by
from dockflow.session import scratch_database
from dockflow.sources.tables import run_sql, stations, trips, trips_new, write_table

ROUTE_KEYS = ("start_station", "end_station")
TERMINAL_KEYS = ("start_terminal", "end_terminal")

# Trips per pair of station names as stored.
ROUTE_SUMMARY_SQL = """
SELECT start_station, end_station, count(*) AS trips
FROM trip_data GROUP BY start_station, end_station
"""


def route_summary_frame(trip_rows: DataFrame) -> DataFrame:
    """Trips per ordered (start_station, end_station) name pair, busiest first."""
    counts = count_by(trip_rows.select(*ROUTE_KEYS), ROUTE_KEYS, "trips")
    return busiest_first(counts, "trips", ROUTE_KEYS)


def route_summary(spark: SparkSession, tables_dir: str, database: str | None = None, table: str = "trip_summary") -> DataFrame:
    """Create the route summary table (fails if it exists) and return it busiest first."""
    database = database or scratch_database(spark, "routes")
    name = f"{database}.{table}"
    write_table(route_summary_frame(trips(spark, tables_dir)), name, mode="create")
    return busiest_first(spark.table(name), "trips", ROUTE_KEYS)


def route_summary_refresh(spark: SparkSession, tables_dir: str, database: str | None = None, table: str = "trip_summary") -> DataFrame:
    """Rebuild the route summary in place: staging write, then swap."""
    database = database or scratch_database(spark, "routes")
    name = f"{database}.{table}"
    write_table(route_summary_frame(trips(spark, tables_dir)), name, mode="refresh")
    return busiest_first(spark.table(name), "trips", ROUTE_KEYS)


# Trips per month and terminal pair.
ROUTE_SUMMARY_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', coalesce(try_strptime(start_date, '%m/%d/%Y %H:%M'),
                                         try_strptime(start_date, '%Y-%m-%d %H:%M:%S'))) AS DATE) AS month,
       start_terminal, end_terminal, count(*) AS trips
FROM trip_data GROUP BY ALL
"""


def route_summary_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = trips(spark, tables_dir)
    month = F.trunc(F.to_date(trip_time("start_date")), "month")
    return count_by(t.select(month.alias("month"), *TERMINAL_KEYS), ("month", *TERMINAL_KEYS))


ROUTE_SUMMARY_BY_RIDER_TYPE_SQL = """
SELECT CASE lower(trim(subscriber_type, E' \\t\\n\\r\\x0B\\x0C'))
            WHEN 'subscriber' THEN 'Subscriber' WHEN 'customer' THEN 'Customer' END AS rider_type,
       start_terminal, end_terminal, count(*) AS trips
FROM trip_data GROUP BY ALL
"""


def route_summary_by_rider_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = trips(spark, tables_dir)
    return count_by(
        t.select(rider_type("subscriber_type").alias("rider_type"), *TERMINAL_KEYS),
        ("rider_type", *TERMINAL_KEYS),
    )


ROUTE_SUMMARY_CANONICAL_NAMES_SQL = """
SELECT s.name AS start_station, e.name AS end_station, count(*) AS trips
FROM trip_data t
LEFT JOIN station_info s ON s.station_id = t.start_terminal
LEFT JOIN station_info e ON e.station_id = t.end_terminal
GROUP BY ALL
"""


def route_summary_canonical_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route summary under station-list names, looked up by terminal id.

    Trips are first counted per terminal pair (map-side combined), so the name
    lookup joins one row per pair instead of one per trip.
    """
    pairs = count_by(trips(spark, tables_dir).select(*TERMINAL_KEYS), TERMINAL_KEYS)
    names = stations(spark, tables_dir).select("station_id", "name")
    s = names.select(F.col("station_id").alias("start_terminal"), F.col("name").alias("start_station"))
    e = names.select(F.col("station_id").alias("end_terminal"), F.col("name").alias("end_station"))
    named = pairs.join(s, "start_terminal", "left").join(e, "end_terminal", "left")
    return named.groupBy(*ROUTE_KEYS).agg(F.sum("trips").alias("trips"))


ROUTE_SUMMARY_ROLLUP_SQL = """
SELECT CASE grouping(start_terminal, end_terminal) WHEN 0 THEN 'route' WHEN 1 THEN 'station' ELSE 'total' END AS level,
       start_terminal, end_terminal, count(*) AS trips
FROM trip_data GROUP BY ROLLUP (start_terminal, end_terminal)
"""


def route_summary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per route, per start terminal and in total (one ROLLUP aggregate)."""
    t = trips(spark, tables_dir).select(*TERMINAL_KEYS)
    gid = F.grouping_id("start_terminal", "end_terminal")
    level = F.when(gid == 0, "route").when(gid == 1, "station").otherwise("total")
    return (
        t.rollup(*TERMINAL_KEYS)
        .agg(F.count(F.lit(1)).alias("trips"), level.alias("level"))
        .select("level", *TERMINAL_KEYS, "trips")
    )


ROUTE_SUMMARY_RESTATEMENT_SQL = """
SELECT start_station, end_station, sum(o) AS old_trips, sum(n) AS new_trips, sum(n) - sum(o) AS change
FROM (SELECT start_station, end_station, 1 AS o, 0 AS n FROM trip_data
      UNION ALL SELECT start_station, end_station, 0, 1 FROM trip_data_new)
GROUP BY ALL HAVING sum(o) <> sum(n)
"""

# Routes whose trip count differs between two named summaries, in Spark SQL.
RESTATED_ROUTES = """
SELECT start_station, end_station, old_trips, new_trips, new_trips - old_trips AS change
FROM (SELECT coalesce(o.start_station, n.start_station) AS start_station,
             coalesce(o.end_station, n.end_station) AS end_station,
             coalesce(o.trips, 0) AS old_trips, coalesce(n.trips, 0) AS new_trips
      FROM {old_routes} o FULL JOIN {new_routes} n
        ON o.start_station <=> n.start_station AND o.end_station <=> n.end_station)
WHERE old_trips <> new_trips
"""


def route_summary_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes whose published trip count the newer snapshot changes, by SQL over both summaries."""
    old, new = (count_by(t.select(*ROUTE_KEYS), ROUTE_KEYS) for t in (trips(spark, tables_dir), trips_new(spark, tables_dir)))
    return run_sql(spark, RESTATED_ROUTES, old_routes=old, new_routes=new)
