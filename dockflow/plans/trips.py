"""Trip analytics over the older snapshot: station flows, time profiles, routes.

All jobs are aggregates with map-side partial aggregation; joins with the
station list happen after aggregation (one row per terminal or pair) except
where a per-trip value is needed, and then the station list is broadcast only
after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import haversine_km, iso_weekday, rider_type, trip_time, zip5
from dockflow.operators.joins import checked_broadcast, is_small
from dockflow.operators.sequence import with_previous
from dockflow.operators.summary import count_by, ranked
from dockflow.sources.tables import stations, trips

TERMINALS = ("start_terminal", "end_terminal")

# DuckDB forms of the trip time parse used by the reference SQL below.
_ST = "coalesce(try_strptime(start_date, '%m/%d/%Y %H:%M'), try_strptime(start_date, '%Y-%m-%d %H:%M:%S'))"
_ET = "coalesce(try_strptime(end_date, '%m/%d/%Y %H:%M'), try_strptime(end_date, '%Y-%m-%d %H:%M:%S'))"
_RIDER = (
    "CASE lower(trim(subscriber_type, E' \\t\\n\\r\\x0B\\x0C')) WHEN 'subscriber' THEN 'Subscriber' "
    "WHEN 'customer' THEN 'Customer' END"
)


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips(spark, tables_dir).withColumn("start_time", trip_time("start_date"))


STATION_DEPARTURES_ARRIVALS_SQL = """
SELECT station_id, sum(d) AS departures, sum(a) AS arrivals, sum(a) - sum(d) AS net_flow
FROM (SELECT start_terminal AS station_id, 1 AS d, 0 AS a FROM trip_data
      UNION ALL SELECT end_terminal, 0, 1 FROM trip_data) GROUP BY station_id
"""


def station_departures_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and net inflow per station in one aggregation.

    Each trip is emitted once per side with ``stack``, so both counts come from
    a single shuffle instead of two aggregates and a join.
    """
    sides = trips(spark, tables_dir).select(
        F.expr("stack(2, start_terminal, 1, 0, end_terminal, 0, 1) AS (station_id, d, a)")
    )
    agg = sides.groupBy("station_id").agg(F.sum("d").alias("departures"), F.sum("a").alias("arrivals"))
    return agg.select("station_id", "departures", "arrivals", (F.col("arrivals") - F.col("departures")).alias("net_flow"))


STATION_DAILY_NET_FLOW_SQL = f"""
SELECT station_id, day, sum(d) AS departures, sum(a) AS arrivals, sum(a) - sum(d) AS net_flow
FROM (SELECT start_terminal AS station_id, CAST({_ST} AS DATE) AS day, 1 AS d, 0 AS a FROM trip_data
      UNION ALL SELECT end_terminal, CAST({_ET} AS DATE), 0, 1 FROM trip_data)
WHERE day IS NOT NULL GROUP BY station_id, day
"""


def station_daily_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = trips(spark, tables_dir).select(
        "start_terminal",
        "end_terminal",
        F.to_date(trip_time("start_date")).alias("sd"),
        F.to_date(trip_time("end_date")).alias("ed"),
    )
    sides = t.select(F.expr("stack(2, start_terminal, sd, 1, 0, end_terminal, ed, 0, 1) AS (station_id, day, d, a)"))
    agg = sides.where(F.col("day").isNotNull()).groupBy("station_id", "day").agg(
        F.sum("d").alias("departures"), F.sum("a").alias("arrivals")
    )
    return agg.select("station_id", "day", "departures", "arrivals", (F.col("arrivals") - F.col("departures")).alias("net_flow"))


STATION_HOURLY_DEPARTURES_SQL = f"""
SELECT start_terminal AS station_id, CAST(isodow({_ST}) AS INTEGER) AS day_of_week,
       CAST(hour({_ST}) AS INTEGER) AS hour, count(*) AS departures
FROM trip_data WHERE {_ST} IS NOT NULL GROUP BY ALL
"""


def station_hourly_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _timed(spark, tables_dir).where(F.col("start_time").isNotNull())
    return count_by(
        t.select(
            F.col("start_terminal").alias("station_id"),
            iso_weekday(F.col("start_time")).cast("int").alias("day_of_week"),
            F.hour("start_time").cast("int").alias("hour"),
        ),
        ("station_id", "day_of_week", "hour"),
        "departures",
    )


TOP_DESTINATIONS_PER_STATION_SQL = """
SELECT start_terminal, CAST(rank AS INTEGER) AS rank, end_terminal, trips FROM (
  SELECT start_terminal, end_terminal, count(*) AS trips,
         row_number() OVER (PARTITION BY start_terminal ORDER BY count(*) DESC, end_terminal) AS rank
  FROM trip_data GROUP BY start_terminal, end_terminal) WHERE rank <= 3
"""


def top_destinations_per_station(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` most frequent destinations per start terminal.

    The window runs over route counts (one row per terminal pair), never over
    raw trips, so a busy station does not gather its trips in one task.
    """
    routes = count_by(trips(spark, tables_dir).select(*TERMINALS), TERMINALS)
    w = Window.partitionBy("start_terminal").orderBy(F.col("trips").desc(), F.col("end_terminal").asc())
    ranked = routes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("start_terminal", F.col("rank").cast("int"), "end_terminal", "trips")


ROUTE_DURATION_STATS_SQL = """
SELECT start_terminal, end_terminal, count(*) AS trips, min(duration) AS min_duration,
       max(duration) AS max_duration, avg(duration) AS mean_duration,
       quantile_cont(duration, 0.5) AS median_duration
FROM trip_data WHERE duration >= 0 GROUP BY start_terminal, end_terminal
"""


def route_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max, mean and exact median duration per terminal pair."""
    t = trips(spark, tables_dir).where(F.col("duration") >= 0)
    return t.groupBy(*TERMINALS).agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        F.avg("duration").alias("mean_duration"),
        F.median("duration").cast("double").alias("median_duration"),
    )


ROUND_TRIP_SHARE_SQL = """
SELECT start_terminal AS station_id, count(*) AS trips,
       count(*) FILTER (WHERE end_terminal = start_terminal) AS round_trips,
       count(*) FILTER (WHERE end_terminal = start_terminal) / count(*) AS share
FROM trip_data GROUP BY start_terminal
"""


def round_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = trips(spark, tables_dir)
    agg = t.groupBy(F.col("start_terminal").alias("station_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("end_terminal") == F.col("start_terminal"), 1)).alias("round_trips"),
    )
    return agg.withColumn("share", F.col("round_trips") / F.col("trips"))


DAILY_TRIPS_BY_RIDER_TYPE_SQL = f"""
SELECT CAST({_ST} AS DATE) AS day, {_RIDER} AS rider_type, count(*) AS trips,
       CAST(coalesce(sum(duration) FILTER (WHERE duration >= 0), 0) AS BIGINT) AS ride_seconds
FROM trip_data WHERE {_ST} IS NOT NULL GROUP BY ALL
"""


def _ride_seconds() -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("duration") >= 0, F.col("duration"))), F.lit(0)).cast("bigint")


def daily_trips_by_rider_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _timed(spark, tables_dir).where(F.col("start_time").isNotNull())
    return t.groupBy(
        F.to_date("start_time").alias("day"), rider_type("subscriber_type").alias("rider_type")
    ).agg(F.count(F.lit(1)).alias("trips"), _ride_seconds().alias("ride_seconds"))


ROUTE_SHARE_WITHIN_STATION_SQL = """
SELECT start_terminal, end_terminal, count(*) AS trips,
       sum(count(*)) OVER (PARTITION BY start_terminal) AS station_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY start_terminal) AS share
FROM trip_data GROUP BY start_terminal, end_terminal
"""


def route_share_within_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    routes = count_by(trips(spark, tables_dir).select(*TERMINALS), TERMINALS)
    station_trips = F.sum("trips").over(Window.partitionBy("start_terminal"))
    return routes.withColumn("station_trips", station_trips).withColumn(
        "share", F.col("trips") / F.col("station_trips")
    )


ROUTE_DISTANCES_SQL = """
SELECT r.start_terminal, r.end_terminal, r.trips,
       2 * 6371 * asin(least(1, sqrt(pow(sin(radians(e.lat - s.lat) / 2), 2)
         + cos(radians(s.lat)) * cos(radians(e.lat)) * pow(sin(radians(e.long - s.long) / 2), 2)))) AS distance_km
FROM (SELECT start_terminal, end_terminal, count(*) AS trips FROM trip_data GROUP BY ALL) r
LEFT JOIN station_info s ON s.station_id = r.start_terminal
LEFT JOIN station_info e ON e.station_id = r.end_terminal
"""


def _positions(spark: SparkSession, tables_dir: str, prefix: str) -> DataFrame:
    return stations(spark, tables_dir).select(
        F.col("station_id").alias(f"{prefix}_terminal"),
        F.col("lat").alias(f"{prefix}_lat"),
        F.col("long").alias(f"{prefix}_long"),
    )


def _distance() -> F.Column:
    return haversine_km(F.col("start_lat"), F.col("start_long"), F.col("end_lat"), F.col("end_long"))


def route_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    routes = count_by(trips(spark, tables_dir).select(*TERMINALS), TERMINALS)
    placed = routes.join(_positions(spark, tables_dir, "start"), "start_terminal", "left").join(
        _positions(spark, tables_dir, "end"), "end_terminal", "left"
    )
    return placed.select(*TERMINALS, "trips", _distance().alias("distance_km"))


TRIP_SPEED_OUTLIERS_SQL = """
SELECT trip_id, start_terminal, end_terminal, duration, speed_kmh FROM (
  SELECT t.trip_id, t.start_terminal, t.end_terminal, t.duration,
         2 * 6371 * asin(least(1, sqrt(pow(sin(radians(e.lat - s.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(e.lat)) * pow(sin(radians(e.long - s.long) / 2), 2))))
           / (t.duration / 3600) AS speed_kmh
  FROM trip_data t JOIN station_info s ON s.station_id = t.start_terminal
  JOIN station_info e ON e.station_id = t.end_terminal
  WHERE t.duration > 0 AND t.start_terminal <> t.end_terminal) WHERE speed_kmh > 30
"""


def trip_speed_outliers(spark: SparkSession, tables_dir: str, max_kmh: float = 30.0) -> DataFrame:
    """Trips faster than ``max_kmh`` in a straight line between their stations.

    This needs a per-trip lookup, so the station list is broadcast (after a
    size check) and the trips are never shuffled on their skewed terminals.
    """
    t = trips(spark, tables_dir).where((F.col("duration") > 0) & (F.col("start_terminal") != F.col("end_terminal")))
    small = is_small(stations(spark, tables_dir))
    start = checked_broadcast(_positions(spark, tables_dir, "start"), small=small)
    end = checked_broadcast(_positions(spark, tables_dir, "end"), small=small)
    placed = t.select("trip_id", *TERMINALS, "duration").join(start, "start_terminal").join(end, "end_terminal")
    speed = _distance() / (F.col("duration") / F.lit(3600.0))
    return placed.select("trip_id", *TERMINALS, "duration", speed.alias("speed_kmh")).where(F.col("speed_kmh") > max_kmh)


INTERCITY_FLOWS_SQL = """
SELECT s.landmark AS start_city, e.landmark AS end_city, count(*) AS trips
FROM trip_data t LEFT JOIN station_info s ON s.station_id = t.start_terminal
LEFT JOIN station_info e ON e.station_id = t.end_terminal GROUP BY ALL
"""


def intercity_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    routes = count_by(trips(spark, tables_dir).select(*TERMINALS), TERMINALS)
    cities = stations(spark, tables_dir).select("station_id", "landmark")
    s = cities.select(F.col("station_id").alias("start_terminal"), F.col("landmark").alias("start_city"))
    e = cities.select(F.col("station_id").alias("end_terminal"), F.col("landmark").alias("end_city"))
    placed = routes.join(s, "start_terminal", "left").join(e, "end_terminal", "left")
    return placed.groupBy("start_city", "end_city").agg(F.sum("trips").alias("trips"))


STATION_UTILISATION_SQL = f"""
SELECT s.station_id, d.departures, d.active_days, s.dockcount,
       d.departures / (s.dockcount * d.active_days) AS departures_per_dock_day
FROM (SELECT start_terminal, count(*) AS departures, count(DISTINCT CAST({_ST} AS DATE)) AS active_days
      FROM trip_data WHERE {_ST} IS NOT NULL GROUP BY start_terminal) d
JOIN station_info s ON s.station_id = d.start_terminal
"""


def station_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _timed(spark, tables_dir).where(F.col("start_time").isNotNull())
    per_station = t.groupBy(F.col("start_terminal").alias("station_id")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_distinct(F.to_date("start_time")).alias("active_days"),
    )
    docks = stations(spark, tables_dir).select("station_id", "dockcount")
    joined = per_station.join(docks, "station_id")
    ratio = F.col("departures") / (F.col("dockcount") * F.col("active_days"))
    return joined.select("station_id", "departures", "active_days", "dockcount", ratio.cast("double").alias("departures_per_dock_day"))


BIKE_RELOCATIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM trip_data WHERE bike_number IS NOT NULL AND {_ST} IS NOT NULL),
o AS (SELECT *, lag(end_terminal) OVER w AS prev_end, lag(trip_id) OVER w AS prev_trip
      FROM d WINDOW w AS (PARTITION BY bike_number ORDER BY {_ST} NULLS FIRST, trip_id NULLS FIRST,
        duration NULLS FIRST, start_date NULLS FIRST, start_station NULLS FIRST, start_terminal NULLS FIRST,
        end_date NULLS FIRST, end_station NULLS FIRST, end_terminal NULLS FIRST, subscriber_type NULLS FIRST,
        zip_code NULLS FIRST))
SELECT bike_number AS bike_id, prev_trip AS from_trip_id, trip_id AS to_trip_id,
       prev_end AS from_terminal, start_terminal AS to_terminal
FROM o WHERE prev_trip IS NOT NULL AND start_terminal <> prev_end
"""

_TRIP_ORDER = (
    "trip_id",
    "duration",
    "start_date",
    "start_station",
    "start_terminal",
    "end_date",
    "end_station",
    "end_terminal",
    "subscriber_type",
    "zip_code",
)


def bike_relocations(spark: SparkSession, tables_dir: str, num_partitions: int | None = None) -> DataFrame:
    """Staff moves: a bike's next trip starts where its previous trip did not end.

    Rows are de-duplicated, then each trip is paired with the bike's previous
    trip in (start time, trip_id, remaining columns) order. The pairing is
    range-partitioned on (bike, order), so a bike with a very long history is
    split over many tasks instead of being sorted in one.
    """
    d = _timed(spark, tables_dir).where(F.col("bike_number").isNotNull() & F.col("start_time").isNotNull()).distinct()
    order = [F.col("start_time").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in _TRIP_ORDER]]
    paired = with_previous(d, ["bike_number"], order, ["trip_id", "end_terminal"], "prev_", num_partitions, keep=["start_terminal"])
    moved = paired.where(
        F.col("prev_bike_number").isNotNull() & (F.col("start_terminal") != F.col("prev_end_terminal"))
    )
    return moved.select(
        F.col("bike_number").alias("bike_id"),
        F.col("prev_trip_id").alias("from_trip_id"),
        F.col("trip_id").alias("to_trip_id"),
        F.col("prev_end_terminal").alias("from_terminal"),
        F.col("start_terminal").alias("to_terminal"),
    )


BIKE_DAILY_USAGE_SQL = f"""
SELECT bike_number AS bike_id, CAST({_ST} AS DATE) AS day, count(*) AS trips,
       CAST(coalesce(sum(duration) FILTER (WHERE duration >= 0), 0) AS BIGINT) AS ride_seconds
FROM trip_data WHERE bike_number IS NOT NULL AND {_ST} IS NOT NULL GROUP BY ALL
"""


def bike_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _timed(spark, tables_dir).where(F.col("bike_number").isNotNull() & F.col("start_time").isNotNull())
    return t.groupBy(F.col("bike_number").alias("bike_id"), F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), _ride_seconds().alias("ride_seconds")
    )


ZIP_CODE_RIDER_SUMMARY_SQL = f"""
SELECT CASE WHEN z IS NULL OR z = '' OR lower(z) = 'nil' THEN 'missing'
            WHEN regexp_full_match(z, '[0-9]{{5}}(-[0-9]{{4}})?') THEN substr(z, 1, 5)
            ELSE 'invalid' END AS zip5, rider_type, count(*) AS trips
FROM (SELECT trim(zip_code, E' \\t\\n\\r\\x0B\\x0C') AS z, {_RIDER} AS rider_type FROM trip_data) GROUP BY ALL
"""


def zip_code_rider_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = trips(spark, tables_dir)
    return count_by(
        t.select(zip5("zip_code").alias("zip5"), rider_type("subscriber_type").alias("rider_type")),
        ("zip5", "rider_type"),
    )


COMMUTE_PEAK_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_terminal, end_terminal) AS INTEGER) AS rank,
       start_terminal, end_terminal, trips
FROM (SELECT start_terminal, end_terminal, count(*) AS trips FROM trip_data
      WHERE subscriber_type = 'Subscriber' AND isodow({_ST}) <= 5 AND hour({_ST}) IN (7, 8, 16, 17, 18)
      GROUP BY ALL)
ORDER BY rank LIMIT 10
"""

PEAK_HOURS = (7, 8, 16, 17, 18)


def commute_peak_routes(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` member routes in weekday peaks (a top-k report)."""
    t = _timed(spark, tables_dir).where(
        (F.col("subscriber_type") == "Subscriber")
        & (iso_weekday(F.col("start_time")) <= 5)
        & F.hour("start_time").isin(*PEAK_HOURS)
    )
    routes = count_by(t.select(*TERMINALS), TERMINALS)
    best = ranked(routes, "trips", TERMINALS, top)
    return best.select(F.col("rank").cast("int"), *TERMINALS, "trips")


RUNNING_STATION_TRIPS_SQL = f"""
SELECT station_id, day, trips,
       sum(trips) OVER (PARTITION BY station_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS cumulative_trips
FROM (SELECT start_terminal AS station_id, CAST({_ST} AS DATE) AS day, count(*) AS trips
      FROM trip_data WHERE {_ST} IS NOT NULL GROUP BY ALL)
"""


def running_station_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily departures per station with the running total (window over daily counts)."""
    t = _timed(spark, tables_dir).where(F.col("start_time").isNotNull())
    daily = count_by(
        t.select(F.col("start_terminal").alias("station_id"), F.to_date("start_time").alias("day")),
        ("station_id", "day"),
    )
    w = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_trips", F.sum("trips").over(w))
