"""Jobs for running the fleet: the typed trip table, rebalancing needs, peak use, retention.

Everything that depends on the order of events is first reduced to one row per
station or system and moment, so sorting and folding are bounded by the calendar
and not by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import rider_type, trip_time, zip5
from dockflow.session import scratch_database
from dockflow.sources.tables import TRIP_COLUMNS, read_table, stations, trips, write_table

# DuckDB forms of the trip time parse used by the reference SQL below.
_START = "coalesce(try_strptime(start_date, '%m/%d/%Y %H:%M'), try_strptime(start_date, '%Y-%m-%d %H:%M:%S'))"
_END = "coalesce(try_strptime(end_date, '%m/%d/%Y %H:%M'), try_strptime(end_date, '%Y-%m-%d %H:%M:%S'))"

TRIP_WAREHOUSE_LOAD_SQL = f"""
SELECT DISTINCT trip_id, duration, {_START} AS start_time, start_terminal, s.name AS start_station,
       s.landmark AS start_city, {_END} AS end_time, end_terminal, e.name AS end_station, e.landmark AS end_city,
       bike_number, CASE lower(trim(subscriber_type, E' \\t\\n\\r\\x0B\\x0C'))
         WHEN 'subscriber' THEN 'Subscriber' WHEN 'customer' THEN 'Customer' END AS rider_type, zip_code,
       CAST(date_trunc('month', {_START}) AS DATE) AS month
FROM trip_data LEFT JOIN station_info s ON s.station_id = start_terminal
LEFT JOIN station_info e ON e.station_id = end_terminal
"""


def typed_trips(trip_rows: DataFrame, station_list: DataFrame) -> DataFrame:
    """Trips with real times, station names and cities by terminal, and a month; each once."""
    for side in ("start", "end"):
        names = station_list.select(
            F.col("station_id").alias(f"{side}_terminal"),
            F.col("name").alias(f"_{side}_name"),
            F.col("landmark").alias(f"{side}_city"),
        )
        trip_rows = trip_rows.join(names, f"{side}_terminal", "left")
    return trip_rows.select(
        "trip_id",
        "duration",
        trip_time("start_date").alias("start_time"),
        "start_terminal",
        F.col("_start_name").alias("start_station"),
        "start_city",
        trip_time("end_date").alias("end_time"),
        "end_terminal",
        F.col("_end_name").alias("end_station"),
        "end_city",
        "bike_number",
        rider_type("subscriber_type").alias("rider_type"),
        "zip_code",
        F.trunc(trip_time("start_date"), "month").alias("month"),
    ).distinct()


def trip_warehouse_load(spark: SparkSession, tables_dir: str, database: str | None = None, table: str = "trips_typed") -> DataFrame:
    """Write the typed trip table, partitioned by month, and return it.

    Rows are brought together by month before the write, so a month is stored in a
    few large files; adaptive execution splits a month that is too large for one.
    """
    database = database or scratch_database(spark, "warehouse")
    typed = typed_trips(trips(spark, tables_dir), stations(spark, tables_dir)).hint("rebalance", "month")
    return write_table(typed, f"{database}.{table}", mode="refresh", partition_by=["month"])


STATION_REBALANCING_NEEDS_SQL = f"""
WITH RECURSIVE sides AS (
  SELECT start_terminal AS station_id, {_START} AS t, -1 AS c FROM trip_data
  UNION ALL SELECT end_terminal, {_END}, 1 FROM trip_data),
net AS (
  SELECT station_id, t, CAST(sum(c) AS BIGINT) AS c, greatest(any_value(dockcount), 0) AS docks,
         row_number() OVER (PARTITION BY station_id ORDER BY t) AS r
  FROM sides JOIN station_info USING (station_id) WHERE t IS NOT NULL GROUP BY station_id, t),
walk AS (
  SELECT station_id, r, t, c, docks, docks // 2 + c AS wanted FROM net WHERE r = 1
  UNION ALL
  SELECT n.station_id, n.r, n.t, n.c, n.docks, greatest(0, least(w.docks, w.wanted)) + n.c
  FROM walk w JOIN net n ON n.station_id = w.station_id AND n.r = w.r + 1)
SELECT station_id, CAST(t AS DATE) AS day, sum(c) AS net_flow, sum(greatest(0, -wanted)) AS bikes_in,
       sum(greatest(0, wanted - docks)) AS bikes_out, arg_max(greatest(0, least(docks, wanted)), t) AS end_stock
FROM walk GROUP BY ALL
"""


def _within(stock: Column, docks: Column) -> Column:
    return F.greatest(F.least(stock, docks), F.lit(0).cast("bigint"))


def rebalancing_needs(trip_rows: DataFrame, station_list: DataFrame) -> DataFrame:
    """Bikes to bring to or take from each station each day, from stock followed over time.

    What a whole day does to the stock it begins with is again a shift held within two
    limits. These three numbers per day carry the stock over the days of a station;
    each day is then followed change by change on its own.
    """
    sides = trip_rows.select(
        F.inline(
            F.array(
                F.struct(F.col("start_terminal").alias("station_id"), trip_time("start_date").alias("time"), F.lit(-1).alias("change")),
                F.struct(F.col("end_terminal").alias("station_id"), trip_time("end_date").alias("time"), F.lit(1).alias("change")),
            )
        )
    )
    docks = F.col("docks")
    capacity = station_list.select("station_id", F.greatest(F.col("dockcount").cast("bigint"), F.lit(0)).alias("docks"))
    moments = sides.where(F.col("time").isNotNull()).groupBy("station_id", "time").agg(F.sum("change").alias("change"))
    days = (
        moments.groupBy("station_id", F.to_date("time").alias("day"))
        .agg(F.sort_array(F.collect_list(F.struct("time", "change"))).getField("change").alias("changes"))
        .join(capacity, "station_id")
    )

    none = F.lit(0).cast("bigint")
    effect = F.aggregate(
        "changes",
        F.struct(none.alias("shift"), none.alias("low"), docks.alias("high")),
        lambda e, c: F.struct(
            (e["shift"] + c).alias("shift"), _within(e["low"] + c, docks).alias("low"), _within(e["high"] + c, docks).alias("high")
        ),
    )
    opening = F.aggregate(
        "effects",
        F.struct(F.floor(docks / 2).alias("stock"), F.array().cast("array<struct<day:date,opening:bigint>>").alias("days")),
        lambda s, d: F.struct(
            F.greatest(F.least(s["stock"] + d["e"]["shift"], d["e"]["high"]), d["e"]["low"]).alias("stock"),
            F.concat(s["days"], F.array(F.struct(d["day"].alias("day"), s["stock"].alias("opening")))).alias("days"),
        ),
    )
    openings = (
        days.select("station_id", "docks", "day", effect.alias("e"))
        .groupBy("station_id", "docks")
        .agg(F.sort_array(F.collect_list(F.struct("day", "e"))).alias("effects"))
        .select("station_id", F.inline(opening.getField("days")))
    )

    followed = F.aggregate(
        "changes",
        F.struct(F.col("opening").alias("stock"), none.alias("bikes_in"), none.alias("bikes_out")),
        lambda s, c: F.struct(
            _within(s["stock"] + c, docks).alias("stock"),
            (s["bikes_in"] + F.greatest(-(s["stock"] + c), none)).alias("bikes_in"),
            (s["bikes_out"] + F.greatest(s["stock"] + c - docks, none)).alias("bikes_out"),
        ),
    )
    return (
        days.join(openings, ["station_id", "day"])
        .select("station_id", "day", F.aggregate("changes", none, lambda s, c: s + c).alias("net_flow"), followed.alias("f"))
        .select("station_id", "day", "net_flow", "f.bikes_in", "f.bikes_out", F.col("f.stock").alias("end_stock"))
    )


def station_rebalancing_needs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebalancing_needs(trips(spark, tables_dir), stations(spark, tables_dir))


RIDER_RETENTION_BY_ZIP_SQL = f"""
WITH active AS (
  SELECT DISTINCT member_id, CAST(date_trunc('month', {_START}) AS DATE) AS month
  FROM trip_data JOIN trip_members USING (trip_id) WHERE member_id IS NOT NULL AND {_START} IS NOT NULL),
homes AS (
  SELECT DISTINCT member_id, CASE WHEN z IS NULL OR z = '' OR lower(z) = 'nil' THEN 'missing'
         WHEN regexp_full_match(z, '[0-9]{{5}}(-[0-9]{{4}})?') THEN substr(z, 1, 5) ELSE 'invalid' END AS zip5
  FROM (SELECT member_id, trim(zip_code, E' \\t\\n\\r\\x0B\\x0C') AS z FROM members)),
counts AS (
  SELECT coalesce(zip5, 'missing') AS zip5, a.month, count(*) AS active_members, count(n.member_id) AS retained
  FROM active a LEFT JOIN homes USING (member_id)
  LEFT JOIN active n ON n.member_id = a.member_id AND n.month = a.month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT zip5, month, active_members, CASE WHEN month < (SELECT max(month) FROM active) THEN retained END AS retained_members,
       CASE WHEN month < (SELECT max(month) FROM active) THEN retained / active_members END AS retention
FROM counts
"""


def rider_retention_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per home postal code who ride in one month and again in the next."""
    month = F.trunc(trip_time("start_date"), "month")
    months = trips(spark, tables_dir).select("trip_id", month.alias("month")).where(F.col("month").isNotNull())
    links = read_table(spark, tables_dir, "trip_members").where(F.col("member_id").isNotNull())
    active = months.join(links, "trip_id").select("member_id", "month").distinct()
    homes = read_table(spark, tables_dir, "members").select("member_id", zip5("zip_code").alias("zip5")).distinct()
    following = F.lead("month").over(Window.partitionBy("member_id").orderBy("month"))
    counts = (
        active.withColumn("again", following.eqNullSafe(F.add_months("month", 1)))
        .join(homes, "member_id", "left")
        .groupBy(F.coalesce("zip5", F.lit("missing")).alias("zip5"), "month")
        .agg(F.count(F.lit(1)).alias("active_members"), F.count_if("again").alias("retained"))
    )
    retained = F.when(F.col("month") < months.join(links, "trip_id", "left_semi").agg(F.max("month")).scalar(), F.col("retained"))
    return counts.select(
        "zip5", "month", "active_members", retained.alias("retained_members"), (retained / F.col("active_members")).alias("retention")
    )


FLEET_PEAK_USAGE_SQL = f"""
WITH t AS (SELECT {_START} AS s, {_END} AS e FROM (SELECT DISTINCT * FROM trip_data) WHERE {_START} < {_END}),
moments AS (SELECT DISTINCT s AS m FROM t UNION SELECT date_trunc('day', s) FROM t),
used AS (SELECT m, count(s) AS n FROM moments LEFT JOIN t ON s <= m AND m < e GROUP BY m)
SELECT CAST(m AS DATE) AS day, max(n) AS peak_trips, arg_min(m, (-n, m)) AS peak_time FROM used GROUP BY 1
"""


def peak_usage(trip_rows: DataFrame) -> DataFrame:
    """The most trips under way at once on each day with a start, and the first such moment.

    Starts and ends become changes per moment. They are summed up within each day, and
    the days' own sums, one row each, give the number under way at midnight.
    """
    start, end = trip_time("start_date"), trip_time("end_date")
    spans = trip_rows.select(*TRIP_COLUMNS).distinct().select(start.alias("start"), end.alias("end")).where("start < end")
    steps = [(F.date_trunc("day", "start"), 0, True), (F.col("start"), 1, True), (F.col("end"), -1, False)]
    changes = spans.select(
        F.inline(F.array(*[F.struct(t.alias("time"), F.lit(c).alias("change"), F.lit(b).alias("begins")) for t, c, b in steps]))
    )
    moments = changes.groupBy("time").agg(F.sum("change").alias("change"), F.max("begins").alias("begins"))
    so_far = F.sum("change").over(Window.partitionBy("day").orderBy("time"))
    days = (
        moments.withColumn("day", F.to_date("time"))
        .withColumn("so_far", so_far)
        .groupBy("day")
        .agg(
            F.sum("change").alias("change"),
            F.max("begins").alias("begins"),
            F.max("so_far").alias("peak"),
            F.max_by("time", F.struct("so_far", -F.unix_seconds("time"))).alias("peak_time"),
        )
    )
    # One row per calendar day, so a single ordered window is enough.
    before = F.sum("change").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    return (
        days.withColumn("before", F.coalesce(before, F.lit(0)))
        .where("begins")
        .select("day", (F.col("before") + F.col("peak")).alias("peak_trips"), "peak_time")
    )


def fleet_peak_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_usage(trips(spark, tables_dir))
