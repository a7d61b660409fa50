"""Trip snapshot maintenance: duplicates, full diffs, versioned history, upserts,
validation and station-name reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import differs, strip_ws, trip_time
from dockflow.operators.joins import checked_broadcast, is_small
from dockflow.operators.snapshots import column_change_counts, full_diff, scd2_merge, upsert
from dockflow.session import checkpoint_root, scratch_database
from dockflow.sources.tables import TRIP_COLUMNS, stations, table_exists, trips, trips_new, write_table

# Trip columns in snake_case, as stored in the maintained tables.
SNAKE_COLUMNS = tuple("bike_id" if c == "bike_number" else c for c in TRIP_COLUMNS)
UNTRACKED = ("end_date", "end_station", "end_terminal", "start_terminal", "bike_number", "subscriber_type", "zip_code")


def snake_case(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(s) for c, s in zip(TRIP_COLUMNS, SNAKE_COLUMNS)])


DUPLICATE_TRIP_KEYS_SQL = """
SELECT snapshot, trip_id, count(*) AS row_count, count(DISTINCT r) AS distinct_rows FROM (
  SELECT 'old' AS snapshot, trip_id, row(trip_id, duration, start_date, start_station, start_terminal, end_date,
         end_station, end_terminal, bike_number, subscriber_type, zip_code)::VARCHAR AS r FROM trip_data
  UNION ALL
  SELECT 'new', trip_id, row(trip_id, duration, start_date, start_station, start_terminal, end_date,
         end_station, end_terminal, bike_number, subscriber_type, zip_code)::VARCHAR FROM trip_data_new)
GROUP BY snapshot, trip_id HAVING count(*) >= 2
"""


def duplicate_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trip_id values on two or more rows of a snapshot: rows and distinct rows.

    Two aggregations: rows are first grouped on all columns (exact copies
    collapse map-side), then per trip_id.
    """
    both = trips(spark, tables_dir).select(F.lit("old").alias("snapshot"), *TRIP_COLUMNS).unionByName(
        trips_new(spark, tables_dir).select(F.lit("new").alias("snapshot"), *TRIP_COLUMNS)
    )
    rows = both.groupBy("snapshot", *TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    keys = rows.groupBy("snapshot", "trip_id").agg(
        F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return keys.where(F.col("row_count") >= 2)


TRIP_DEDUP_SQL = """
WITH d AS (SELECT DISTINCT * FROM trip_data)
SELECT trip_id, duration, start_date, start_station, start_terminal, end_date, end_station, end_terminal,
       bike_number AS bike_id, subscriber_type, zip_code,
       count(*) OVER (PARTITION BY trip_id) > 1 AS conflicting
FROM d
"""


def dedup_trips(t: DataFrame) -> DataFrame:
    """Distinct rows plus ``conflicting``: the trip_id has several distinct rows.

    Copies are merged before rows are sent to their trip_id, so a much repeated trip stays small.
    """
    distinct_rows = t.select(*TRIP_COLUMNS).distinct()
    versions = F.count(F.lit(1)).over(Window.partitionBy("trip_id"))
    return snake_case(distinct_rows).select(*SNAKE_COLUMNS, (versions > 1).alias("conflicting"))


def trip_dedup(spark: SparkSession, tables_dir: str, database: str | None = None, table: str = "trips_dedup") -> DataFrame:
    """Write the de-duplicated older snapshot with the conflict marker."""
    database = database or scratch_database(spark, "snapshots")
    return write_table(dedup_trips(trips(spark, tables_dir)), f"{database}.{table}", mode="overwrite")


_ROW = "row(trip_id, duration, start_date, start_station, start_terminal, end_date, end_station, end_terminal, bike_number, subscriber_type, zip_code)::VARCHAR"

SNAPSHOT_FULL_DIFF_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM trip_data), n AS (SELECT DISTINCT * FROM trip_data_new),
ok AS (SELECT trip_id, list({_ROW} ORDER BY {_ROW}) AS rs, count(*) AS c, any_value(o) AS r FROM o GROUP BY trip_id),
nk AS (SELECT trip_id, list({_ROW} ORDER BY {_ROW}) AS rs, count(*) AS c, any_value(n) AS r FROM n GROUP BY trip_id)
SELECT coalesce(ok.trip_id, nk.trip_id) AS trip_id,
       CASE WHEN ok.trip_id IS NULL THEN 'inserted' WHEN nk.trip_id IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
       CASE WHEN ok.c = 1 AND nk.c = 1 THEN list_sort(list_filter([
         CASE WHEN ok.r.bike_number IS DISTINCT FROM nk.r.bike_number THEN 'bike_number' END,
         CASE WHEN ok.r.duration IS DISTINCT FROM nk.r.duration THEN 'duration' END,
         CASE WHEN ok.r.end_date IS DISTINCT FROM nk.r.end_date THEN 'end_date' END,
         CASE WHEN ok.r.end_station IS DISTINCT FROM nk.r.end_station THEN 'end_station' END,
         CASE WHEN ok.r.end_terminal IS DISTINCT FROM nk.r.end_terminal THEN 'end_terminal' END,
         CASE WHEN ok.r.start_date IS DISTINCT FROM nk.r.start_date THEN 'start_date' END,
         CASE WHEN ok.r.start_station IS DISTINCT FROM nk.r.start_station THEN 'start_station' END,
         CASE WHEN ok.r.start_terminal IS DISTINCT FROM nk.r.start_terminal THEN 'start_terminal' END,
         CASE WHEN ok.r.subscriber_type IS DISTINCT FROM nk.r.subscriber_type THEN 'subscriber_type' END,
         CASE WHEN ok.r.trip_id IS DISTINCT FROM nk.r.trip_id THEN 'trip_id' END,
         CASE WHEN ok.r.zip_code IS DISTINCT FROM nk.r.zip_code THEN 'zip_code' END], lambda x: x IS NOT NULL)) END
         AS changed_columns
FROM ok FULL JOIN nk ON ok.trip_id = nk.trip_id
WHERE ok.rs IS DISTINCT FROM nk.rs
"""


def snapshot_full_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_diff(trips(spark, tables_dir), trips_new(spark, tables_dir), "trip_id", TRIP_COLUMNS)


CHANGED_COLUMN_COUNTS_SQL = f"""
WITH o AS (SELECT trip_id, any_value(d) AS r FROM (SELECT DISTINCT * FROM trip_data) d GROUP BY trip_id HAVING count(*) = 1),
n AS (SELECT trip_id, any_value(d) AS r FROM (SELECT DISTINCT * FROM trip_data_new) d GROUP BY trip_id HAVING count(*) = 1),
p AS (SELECT o.r AS a, n.r AS b FROM o JOIN n USING (trip_id))
SELECT column_name, changed_trips FROM (
  SELECT count(*) FILTER (WHERE a.duration IS DISTINCT FROM b.duration) AS duration,
         count(*) FILTER (WHERE a.start_date IS DISTINCT FROM b.start_date) AS start_date,
         count(*) FILTER (WHERE a.start_station IS DISTINCT FROM b.start_station) AS start_station,
         count(*) FILTER (WHERE a.start_terminal IS DISTINCT FROM b.start_terminal) AS start_terminal,
         count(*) FILTER (WHERE a.end_date IS DISTINCT FROM b.end_date) AS end_date,
         count(*) FILTER (WHERE a.end_station IS DISTINCT FROM b.end_station) AS end_station,
         count(*) FILTER (WHERE a.end_terminal IS DISTINCT FROM b.end_terminal) AS end_terminal,
         count(*) FILTER (WHERE a.bike_number IS DISTINCT FROM b.bike_number) AS bike_number,
         count(*) FILTER (WHERE a.subscriber_type IS DISTINCT FROM b.subscriber_type) AS subscriber_type,
         count(*) FILTER (WHERE a.zip_code IS DISTINCT FROM b.zip_code) AS zip_code
  FROM p) UNPIVOT (changed_trips FOR column_name IN (duration, start_date, start_station, start_terminal, end_date,
         end_station, end_terminal, bike_number, subscriber_type, zip_code))
"""


def changed_column_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_change_counts(trips(spark, tables_dir), trips_new(spark, tables_dir), "trip_id", TRIP_COLUMNS)


UNTRACKED_COLUMN_CHANGES_SQL = """
SELECT trip_id, changed_columns FROM (
  SELECT o.trip_id, list_sort(list_filter([
    CASE WHEN o.bike_number IS DISTINCT FROM n.bike_number THEN 'bike_number' END,
    CASE WHEN o.end_date IS DISTINCT FROM n.end_date THEN 'end_date' END,
    CASE WHEN o.end_station IS DISTINCT FROM n.end_station THEN 'end_station' END,
    CASE WHEN o.end_terminal IS DISTINCT FROM n.end_terminal THEN 'end_terminal' END,
    CASE WHEN o.start_terminal IS DISTINCT FROM n.start_terminal THEN 'start_terminal' END,
    CASE WHEN o.subscriber_type IS DISTINCT FROM n.subscriber_type THEN 'subscriber_type' END,
    CASE WHEN o.zip_code IS DISTINCT FROM n.zip_code THEN 'zip_code' END], lambda x: x IS NOT NULL)) AS changed_columns
  FROM trip_data o JOIN trip_data_new n ON o.trip_id = n.trip_id
   AND o.start_date IS NOT DISTINCT FROM n.start_date AND o.duration IS NOT DISTINCT FROM n.duration
   AND o.start_station IS NOT DISTINCT FROM n.start_station)
WHERE len(changed_columns) > 0
"""


def untracked_column_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old/new pairs equal on the tracked fields but differing elsewhere.

    The tracked fields are part of the join key (NULL-safe), so only pairs the
    change history would consider unchanged are ever formed.
    """
    o = trips(spark, tables_dir)
    n = trips_new(spark, tables_dir).select(*[F.col(c).alias(f"n_{c}") for c in TRIP_COLUMNS])
    cond = (o.trip_id == n.n_trip_id) & o.start_date.eqNullSafe(n.n_start_date) & o.duration.eqNullSafe(
        n.n_duration
    ) & o.start_station.eqNullSafe(n.n_start_station)
    pairs = o.join(n, cond, "inner")
    flags = [F.when(differs(F.col(c), F.col(f"n_{c}")), F.lit(c)) for c in sorted(UNTRACKED)]
    changed = pairs.select("trip_id", F.array_compact(F.array(*flags)).alias("changed_columns"))
    return changed.where(F.size("changed_columns") > 0)


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


TRIP_SCD2_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT * FROM trip_data), n AS (SELECT DISTINCT * FROM trip_data_new)
SELECT trip_id, duration, start_date, start_station, start_terminal, end_date, end_station, end_terminal,
       bike_number AS bike_id, subscriber_type, zip_code,
       CASE WHEN io THEN DATE '2015-08-31' ELSE DATE '2015-09-30' END AS valid_from,
       CASE WHEN io AND NOT inn THEN DATE '2015-09-30' END AS valid_to,
       inn AS is_current
FROM (SELECT trip_id, duration, start_date, start_station, start_terminal, end_date, end_station, end_terminal,
             bike_number, subscriber_type, zip_code, bool_or(src = 'o') AS io, bool_or(src = 'n') AS inn
      FROM (SELECT *, 'o' AS src FROM o UNION ALL SELECT *, 'n' FROM n)
      GROUP BY trip_id, duration, start_date, start_station, start_terminal, end_date, end_station, end_terminal,
               bike_number, subscriber_type, zip_code)
"""

SCD2_OLD_AS_OF = "2015-08-31"
SCD2_NEW_AS_OF = "2015-09-30"


def trip_scd2_history(
    spark: SparkSession,
    tables_dir: str,
    old_as_of=SCD2_OLD_AS_OF,
    new_as_of=SCD2_NEW_AS_OF,
    database: str | None = None,
    table: str = "trips_versions",
) -> DataFrame:
    """Versioned trip table: seed it from the older snapshot, merge the newer one.

    Each merge is written with a staging swap; rerunning it with the same
    snapshot leaves the table unchanged.
    """
    database = database or scratch_database(spark, "snapshots")
    name = f"{database}.{table}"
    old_date, new_date = F.lit(_date(old_as_of)), F.lit(_date(new_as_of))
    if not table_exists(spark, name):
        seed = snake_case(trips(spark, tables_dir)).distinct().select(
            *SNAKE_COLUMNS,
            old_date.alias("valid_from"),
            F.lit(None).cast("date").alias("valid_to"),
            F.lit(True).alias("is_current"),
        )
        write_table(seed, name, mode="create")
    merged = scd2_merge(spark.table(name), snake_case(trips_new(spark, tables_dir)), SNAKE_COLUMNS, new_date)
    return write_table(merged, name, mode="refresh")


TRIP_SNAPSHOT_UPSERT_SQL = """
WITH o AS (SELECT DISTINCT * FROM trip_data), n AS (SELECT DISTINCT * FROM trip_data_new)
SELECT trip_id, duration, start_date, start_station, start_terminal, end_date, end_station, end_terminal,
       bike_number AS bike_id, subscriber_type, zip_code
FROM (SELECT * FROM n UNION ALL SELECT * FROM o WHERE trip_id NOT IN (SELECT trip_id FROM n))
"""


def trip_snapshot_upsert(spark: SparkSession, tables_dir: str, database: str | None = None, table: str = "trips_current") -> DataFrame:
    """Upsert the newer snapshot into the current-trips table keyed by trip_id."""
    database = database or scratch_database(spark, "snapshots")
    name = f"{database}.{table}"
    if not table_exists(spark, name):
        write_table(snake_case(trips(spark, tables_dir)).distinct(), name, mode="create")
    merged = upsert(spark.table(name), snake_case(trips_new(spark, tables_dir)), "trip_id")
    return write_table(merged, name, mode="refresh")


LATE_INSERTED_TRIPS_SQL = """
WITH o AS (SELECT trip_id, coalesce(try_strptime(start_date, '%m/%d/%Y %H:%M'), try_strptime(start_date, '%Y-%m-%d %H:%M:%S')) AS st FROM trip_data),
n AS (SELECT trip_id, coalesce(try_strptime(start_date, '%m/%d/%Y %H:%M'), try_strptime(start_date, '%Y-%m-%d %H:%M:%S')) AS st FROM trip_data_new),
latest AS (SELECT max(st) AS m FROM o)
SELECT DISTINCT n.trip_id, n.st AS start_time, CAST(floor(epoch(latest.m - n.st) / 60) AS BIGINT) AS lateness_minutes
FROM n, latest WHERE n.st < latest.m AND n.trip_id NOT IN (SELECT trip_id FROM o)
"""


def late_inserted_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New trip ids whose start precedes the latest start already in the older snapshot."""
    old = trips(spark, tables_dir)
    latest = old.agg(F.max(trip_time("start_date")).alias("latest")).first()["latest"]
    new = trips_new(spark, tables_dir).select("trip_id", trip_time("start_date").alias("start_time"))
    if latest is None:
        return new.where(F.lit(False)).select("trip_id", "start_time", F.lit(0).cast("bigint").alias("lateness_minutes"))
    latest_col = F.lit(latest).cast("timestamp")
    fresh = new.join(old.select("trip_id").distinct(), "trip_id", "left_anti")
    early = fresh.where(F.col("start_time") < latest_col).distinct()
    minutes = F.floor((F.unix_seconds(latest_col) - F.unix_seconds(F.col("start_time"))) / 60).cast("bigint")
    return early.select("trip_id", "start_time", minutes.alias("lateness_minutes"))


UNMATCHED_STATION_NAMES_SQL = """
WITH names AS (
  SELECT start_station AS name FROM trip_data UNION ALL SELECT end_station FROM trip_data
  UNION ALL SELECT start_station FROM trip_data_new UNION ALL SELECT end_station FROM trip_data_new),
u AS (SELECT name, count(*) AS uses FROM names WHERE name IS NOT NULL GROUP BY name)
SELECT u.name, u.uses, s2.station_id AS matched_station_id
FROM u LEFT JOIN station_info s2 ON lower(trim(u.name, E' \\t\\n\\r\\x0B\\x0C')) = lower(s2.name)
WHERE u.name NOT IN (SELECT name FROM station_info)
"""


def unmatched_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed station names that miss the station list, with their likely station.

    Names are counted first (one row per distinct name), so both lookups join
    a small table against the station list.
    """
    def sides(df: DataFrame) -> DataFrame:
        return df.select(F.expr("stack(2, start_station, end_station) AS name"))

    names = sides(trips(spark, tables_dir)).unionByName(sides(trips_new(spark, tables_dir)))
    uses = names.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("uses"))
    st = stations(spark, tables_dir).select("station_id", "name")
    unmatched = uses.join(st.select("name"), "name", "left_anti")
    lookup = st.select(F.col("station_id").alias("matched_station_id"), F.lower(F.col("name")).alias("k"))
    keyed = unmatched.withColumn("k", F.lower(strip_ws("name")))
    return keyed.join(lookup, "k", "left").select("name", "uses", "matched_station_id")


VALIDATION_CODES = (
    "bad_end_date",
    "bad_start_date",
    "bad_subscriber_type",
    "bad_zip",
    "duplicate_trip_id",
    "end_before_start",
    "negative_duration",
    "null_duration",
    "null_end_station",
    "null_start_station",
    "over_one_day",
    "station_name_mismatch",
)

TRIP_VALIDATION_SQL = """
WITH t AS (
  SELECT d.*, coalesce(try_strptime(start_date, '%m/%d/%Y %H:%M'), try_strptime(start_date, '%Y-%m-%d %H:%M:%S')) AS st,
         coalesce(try_strptime(end_date, '%m/%d/%Y %H:%M'), try_strptime(end_date, '%Y-%m-%d %H:%M:%S')) AS et,
         count(*) OVER (PARTITION BY trip_id) AS n, s.name AS sname, e.name AS ename
  FROM trip_data d LEFT JOIN station_info s ON s.station_id = d.start_terminal
  LEFT JOIN station_info e ON e.station_id = d.end_terminal)
SELECT trip_id, problems FROM (
  SELECT trip_id, list_filter([
    CASE WHEN et IS NULL THEN 'bad_end_date' END,
    CASE WHEN st IS NULL THEN 'bad_start_date' END,
    CASE WHEN subscriber_type IS NULL OR subscriber_type NOT IN ('Subscriber', 'Customer') THEN 'bad_subscriber_type' END,
    CASE WHEN zip_code IS NULL OR NOT regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?') THEN 'bad_zip' END,
    CASE WHEN n > 1 THEN 'duplicate_trip_id' END,
    CASE WHEN et < st THEN 'end_before_start' END,
    CASE WHEN duration < 0 THEN 'negative_duration' END,
    CASE WHEN duration IS NULL THEN 'null_duration' END,
    CASE WHEN end_station IS NULL THEN 'null_end_station' END,
    CASE WHEN start_station IS NULL THEN 'null_start_station' END,
    CASE WHEN duration > 86400 THEN 'over_one_day' END,
    CASE WHEN (start_station IS NOT NULL AND start_station IS DISTINCT FROM sname)
           OR (end_station IS NOT NULL AND end_station IS DISTINCT FROM ename) THEN 'station_name_mismatch' END
  ], lambda x: x IS NOT NULL) AS problems FROM t)
WHERE len(problems) > 0
"""


def trip_problems(t: DataFrame, station_list: DataFrame) -> DataFrame:
    """Each trip row with ``problems``: the sorted codes of the rules it breaks.

    Only the ids that repeat are joined to the trips. They are checkpointed, so that
    reading the result twice doesn't count the ids twice.
    """
    checkpoint_root(t.sparkSession)
    names = station_list.select("station_id", "name")
    small = is_small(names)
    start = checked_broadcast(names.select(F.col("station_id").alias("start_terminal"), F.col("name").alias("_sname")), small=small)
    end = checked_broadcast(names.select(F.col("station_id").alias("end_terminal"), F.col("name").alias("_ename")), small=small)
    repeated = t.groupBy("trip_id").count().where("count > 1").select("trip_id", F.lit(True).alias("_repeated")).checkpoint()
    x = t.join(start, "start_terminal", "left").join(end, "end_terminal", "left").join(repeated, "trip_id", "left")
    st, et = trip_time("start_date"), trip_time("end_date")
    rules = {
        "bad_end_date": et.isNull(),
        "bad_start_date": st.isNull(),
        "bad_subscriber_type": ~F.coalesce(F.col("subscriber_type").isin("Subscriber", "Customer"), F.lit(False)),
        "bad_zip": ~F.coalesce(F.col("zip_code").rlike(r"^[0-9]{5}(-[0-9]{4})?\z"), F.lit(False)),
        "duplicate_trip_id": F.col("_repeated").isNotNull(),
        "end_before_start": F.coalesce(et < st, F.lit(False)),
        "negative_duration": F.coalesce(F.col("duration") < 0, F.lit(False)),
        "null_duration": F.col("duration").isNull(),
        "null_end_station": F.col("end_station").isNull(),
        "null_start_station": F.col("start_station").isNull(),
        "over_one_day": F.coalesce(F.col("duration") > 86400, F.lit(False)),
        "station_name_mismatch": (F.col("start_station").isNotNull() & differs(F.col("start_station"), F.col("_sname")))
        | (F.col("end_station").isNotNull() & differs(F.col("end_station"), F.col("_ename"))),
    }
    problems = F.array_compact(F.array(*[F.when(rules[c], F.lit(c)) for c in VALIDATION_CODES]))
    return x.select(*TRIP_COLUMNS, problems.alias("problems"))


def trip_validation(spark: SparkSession, tables_dir: str, database: str | None = None, table: str = "trips") -> DataFrame:
    """Split the older snapshot into a clean table and a quarantine table with codes.

    Returns the quarantined rows' trip_id and problems.
    """
    database = database or scratch_database(spark, "validation")
    checked = trip_problems(trips(spark, tables_dir), stations(spark, tables_dir))
    write_table(checked.where(F.size("problems") == 0).drop("problems"), f"{database}.{table}_clean", mode="overwrite")
    bad = write_table(checked.where(F.size("problems") > 0), f"{database}.{table}_quarantine", mode="overwrite")
    return bad.select("trip_id", "problems")
