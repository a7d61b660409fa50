"""Streaming trip jobs: live route counts, hourly departures, change capture, de-duplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.columns import trip_time
from dockflow.operators.changes import HISTORY_COLUMNS, changed_rows, stamp
from dockflow.session import scratch_database, unique_suffix, work_path
from dockflow.sources.tables import TRIP_COLUMNS, TRIP_SCHEMA, trips
from dockflow.streaming.runner import append_rows, complete_aggregate, file_stream, published, run

OLD_TRIPS = "trip_data.parquet"
NEW_TRIPS = "trip_data_new.parquet"


def _setup(spark: SparkSession, purpose: str, database: str | None, checkpoint: str | None) -> tuple[str, str]:
    return database or scratch_database(spark, purpose), checkpoint or work_path(spark, f"streams/{purpose}")


def route_counts(stream: DataFrame) -> DataFrame:
    return stream.groupBy("start_station", "end_station").agg(F.count(F.lit(1)).alias("trips"))


def route_summary_stream(
    spark: SparkSession,
    tables_dir: str,
    database: str | None = None,
    checkpoint: str | None = None,
    pattern: str = OLD_TRIPS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep trips per (start_station, end_station) current as trip files arrive.

    Counts live in the checkpointed state store; each micro-batch publishes the
    complete counts. Rerunning with the same checkpoint resumes without
    counting any file twice.
    """
    database, checkpoint = _setup(spark, "route_stream", database, checkpoint)
    table = f"{database}.trip_summary_live"
    stream = file_stream(spark, tables_dir, TRIP_SCHEMA, pattern, max_files_per_trigger)
    run(complete_aggregate(route_counts(stream), table, checkpoint, f"route_summary_{unique_suffix()}"))
    return published(spark, table)


def hourly_departures(stream: DataFrame) -> DataFrame:
    """Departures per clock hour of start time and start terminal (event time)."""
    timed = stream.withColumn("start_time", trip_time("start_date")).where(F.col("start_time").isNotNull())
    counts = timed.groupBy(F.window("start_time", "1 hour"), F.col("start_terminal")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("start_terminal").alias("station_id"), "departures"
    )


# Departures per clock hour of start time and start terminal.
STATION_HOURLY_DEPARTURES_STREAM_SQL = """
SELECT date_trunc('hour', st) AS window_start, start_terminal AS station_id, count(*) AS departures
FROM (SELECT start_terminal, coalesce(try_strptime(start_date, '%m/%d/%Y %H:%M'),
                                      try_strptime(start_date, '%Y-%m-%d %H:%M:%S')) AS st FROM trip_data)
WHERE st IS NOT NULL GROUP BY ALL
"""


def station_hourly_departures_stream(
    spark: SparkSession,
    tables_dir: str,
    database: str | None = None,
    checkpoint: str | None = None,
    pattern: str = OLD_TRIPS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly departures per station by event time, counting late trips too.

    There is no watermark: a trip recorded days late still updates its hour.
    The state holds one counter per (hour, station), which grows with the
    calendar and the network, not with the number of trips.
    """
    database, checkpoint = _setup(spark, "hourly_stream", database, checkpoint)
    table = f"{database}.station_hourly_live"
    stream = file_stream(spark, tables_dir, TRIP_SCHEMA, pattern, max_files_per_trigger)
    run(complete_aggregate(hourly_departures(stream), table, checkpoint, f"hourly_{unique_suffix()}"))
    return published(spark, table)


def late_trip_watermark_stream(
    spark: SparkSession,
    tables_dir: str,
    lateness: str = "2 hours",
    database: str | None = None,
    checkpoint: str | None = None,
    pattern: str = OLD_TRIPS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly departures per station with a lateness limit.

    The watermark trails the latest start time seen by ``lateness``; trips
    older than that are dropped, and each hour is appended once, when the
    watermark passes its end, so state stays bounded. Hours still open when
    the input runs out stay in state until later files move the watermark.
    """
    database, checkpoint = _setup(spark, "late_stream", database, checkpoint)
    table = f"{database}.station_hourly_final"
    stream = file_stream(spark, tables_dir, TRIP_SCHEMA, pattern, max_files_per_trigger)
    timed = stream.withColumn("start_time", trip_time("start_date")).where(F.col("start_time").isNotNull())
    counts = (
        timed.withWatermark("start_time", lateness)
        .groupBy(F.window("start_time", "1 hour"), F.col("start_terminal"))
        .agg(F.count(F.lit(1)).alias("departures"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.col("start_terminal").alias("station_id"),
            "departures",
        )
    )
    run(append_rows(counts, table, checkpoint, f"late_{unique_suffix()}"))
    return published(spark, table)


def trip_change_capture_stream(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    database: str | None = None,
    checkpoint: str | None = None,
    pattern: str = NEW_TRIPS,
    max_files_per_trigger: int | None = None,
    old_source: str | None = None,
) -> DataFrame:
    """Append changed trips to the history as newer-snapshot files stream in.

    Each micro-batch of new rows is joined with the static older snapshot and
    the changed pairs are appended through the exactly-once file sink. The
    older snapshot is read from ``old_source`` when given (for example
    ``catalog:<db>`` holding it bucketed by trip_id, so each batch shuffles only
    its own rows to the bucket layout), else from ``tables_dir``.
    """
    database, checkpoint = _setup(spark, "change_stream", database, checkpoint)
    table = f"{database}.trip_history"
    new_rows = file_stream(spark, tables_dir, TRIP_SCHEMA, pattern, max_files_per_trigger)
    old_rows = trips(spark, old_source or tables_dir)
    changes = stamp(changed_rows(old_rows, new_rows), as_of).select(*HISTORY_COLUMNS)
    run(append_rows(changes, table, checkpoint, f"changes_{unique_suffix()}"))
    return published(spark, table)


def trip_dedup_stream(
    spark: SparkSession,
    tables_dir: str,
    database: str | None = None,
    checkpoint: str | None = None,
    pattern: str = OLD_TRIPS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Deliver each trip_id once: later rows with a seen trip_id are dropped.

    Seen ids are kept in the checkpointed state store (one entry per trip id,
    partitioned by id across the cluster), so restarts do not re-deliver.
    """
    database, checkpoint = _setup(spark, "dedup_stream", database, checkpoint)
    table = f"{database}.trips_once"
    stream = file_stream(spark, tables_dir, TRIP_SCHEMA, pattern, max_files_per_trigger)
    first = stream.dropDuplicates(["trip_id"]).select(*TRIP_COLUMNS)
    run(append_rows(first, table, checkpoint, f"dedup_{unique_suffix()}"))
    return published(spark, table)
