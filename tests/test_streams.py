"""Streaming jobs: restart from the checkpoint without loss or double counting."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from dockflow.functions.columns import trip_time
from dockflow.plans.routes import route_summary_frame
from dockflow.session import scratch_database
from dockflow.streaming.documents import subscription_flatten_stream
from dockflow.streaming.trips import route_summary_stream, station_hourly_departures_stream, trip_dedup_stream


def test_route_stream_resumes_without_loss_or_double_count(spark, sf01, tmp_path):
    t = spark.read.parquet(f"{sf01}/trip_data.parquet")
    landing = str(tmp_path / "landing")
    t.where(F.col("trip_id") % 2 == 0).coalesce(1).write.parquet(landing)
    db = scratch_database(spark, "streamtest")
    ckpt = str(tmp_path / "ckpt")
    first_run = route_summary_stream(spark, landing, database=db, checkpoint=ckpt, pattern="*.parquet")
    assert first_run.agg(F.sum("trips")).first()[0] == t.where(F.col("trip_id") % 2 == 0).count()
    # A second file lands in the watched folder after the first run stopped.
    t.where(F.col("trip_id") % 2 == 1).coalesce(1).write.mode("append").parquet(landing)
    route_summary_stream(spark, landing, database=db, checkpoint=ckpt, pattern="*.parquet")
    again = route_summary_stream(spark, landing, database=db, checkpoint=ckpt, pattern="*.parquet")
    expected = Counter(tuple(r) for r in route_summary_frame(t).collect())
    assert Counter(tuple(r) for r in again.collect()) == expected


def test_hourly_stream_counts_every_row(spark, sf01):
    out = station_hourly_departures_stream(spark, sf01)
    t = spark.read.parquet(f"{sf01}/trip_data.parquet")
    assert out.agg(F.sum("departures")).first()[0] == t.where(trip_time("start_date").isNotNull()).count()


def test_dedup_stream_delivers_each_trip_once(spark, sf01):
    out = trip_dedup_stream(spark, sf01)
    t = spark.read.parquet(f"{sf01}/trip_data.parquet")
    assert out.count() == out.select("trip_id").distinct().count() == t.select("trip_id").distinct().count()
    assert out.subtract(t).count() == 0


def test_flatten_stream_writes_one_row_per_selected_document(spark, sf01):
    out = subscription_flatten_stream(spark, sf01)
    docs = spark.read.parquet(f"{sf01}/user_documents.parquet")
    assert out.count() == docs.where(F.col("document_id").contains("subscription_")).count()


def test_change_capture_against_a_bucketed_older_snapshot(spark, sf01):
    from dockflow.operators.changes import change_history
    from dockflow.sources.tables import save_bucketed, trips, trips_new
    from dockflow.streaming.trips import trip_change_capture_stream

    db = scratch_database(spark, "bucketedstream")
    save_bucketed(trips(spark, sf01), f"{db}.trip_data", "trip_id", 8)
    out = trip_change_capture_stream(spark, sf01, as_of="2024-01-01", old_source=f"catalog:{db}")
    expected = change_history(trips(spark, sf01), trips_new(spark, sf01), "2024-01-01")
    assert Counter(tuple(r) for r in out.collect()) == Counter(tuple(r) for r in expected.collect())


def test_watermark_stream_drops_trips_that_arrive_too_late(spark, tmp_path):
    from dockflow.sources.tables import TRIP_SCHEMA
    from dockflow.streaming.trips import late_trip_watermark_stream

    def trip(trip_id, start, terminal):
        # Made-up trips: only the id, start text and terminals matter here.
        return (trip_id, 600, start, "S", terminal, start, "E", 2, 1, "Subscriber", "95000")

    landing = str(tmp_path / "landing")
    first = [trip(1, "9/1/2014 8:05", 7), trip(2, "9/1/2014 8:40", 7), trip(3, "9/1/2014 12:10", 7)]
    spark.createDataFrame(first, TRIP_SCHEMA).coalesce(1).write.parquet(landing)
    db = scratch_database(spark, "watermark")
    ckpt = str(tmp_path / "ckpt")
    late_trip_watermark_stream(spark, landing, lateness="1 hour", database=db, checkpoint=ckpt, pattern="*.parquet")
    # Arrives after 12:10 was seen: 8:50 is beyond the one-hour limit, 11:30 is not.
    second = [trip(4, "9/1/2014 8:50", 7), trip(5, "9/1/2014 11:30", 7), trip(6, "9/1/2014 15:00", 7)]
    spark.createDataFrame(second, TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    late_trip_watermark_stream(spark, landing, lateness="1 hour", database=db, checkpoint=ckpt, pattern="*.parquet")
    third = [trip(7, "9/1/2014 20:00", 7)]
    spark.createDataFrame(third, TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    out = late_trip_watermark_stream(spark, landing, lateness="1 hour", database=db, checkpoint=ckpt, pattern="*.parquet")
    hours = {r.window_start.hour: r.departures for r in out.collect()}
    assert hours[8] == 2
    assert hours[11] == 1 and hours[12] == 1
