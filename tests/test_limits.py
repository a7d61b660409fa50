"""Limits, folder streams and idle stations, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockflow.operators.graph import NotConverged, connected_components, hop_distances
from dockflow.operators.joins import is_small
from dockflow.plans.models import station_demand_forecast
from dockflow.plans.sketches import sampled_route_summary
from dockflow.sources.tables import TRIP_SCHEMA, trips, write_table
from dockflow.streaming.trips import late_trip_watermark_stream, route_summary_stream, trip_dedup_stream


def test_graphs_that_do_not_converge_raise(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(7)], "a long, b long")
    with pytest.raises(NotConverged):
        hop_distances(chain.toDF("src", "dst"), 0, max_iter=3)
    assert hop_distances(chain.toDF("src", "dst"), 0).count() == 8


def test_components_of_a_chain_longer_than_any_round_limit(spark):
    links = spark.range(1500).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(9000, 8000), (None, 3)], "a long, b long"))
    nodes = spark.range(1501).union(spark.range(8000, 9001, 500))
    found = {r.id: r.component for r in connected_components(nodes, links).collect()}
    assert found == dict.fromkeys(range(1501), 0) | {8000: 8000, 8500: 8500, 9000: 8000}


def test_only_tables_small_in_rows_and_bytes_are_broadcast(spark):
    names = spark.range(20).select("id", F.repeat(F.lit("é"), 500).alias("long.name"))
    assert is_small(names) and is_small(names.where("false"))
    assert not is_small(names, max_rows=19)
    assert not is_small(names, max_bytes=20_000)


@pytest.mark.parametrize("stream", [route_summary_stream, trip_dedup_stream, late_trip_watermark_stream])
def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path, stream):
    trips(spark, sf001).repartition(3).write.parquet(str(tmp_path / "trip_data.parquet"))
    parts, single = stream(spark, str(tmp_path)), stream(spark, sf001)
    assert parts.count() > 0
    if stream is route_summary_stream:
        assert sorted(parts.collect(), key=str) == sorted(single.collect(), key=str)


def test_idle_stations_are_forecast_as_zero(spark, tmp_path):
    rows = [(1, "1/1/2015 8:00", 7), (2, "6/1/2015 8:00", 8)]
    df = spark.createDataFrame(rows, "trip_id long, start_date string, start_terminal long")
    df.select(*[F.col(n) if n in df.columns else F.lit(None).cast(k).alias(n) for n, k in (c.split() for c in TRIP_SCHEMA.split(","))]).write.parquet(str(tmp_path / "trip_data.parquet"))
    out = {r.station_id: r.forecast_departures for r in station_demand_forecast(spark, str(tmp_path)).collect()}
    assert set(out) == {7, 8} and out[7] == 0 and out[8] > 0


def test_sample_does_not_depend_on_file_splits(spark, sf01):
    found = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(sampled_route_summary(spark, sf01).collect(), key=str))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and found[0]


def test_refresh_restores_a_table_left_aside(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS restored")
    write_table(spark.range(3), "restored.t__previous_abc", mode="create")
    with pytest.raises(Exception):
        write_table(spark.range(2).select(F.raise_error(F.lit("made to fail")).alias("id")), "restored.t", mode="refresh")
    assert spark.table("restored.t").count() == 3
    spark.sql("DROP DATABASE restored CASCADE")
