"""Physical plans: no Python evaluation, filters reach the scan, one JSON parse."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from dockflow.operators.changes import change_history
from dockflow.operators.snapshots import full_diff
from dockflow.plans import documents, routes, snapshots, trips
from dockflow.sources import tables


def plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [
        lambda s, d: routes.route_summary_frame(tables.trips(s, d)),
        lambda s, d: change_history(tables.trips(s, d), tables.trips_new(s, d), "2024-01-01"),
        snapshots.snapshot_full_diff,
        documents.subscriptions_per_account_user,
    ],
)
def test_no_python_in_plans(spark, sf01, job):
    text = plan(job(spark, sf01))
    assert not any(node in text for node in PYTHON_NODES)


def test_trip_scans_read_only_needed_columns(spark, sf01):
    text = plan(routes.route_summary_frame(tables.trips(spark, sf01)))
    assert "ReadSchema: struct<start_station:string,end_station:string>" in text


def test_station_lookup_for_per_trip_values_is_broadcast(spark, sf01):
    text = plan(trips.trip_speed_outliers(spark, sf01))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_bike_pairing_is_range_partitioned_not_windowed_by_bike(spark, sf01):
    text = plan(trips.bike_relocations(spark, sf01)).lower()
    assert "partition by bike_number" not in text and "windowspecdefinition(bike_number" not in text
    assert "batchevalpython" not in text and "arrowevalpython" not in text


@pytest.mark.parametrize(
    "compare",
    [
        lambda old, new: full_diff(old, new, "trip_id", old.columns),
        lambda old, new: snapshots.dedup_trips(old),
    ],
)
def test_copies_are_merged_before_rows_are_shuffled(spark, sf01, compare):
    out = io.StringIO()
    with redirect_stdout(out):
        compare(tables.trips(spark, sf01), tables.trips_new(spark, sf01)).explain()
    lines = out.getvalue().splitlines()
    below = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert below and all("Aggregate" in line or "Project" in line for line in below)
    assert "Aggregate" in below[-1]


def test_bucketed_snapshots_join_without_exchange(spark, sf01):
    from dockflow.session import scratch_database

    db = scratch_database(spark, "bucketed")
    tables.save_bucketed(tables.trips(spark, sf01), f"{db}.trip_data", "trip_id", 8)
    tables.save_bucketed(tables.trips_new(spark, sf01), f"{db}.trip_data_new", "trip_id", 8)
    source = f"catalog:{db}"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = change_history(tables.trips(spark, source), tables.trips_new(spark, source), "2024-01-01")
        text = plan(df)
        rows = df.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text
    assert "Exchange" not in text
    assert rows == change_history(tables.trips(spark, sf01), tables.trips_new(spark, sf01), "2024-01-01").count()
