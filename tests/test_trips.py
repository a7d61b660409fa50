"""Edge cases of grouping, change detection, snapshot comparison and sinks.

The trip rows here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from dockflow.operators.changes import change_history, changed_rows
from dockflow.operators.snapshots import full_diff, scd2_merge, upsert
from dockflow.operators.summary import count_by
from dockflow.plans.routes import route_summary, route_summary_frame
from dockflow.session import scratch_database
from dockflow.sources.tables import write_table

TRACKED_SCHEMA = "trip_id bigint, start_date string, duration bigint, start_station string"


def test_count_by_keeps_direction_null_groups_and_duplicates(spark):
    rows = [("A", "B"), ("A", "B"), ("B", "A"), (None, "B")]
    df = spark.createDataFrame(rows, "start_station string, end_station string")
    out = {(r.start_station, r.end_station): r.trips for r in count_by(df, ["start_station", "end_station"]).collect()}
    assert out == {("A", "B"): 2, ("B", "A"): 1, (None, "B"): 1}


def test_route_summary_is_ordered_busiest_first_nulls_first(spark):
    rows = [("b", "x"), ("b", "x"), ("a", "y"), (None, "z"), ("a", "x")]
    df = spark.createDataFrame(rows, "start_station string, end_station string")
    out = [(r.start_station, r.end_station, r.trips) for r in route_summary_frame(df).collect()]
    assert out == [("b", "x", 2), (None, "z", 1), ("a", "x", 1), ("a", "y", 1)]


def _fp(trip_id, start_date, duration, start_station):
    doc = json.dumps(
        {"trip_id": trip_id, "start_date": start_date, "duration": duration, "start_station": start_station},
        separators=(",", ":"),
        ensure_ascii=False,
    )
    return hashlib.md5(doc.encode()).hexdigest()


def test_changes_report_updates_only_and_null_safe_differences(spark):
    old = spark.createDataFrame(
        [(1, "d", 10, "Aa"), (2, "d", 10, None), (3, "d", None, "s"), (4, "d", 10, "s"), (5, "d", 10, "s"), (None, "d", 1, "s")],
        TRACKED_SCHEMA,
    )
    new = spark.createDataFrame(
        [(1, "d", 10, "BB"), (2, "d", 10, ""), (3, "d", 0, "s"), (4, "d", 10, "s"), (6, "d", 10, "s"), (None, "d", 2, "s")],
        TRACKED_SCHEMA,
    )
    out = {r.trip_id: r for r in changed_rows(old, new).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1].hash_key == _fp(1, "d", 10, "Aa") and out[1].hash_key_new == _fp(1, "d", 10, "BB")
    assert out[2].hash_key == _fp(2, "d", 10, None)
    assert out[3].duration_new == 0


def test_untracked_change_gives_no_row_and_repeated_keys_pair_up(spark):
    old = spark.createDataFrame([(1, "d", 10, "s"), (7, "a", 1, "x"), (7, "b", 1, "x")], TRACKED_SCHEMA)
    new = spark.createDataFrame([(1, "d", 10, "s"), (7, "c", 1, "x"), (7, "e", 1, "x")], TRACKED_SCHEMA)
    assert changed_rows(old, new).where("trip_id = 1").count() == 0
    assert changed_rows(old, new).where("trip_id = 7").count() == 4


def test_history_layout_and_fixed_date(spark):
    old = spark.createDataFrame([(1, "d", 10, "s")], TRACKED_SCHEMA)
    new = spark.createDataFrame([(1, "d", 11, "s")], TRACKED_SCHEMA)
    row = change_history(old, new, as_of="2024-02-29").first()
    assert row.asDict().keys() == {
        "trip_id", "start_date_new", "duration_new", "start_station_new", "record_date", "flag", "hash_key", "hash_key_new"
    }
    assert (row.record_date, row.flag) == ("2024-02-29", "1")


def test_first_keys_cut_each_side_before_joining(spark):
    old = spark.createDataFrame([(i, "d", i, "s") for i in range(1, 40)], TRACKED_SCHEMA)
    new = spark.createDataFrame([(i, "d", i + 1, "s") for i in range(1, 40)], TRACKED_SCHEMA)
    assert change_history(old, new, limit=25).count() == 25
    shifted = spark.createDataFrame([(i, "d", i + 1, "s") for i in range(20, 60)], TRACKED_SCHEMA)
    assert change_history(old, shifted, limit=25).count() == 6


def test_full_diff_kinds_and_changed_columns(spark):
    cols = ["k", "a", "b"]
    old = spark.createDataFrame([(1, "x", 1), (1, "x", 1), (2, "y", 2), (3, "z", 3), (5, "p", 1), (5, "q", 1)], "k int, a string, b int")
    new = spark.createDataFrame([(1, "x", 1), (2, "y", None), (4, "w", 4), (5, "p", 1)], "k int, a string, b int")
    out = {r.k: (r.change_kind, r.changed_columns) for r in full_diff(old, new, "k", cols).collect()}
    assert out == {2: ("updated", ["b"]), 3: ("deleted", None), 4: ("inserted", None), 5: ("updated", None)}


def test_scd2_merge_closes_inserts_and_is_idempotent(spark):
    cols = ["k", "v"]
    history = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").select(
        "k", "v", F.lit("2020-01-01").cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current")
    )
    snap = spark.createDataFrame([(1, "a"), (2, "c")], "k int, v string")
    as_of = F.lit("2020-02-01").cast("date")
    once = scd2_merge(history, snap, cols, as_of)
    rows = sorted((r.k, r.v, str(r.valid_from), str(r.valid_to), r.is_current) for r in once.collect())
    assert rows == [
        (1, "a", "2020-01-01", "None", True),
        (2, "b", "2020-01-01", "2020-02-01", False),
        (2, "c", "2020-02-01", "None", True),
    ]
    twice = sorted(tuple(r) for r in scd2_merge(once, snap, cols, as_of).collect())
    assert twice == sorted(tuple(r) for r in once.collect())


def test_upsert_replaces_listed_keys_and_keeps_the_rest(spark):
    current = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    incoming = spark.createDataFrame([(2, "c"), (2, "d"), (3, "e")], "k int, v string")
    assert sorted(tuple(r) for r in upsert(current, incoming, "k").collect()) == [(1, "a"), (2, "c"), (2, "d"), (3, "e")]


def test_sink_modes(spark, sf001):
    db = scratch_database(spark, "sinktest")
    df = spark.createDataFrame([(1,)], "x int")
    write_table(df, f"{db}.t", "create")
    with pytest.raises(Exception):
        write_table(df, f"{db}.t", "create")
    write_table(df, f"{db}.a", "append")
    assert write_table(df, f"{db}.a", "append").count() == 2
    write_table(spark.createDataFrame([(5,), (6,)], "x int"), f"{db}.t", "refresh")
    assert sorted(r.x for r in spark.table(f"{db}.t").collect()) == [5, 6]
    failing = spark.createDataFrame([("boom",)], "s string").select(F.raise_error(F.col("s")).alias("x"))
    with pytest.raises(Exception):
        write_table(failing, f"{db}.t", "refresh")
    assert sorted(r.x for r in spark.table(f"{db}.t").collect()) == [5, 6]
    assert [t.name for t in spark.catalog.listTables(db) if "staging" in t.name] == []


def test_route_summary_job_fails_on_rerun(spark, sf001):
    db = scratch_database(spark, "routetest")
    first = route_summary(spark, sf001, database=db)
    assert first.agg(F.sum("trips")).first()[0] == spark.read.parquet(f"{sf001}/trip_data.parquet").count()
    with pytest.raises(Exception):
        route_summary(spark, sf001, database=db)


def test_with_previous_across_partition_boundaries(spark):
    from dockflow.operators.sequence import with_previous

    # Made-up rows: group 1 is a hot group spanning every partition.
    rows = [(1, i, i * 10) for i in range(200)] + [(2, i, i) for i in range(5)] + [(None, 0, 7), (None, 1, 8)]
    df = spark.createDataFrame(rows, "g long, t long, v long")
    out = with_previous(df, ["g"], [F.col("t").asc()], ["v"], num_partitions=7).collect()
    got = {(r.g, r.t): r.prev_v for r in out}
    assert len(out) == len(rows)
    assert got[(1, 0)] is None and got[(2, 0)] is None and got[(None, 0)] is None
    assert all(got[(1, i)] == (i - 1) * 10 for i in range(1, 200))
    assert all(got[(2, i)] == i - 1 for i in range(1, 5))
    assert got[(None, 1)] == 7


def test_tables_can_come_from_the_catalog(spark, sf001):
    from dockflow.plans.trips import round_trip_share

    db = scratch_database(spark, "catalogsource")
    spark.read.parquet(f"{sf001}/trip_data.parquet").write.saveAsTable(f"{db}.trip_data")
    from_catalog = sorted(tuple(r) for r in round_trip_share(spark, f"catalog:{db}").collect())
    from_files = sorted(tuple(r) for r in round_trip_share(spark, sf001).collect())
    assert from_catalog == from_files


def test_merge_jobs_are_idempotent_on_rerun(spark, sf001):
    from collections import Counter

    from dockflow.plans.snapshots import trip_scd2_history, trip_snapshot_upsert

    db = scratch_database(spark, "mergetest")
    first = Counter(tuple(r) for r in trip_scd2_history(spark, sf001, database=db).collect())
    second = Counter(tuple(r) for r in trip_scd2_history(spark, sf001, database=db).collect())
    assert first == second
    up1 = Counter(tuple(r) for r in trip_snapshot_upsert(spark, sf001, database=db).collect())
    up2 = Counter(tuple(r) for r in trip_snapshot_upsert(spark, sf001, database=db).collect())
    assert up1 == up2


def test_refresh_and_append_jobs_on_rerun(spark, sf001):
    from dockflow.plans.history import trip_change_history, trip_change_history_append
    from dockflow.plans.routes import route_summary_refresh

    db = scratch_database(spark, "reruntest")
    a = route_summary_refresh(spark, sf001, database=db).count()
    assert route_summary_refresh(spark, sf001, database=db).count() == a
    h = trip_change_history(spark, sf001, as_of="2024-01-01", database=db).count()
    assert trip_change_history(spark, sf001, as_of="2024-01-01", database=db).count() == h
    db2 = scratch_database(spark, "appendtest")
    n = trip_change_history_append(spark, sf001, as_of="2024-01-01", database=db2).count()
    trip_change_history_append(spark, sf001, as_of="2024-01-02", database=db2)
    assert spark.table(f"{db2}.trip_history").count() == 2 * n


def test_sql_over_named_frames(spark, sf001):
    from dockflow.sources.tables import run_sql, trips

    out = run_sql(
        spark,
        "SELECT count(*) AS n FROM {t} WHERE start_terminal = end_terminal",
        t=trips(spark, sf001),
    ).first()
    assert out.n == trips(spark, sf001).where("start_terminal = end_terminal").count()
