"""Fleet, revision and device jobs on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from dockflow.plans import documents, fleet, revisions, routes
from dockflow.session import scratch_database
from dockflow.sources.tables import TRIP_SCHEMA

STATIONS = "station_id bigint, name string, landmark string, dockcount bigint"


def trip(i, start, end, a=1, b=2):
    return (i, 60, start, "A", a, end, "B", b, 7, "Subscriber", "95000")


def test_stock_is_followed_across_days(spark):
    rows = [trip(i, "8/1/2015 9:00", "8/1/2015 9:10") for i in range(4)]
    rows += [trip(9, "2015-08-03 09:00:00", None), trip(10, "8/3/2015 9:05", "8/3/2015 9:05", 2, 1), trip(11, "x", "x")]
    station_list = spark.createDataFrame([(1, "A", "C", 5), (2, "B", "C", 3), (3, "C", "C", -1)], STATIONS)
    found = fleet.rebalancing_needs(spark.createDataFrame(rows, TRIP_SCHEMA), station_list).collect()
    assert sorted((r.station_id, r.day.day, r.net_flow, r.bikes_in, r.bikes_out, r.end_stock) for r in found) == [
        (1, 1, -4, 2, 0, 0), (1, 3, 0, 1, 0, 1), (2, 1, 4, 0, 2, 3), (2, 3, -1, 0, 0, 2),
    ]


def test_trips_across_midnight_count_on_the_next_day(spark):
    rows = [
        trip(1, "8/1/2015 23:00", "8/2/2015 1:00"),
        trip(1, "8/1/2015 23:00", "8/2/2015 1:00"),
        trip(2, "8/1/2015 23:30", "8/2/2015 0:00"),
        trip(3, "8/2/2015 1:00", "8/3/2015 5:00"),
        trip(4, "8/2/2015 8:00", "8/2/2015 8:00"),
    ]
    found = fleet.peak_usage(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()
    assert sorted((r.day.day, r.peak_trips, r.peak_time) for r in found) == [
        (1, 2, dt.datetime(2015, 8, 1, 23, 30)), (2, 1, dt.datetime(2015, 8, 2)),
    ]


def test_reloaded_months_replace_the_old_ones(spark, sf001):
    db = scratch_database(spark, "reload")
    first = fleet.trip_warehouse_load(spark, sf001, database=db).count()
    again = fleet.trip_warehouse_load(spark, sf001, database=db)
    assert again.count() == first > 0 and again.where("month is not null").count() > 0


def test_snapshots_with_the_original_column_names(spark, tmp_path):
    old = spark.createDataFrame([("A", None), ("A", None), ("A", "B")], "`start station` string, `End Station` string")
    old.write.parquet(f"{tmp_path}/trip_data.parquet")
    old.limit(0).union(spark.createDataFrame([("A", None), ("A", "B")], old.schema)).write.parquet(f"{tmp_path}/trip_data_new.parquet")
    assert [tuple(r) for r in routes.route_summary_restatement(spark, str(tmp_path)).collect()] == [("A", None, 2, 1, -1)]


def test_revision_changes_compare_json_values(spark):
    texts = [
        '{"updated_on_time":"1","a":1,"b":[1,2],"c":{"x":1,"y":true}}',
        '{"updated_on_time":"1" , "a":1.0,"b":[1,2],"c":{"y":true,"x":1e0}, "d":null}',
        '{"updated_on_time":"2","a":true,"b":[2,1],"c":{"x":1,"y":true}}',
        '{"updated_on_time":"3","a":5,"a":true,"b":[2,1],"c":{"x":1,"y":1},"A":""}',
        '{"a":9} trailing',
        None,
    ]
    docs = spark.createDataFrame([("k", t) for t in texts + texts] + [("other", texts[0])], "document_id string, document string")
    found = {r.revision: r.changed_fields for r in revisions.revision_changes(docs).collect()}
    assert found == {3: ["a", "b", "updated_on_time"], 4: ["A", "c", "updated_on_time"]}


def test_device_coverage_counts_each_recipient_once(spark, tmp_path):
    watching = (
        '{"enabled":%s,"device_serial_numbers":{"values":["s1","s1",5]},"recipientUserIds":{"values":["u","U",7]},'
        '"email_notification_list":{"values":[" A@b.c","a@b.c",""]}}'
    )
    rows = [
        ("device_1", '{"serial_number":"s1"}'), ("device_2", '{"serial_number":"s2"}'), ("device_3", '{"serial_number":5}'),
        ("subscription_1", watching % "true"), ("subscription_1", watching % "true"), ("subscription_2", watching % "false"),
    ]
    spark.createDataFrame(rows, "document_id string, document string").write.parquet(f"{tmp_path}/user_documents.parquet")
    found = documents.device_alert_coverage(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == [("s1", 1, 3), ("s2", 0, 0)]


def test_owners_given_as_numbers_are_not_owners(spark, tmp_path):
    rows = [("subscription_1", '{"account_user_id":5}'), ("subscription_2", '{"account_user_id":"u"}')]
    spark.createDataFrame(rows, "document_id string, document string").write.parquet(f"{tmp_path}/user_documents.parquet")
    assert [tuple(r) for r in documents.orphan_subscription_users(spark, str(tmp_path)).collect()] == [("subscription_2", "u")]
    assert tuple(documents.approx_distinct_account_users(spark, str(tmp_path)).first()) == (2, 1)
