"""Invariants and property tests of the column rules against plain Python."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.functions.columns import DAY_LETTERS, DAY_NAMES, join_list, weekday_mask, whole_list_flag
from dockflow.operators.changes import change_history, changed_rows
from dockflow.sources.tables import trips, trips_new

WORDS = st.sampled_from(["Monday", "monday", "Tuesday", "Wed", "Thursday", "Friday", "Sunday", "Open", "OPEN", "on", "", None])


def python_mask(days: list) -> str:
    text = ",".join(d for d in days if d is not None)
    return "".join(letter if name in text else letter.lower() for name, letter in zip(DAY_NAMES, DAY_LETTERS))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(WORDS, max_size=4), min_size=1, max_size=6))
def test_list_rules_match_python(spark, lists):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, v array<string>")
    out = df.select(
        "i",
        join_list(F.col("v")).alias("joined"),
        weekday_mask(join_list(F.col("v"))).alias("mask"),
        whole_list_flag(F.col("v"), "open").alias("open"),
    ).collect()
    for r in out:
        values = lists[r.i]
        joined = ",".join(x for x in values if x is not None)
        assert r.joined == joined
        assert r.mask == python_mask(values)
        assert r.open is (joined.lower() == "open")


def test_unique_keyed_snapshot_against_itself_is_empty(spark, sf01):
    t = trips(spark, sf01).dropDuplicates(["trip_id"])
    assert changed_rows(t, t).count() == 0


def test_repartitioning_changes_no_result(spark, sf01):
    old, new = trips(spark, sf01), trips_new(spark, sf01)
    a = Counter(tuple(r) for r in change_history(old, new, "2024-01-01").collect())
    b = Counter(
        tuple(r)
        for r in change_history(old.repartition(13, "start_station"), new.repartition(3), "2024-01-01").collect()
    )
    assert a == b
