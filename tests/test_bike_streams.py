"""Bike streams: results by reference SQL, and late trips after a restart."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockflow.session import scratch_database
from dockflow.streaming import bikes
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql", [(bikes.bike_idle_alert_stream, bikes.BIKE_IDLE_ALERT_SQL), (bikes.missed_bike_stream, bikes.MISSED_BIKE_SQL)], ids=lambda x: getattr(x, "__name__", "sql")
)
def test_stream_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_late_trips_correct_earlier_results(spark, sf001, tmp_path):
    trips = spark.read.parquet(f"{sf001}/trip_data.parquet")
    landing = str(tmp_path / "landing")
    half = F.xxhash64("trip_id") % 2 == 0
    trips.where(half).repartition(2).write.parquet(landing)
    idle = dict(database=scratch_database(spark, "idletest"), checkpoint=str(tmp_path / "idle"), pattern="*.parquet", max_files_per_trigger=1)
    missed = dict(checkpoint=str(tmp_path / "missed"), pattern="*.parquet", max_files_per_trigger=1)
    first = bikes.bike_idle_alert_stream(spark, landing, **idle).count()
    bikes.missed_bike_stream(spark, landing, **missed)
    trips.where(~half).repartition(2).write.mode("append").parquet(landing)
    for job, options in ((bikes.bike_idle_alert_stream, idle), (bikes.missed_bike_stream, missed)):
        resumed, whole = job(spark, landing, **options), job(spark, sf001)
        assert Counter(map(tuple, resumed.collect())) == Counter(map(tuple, whole.collect()))
    assert first != bikes.bike_idle_alert_stream(spark, sf001).count()
