"""Model jobs meet their held-out quality bars and score only held-out trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from dockflow.plans import models
from dockflow.session import scratch_database


def test_rider_type_classifier_quality(spark, sf01):
    db = scratch_database(spark, "modeltest")
    scored = models.rider_type_classifier(spark, sf01, database=db)
    t = spark.read.parquet(f"{sf01}/trip_data.parquet")
    test_rows = t.where(F.col("subscriber_type").isin("Subscriber", "Customer") & (F.col("trip_id") % 5 == 0)).distinct()
    assert scored.count() == test_rows.count()
    assert scored.where((F.col("p_customer") < 0) | (F.col("p_customer") > 1)).count() == 0
    metrics = {r.metric: r.value for r in spark.table(f"{db}.model_metrics").collect()}
    assert metrics["test_roc_auc"] >= 0.85


def test_trip_duration_regressor_quality(spark, sf01):
    db = scratch_database(spark, "modeltest")
    scored = models.trip_duration_regressor(spark, sf01, database=db)
    assert scored.where(F.col("trip_id") % 5 != 0).count() == 0
    metrics = {r.metric: r.value for r in spark.table(f"{db}.model_metrics").collect()}
    assert metrics["test_mae"] <= 0.6 * metrics["baseline_mae"]


def test_forecast_and_clusters_cover_every_station(spark, sf01):
    forecast = models.station_demand_forecast(spark, sf01)
    clusters = models.station_clusters(spark, sf01)
    stations = spark.read.parquet(f"{sf01}/trip_data.parquet").select("start_terminal").distinct().count()
    assert forecast.count() == stations
    assert forecast.where(F.col("forecast_departures") < 0).count() == 0
    assert clusters.select("station_id").distinct().count() == clusters.count()
    assert clusters.select("cluster_id").distinct().count() <= 5
