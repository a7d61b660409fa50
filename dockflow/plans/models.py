"""Learned models over trips: rider type, trip duration, station demand, station zones.

Features are built with native column expressions and fitted with Spark ML, so
training is distributed over the same partitions as the data. Held-out trips
(``trip_id % 5 == 0``) never reach the fit. Models are saved under the shared
checkpoint folder and the test metrics are written to a metrics table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.columns import haversine_km, iso_weekday, trip_time, zip5
from dockflow.operators.joins import checked_broadcast, is_small
from dockflow.session import checkpoint_root, scratch_database, work_path
from dockflow.sources.tables import stations, trips, write_table


def held_out() -> F.Column:
    """Test trips: trip_id divisible by 5; never used in training."""
    return F.col("trip_id") % 5 == 0


def _trip_features(t: DataFrame, station_list: DataFrame | None = None) -> DataFrame:
    """Numeric trip features: time of day and week, stations, postal code kind and,
    when a station list is given, straight-line distance and dock count."""
    st = trip_time("start_date")
    z = zip5("zip_code")
    x = t.select(
        "*",
        F.coalesce(F.hour(st), F.lit(-1)).cast("double").alias("f_hour"),
        F.coalesce(iso_weekday(st), F.lit(0)).cast("double").alias("f_weekday"),
        F.coalesce(F.month(st), F.lit(0)).cast("double").alias("f_month"),
        (F.col("start_terminal") == F.col("end_terminal")).cast("double").alias("f_round_trip"),
        F.col("start_terminal").cast("double").alias("f_start"),
        F.col("end_terminal").cast("double").alias("f_end"),
        F.when(z == "missing", 0.0).when(z == "invalid", 1.0).otherwise(2.0).alias("f_zip_kind"),
        F.coalesce(F.when(z.rlike("^[0-9]{5}$"), z.cast("double")), F.lit(-1.0)).alias("f_zip"),
    )
    if station_list is None:
        return x
    small = is_small(station_list)
    start = checked_broadcast(
        station_list.select(
            F.col("station_id").alias("start_terminal"),
            F.col("lat").alias("slat"),
            F.col("long").alias("slong"),
            F.col("dockcount").alias("sdocks"),
        ),
        small=small,
    )
    end = checked_broadcast(
        station_list.select(F.col("station_id").alias("end_terminal"), F.col("lat").alias("elat"), F.col("long").alias("elong")),
        small=small,
    )
    placed = x.join(start, "start_terminal", "left").join(end, "end_terminal", "left")
    return placed.select(
        "*",
        F.coalesce(haversine_km(F.col("slat"), F.col("slong"), F.col("elat"), F.col("elong")), F.lit(-1.0)).alias("f_km"),
        F.coalesce(F.col("sdocks"), F.lit(0)).cast("double").alias("f_docks"),
    )


def _stored(x: DataFrame, features: Sequence[str]) -> DataFrame:
    """The columns a model needs, written once for fitting, measuring and scoring."""
    checkpoint_root(x.sparkSession)
    return x.select("trip_id", "duration", *features, "label").checkpoint()


def _save_metrics(spark: SparkSession, database: str, model: str, metrics: dict[str, float]) -> None:
    rows = [(model, k, float(v)) for k, v in metrics.items()]
    frame = spark.createDataFrame(rows, "model string, metric string, value double")
    write_table(frame, f"{database}.model_metrics", mode="append")


CLASSIFIER_FEATURES = ("f_hour", "f_weekday", "f_month", "f_round_trip", "f_start", "f_end", "f_zip_kind", "f_zip", "f_log_duration")


def rider_type_classifier(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Probability that a held-out trip was ridden by a casual customer.

    Gradient-boosted trees over time, place, duration and postal-code features;
    the model is saved and the held-out ROC area written to ``model_metrics``.
    """
    database = database or scratch_database(spark, "models")
    t = trips(spark, tables_dir).where(F.col("subscriber_type").isin("Subscriber", "Customer")).distinct()
    x = _trip_features(t).withColumn(
        "f_log_duration", F.coalesce(F.log1p(F.greatest(F.col("duration"), F.lit(0))), F.lit(-1.0))
    ).withColumn("label", (F.col("subscriber_type") == "Customer").cast("double"))
    x = _stored(x, CLASSIFIER_FEATURES)
    assembler = VectorAssembler(inputCols=list(CLASSIFIER_FEATURES), outputCol="features")
    gbt = GBTClassifier(maxIter=20, maxDepth=5, maxBins=128, seed=7)
    model = Pipeline(stages=[assembler, gbt]).fit(x.where(~held_out()))
    model.write().overwrite().save(work_path(spark, "models/rider_type"))
    scored = model.transform(x.where(held_out()))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    _save_metrics(spark, database, "rider_type_classifier", {"test_roc_auc": auc})
    p_customer = vector_to_array(F.col("probability"))[1]
    return scored.select("trip_id", p_customer.alias("p_customer"))


REGRESSOR_FEATURES = ("f_hour", "f_weekday", "f_month", "f_km", "f_round_trip", "f_start", "f_end", "f_zip_kind", "f_customer", "f_docks")


def trip_duration_regressor(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Predicted duration of held-out trips from where, when and who.

    Trees are fitted to log duration (so the prediction tracks the typical,
    median-like ride), compared on held-out trips with the training median.
    """
    database = database or scratch_database(spark, "models")
    t = trips(spark, tables_dir).where(F.col("duration").between(60, 86400)).distinct()
    x = _trip_features(t, stations(spark, tables_dir)).withColumn(
        "f_customer", (F.lower(F.col("subscriber_type")) == "customer").cast("double")
    ).withColumn("f_customer", F.coalesce("f_customer", F.lit(-1.0))).withColumn("label", F.log(F.col("duration")))
    x = _stored(x, REGRESSOR_FEATURES)
    assembler = VectorAssembler(inputCols=list(REGRESSOR_FEATURES), outputCol="features")
    gbt = GBTRegressor(maxIter=25, maxDepth=6, maxBins=128, seed=7)
    train = x.where(~held_out())
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    model.write().overwrite().save(work_path(spark, "models/trip_duration"))
    scored = model.transform(x.where(held_out())).withColumn("predicted_duration", F.exp("prediction"))
    median = train.agg(F.median("duration")).first()[0]
    errors = scored.agg(
        F.avg(F.abs(F.col("predicted_duration") - F.col("duration"))).alias("mae"),
        F.avg(F.abs(F.lit(float(median)) - F.col("duration"))).alias("baseline_mae"),
    ).first()
    _save_metrics(spark, database, "trip_duration_regressor", {"test_mae": errors["mae"], "baseline_mae": errors["baseline_mae"]})
    return scored.select("trip_id", "predicted_duration")


def _daily_departures(t: DataFrame) -> DataFrame:
    st = trip_time("start_date")
    return (
        t.where(st.isNotNull())
        .groupBy(F.col("start_terminal").alias("station_id"), F.to_date(st).alias("day"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )


def station_demand_forecast(spark: SparkSession, tables_dir: str, weeks: int = 4) -> DataFrame:
    """Next-day departures per station for the day after the data ends.

    The forecast blends the mean of the same weekday over the last ``weeks``
    weeks with the mean of the last seven days (days without departures count
    as 0; a station idle for all of that time gets 0). ``backtest_abs_error`` is the error the same rule made for the last
    observed day, a per-station check of the method.
    """
    daily = _daily_departures(trips(spark, tables_dir))
    last = daily.agg(F.max("day")).first()[0]
    if last is None:
        return daily.select("station_id", F.col("day").alias("forecast_date"), F.lit(0.0).alias("forecast_departures"), F.lit(0.0).alias("backtest_abs_error")).limit(0)

    def forecast_for(target) -> DataFrame:
        same_weekday = [F.date_sub(F.lit(target), 7 * k) for k in range(1, weeks + 1)]
        recent = F.col("day").between(F.date_sub(F.lit(target), 7), F.date_sub(F.lit(target), 1))
        weekly = F.sum(F.when(F.col("day").isin(*same_weekday), F.col("departures")).otherwise(0)) / weeks
        last_week = F.sum(F.when(recent, F.col("departures")).otherwise(0)) / 7
        window = daily.where(F.col("day").between(F.date_sub(F.lit(target), 7 * weeks), F.date_sub(F.lit(target), 1)))
        return window.groupBy("station_id").agg((0.5 * weekly + 0.5 * last_week).alias("f"))

    target = last + dt.timedelta(days=1)
    known = daily.select("station_id").distinct()
    ahead = known.join(forecast_for(target), "station_id", "left").fillna(0.0, ["f"])
    seen = daily.where(F.col("day") == F.lit(last)).select("station_id", "departures")
    check = known.join(forecast_for(last), "station_id", "left").join(seen, "station_id", "left").select(
        "station_id", F.abs(F.coalesce("f", F.lit(0.0)) - F.coalesce("departures", F.lit(0))).alias("backtest_abs_error")
    )
    return ahead.join(check, "station_id").select(
        "station_id",
        F.lit(target).alias("forecast_date"),
        F.col("f").cast("double").alias("forecast_departures"),
        F.col("backtest_abs_error").cast("double"),
    )


PROFILE_FEATURES = ("lat", "long", "log_daily", "weekend_share", "am_peak_share", "pm_peak_share", "customer_share", "round_trip_share")


def station_clusters(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 11) -> DataFrame:
    """Service zones: k-means over station position and usage profile.

    The usage profile (weekend, peak-hour, casual-rider and round-trip shares,
    trips per active day) is one aggregate over trips; the clustering runs on
    one row per station after standardising the features.
    """
    t = trips(spark, tables_dir)
    st = trip_time("start_date")
    profile = t.where(st.isNotNull()).groupBy(F.col("start_terminal").alias("station_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.to_date(st)).alias("days"),
        F.avg((iso_weekday(st) >= 6).cast("double")).alias("weekend_share"),
        F.avg(F.hour(st).isin(7, 8, 9).cast("double")).alias("am_peak_share"),
        F.avg(F.hour(st).isin(16, 17, 18).cast("double")).alias("pm_peak_share"),
        F.avg(F.coalesce((F.lower(F.col("subscriber_type")) == "customer").cast("double"), F.lit(0.0))).alias("customer_share"),
        F.avg((F.col("start_terminal") == F.col("end_terminal")).cast("double")).alias("round_trip_share"),
    )
    placed = profile.join(stations(spark, tables_dir).select("station_id", "name", "lat", "long", "landmark"), "station_id").withColumn(
        "log_daily", F.log1p(F.col("n") / F.col("days"))
    )
    assembler = VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_id")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(placed)
    return model.transform(placed).select("station_id", "name", "landmark", F.col("cluster_id").cast("int"), F.col("n").alias("departures"))
