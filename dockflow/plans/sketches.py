"""Approximate and sampled summaries for fast runs over the full history.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use
Greenwald-Khanna summaries (``percentile_approx``); both merge partial sketches
map-side, so memory per group is fixed no matter how many trips a station has.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.summary import count_by
from dockflow.session import checkpoint_root
from dockflow.sources.tables import trips

TERMINALS = ("start_terminal", "end_terminal")


def approx_distinct_bikes_per_station(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Trips (exact) and estimated distinct bikes per start terminal."""
    t = trips(spark, tables_dir)
    return t.groupBy(F.col("start_terminal").alias("station_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("bike_number", rsd).alias("est_distinct_bikes"),
    )


def approx_distinct_zip_codes_per_station(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct rider postal codes (as stored) per start terminal."""
    t = trips(spark, tables_dir)
    return t.groupBy(F.col("start_terminal").alias("station_id")).agg(
        F.approx_count_distinct("zip_code", rsd).alias("est_distinct_zips")
    )


def approx_duration_quantiles_per_route(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Duration count (exact) and approximate p50, p90, p99 per terminal pair.

    ``accuracy`` bounds the rank error by ``n / accuracy``.
    """
    t = trips(spark, tables_dir).where(F.col("duration") >= 0)
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    agg = t.groupBy(*TERMINALS).agg(F.count(F.lit(1)).alias("durations"), q.alias("q"))
    return agg.select(
        *TERMINALS,
        "durations",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_heavy_routes(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Routes holding at least ``share`` of all trips, with their counts.

    Route counts are combined map-side, so the per-route tally costs one small
    shuffle (routes are bounded by stations squared) and is exact, which is
    well inside the allowed error.
    """
    checkpoint_root(spark)
    routes = count_by(trips(spark, tables_dir).select(*TERMINALS), TERMINALS, "est_trips").checkpoint()
    total = routes.agg(F.coalesce(F.sum("est_trips"), F.lit(0))).first()[0]
    return routes.where(F.col("est_trips") >= F.lit(int(math.ceil(share * total))))


def sampled_route_summary(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Route counts from a Bernoulli sample of trips, scaled up by 1/fraction.

    Each row is kept independently with probability ``fraction``, by a hash of the
    seed and the row's place in its file, so the same seed over the same files gives
    the same sample however Spark splits them. Catalog tables are sampled by that
    place too.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    drawn = F.shiftrightunsigned(place, 11) < F.lit(int(fraction * 2**53))
    kept = trips(spark, tables_dir).where(drawn).select(*TERMINALS)
    scale = 1.0 / fraction
    counts = count_by(kept, TERMINALS, "kept")
    return counts.select(*TERMINALS, F.round(F.col("kept") * F.lit(scale)).cast("bigint").alias("est_trips"))
