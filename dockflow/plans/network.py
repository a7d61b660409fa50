"""The trip network: stations as nodes, routes as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.graph import connected_components, hop_distances, pagerank, shortest_paths
from dockflow.operators.summary import count_by
from dockflow.session import checkpoint_root
from dockflow.sources.tables import trips

TERMINALS = ("start_terminal", "end_terminal")


def _routes(t: DataFrame) -> DataFrame:
    """Trips per terminal pair, counted once for the nodes and the edges."""
    checkpoint_root(t.sparkSession)
    return count_by(t.select(*TERMINALS), TERMINALS).checkpoint()


def _nodes(t: DataFrame) -> DataFrame:
    return t.select(F.expr("explode(array(start_terminal, end_terminal)) AS id")).distinct()


def _route_weights(routes: DataFrame) -> DataFrame:
    """(src, dst, weight): trips per terminal pair, round trips left out."""
    return routes.where(F.col("start_terminal") != F.col("end_terminal")).select(
        F.col("start_terminal").alias("src"), F.col("end_terminal").alias("dst"), F.col("trips").cast("double").alias("weight")
    )


def busiest_station(t: DataFrame):
    """The start terminal with the most trips, ties by the smaller id."""
    row = count_by(t.select("start_terminal"), ["start_terminal"]).orderBy(
        F.col("trips").desc(), F.col("start_terminal").asc()
    ).first()
    return None if row is None else row["start_terminal"]


def station_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each station in the trip network (route-weighted PageRank)."""
    found = _routes(trips(spark, tables_dir))
    ranks = pagerank(_nodes(found), _route_weights(found))
    return ranks.select(F.col("id").alias("station_id"), "rank")


STATION_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (SELECT start_terminal AS id FROM trip_data UNION SELECT end_terminal FROM trip_data),
pairs AS (SELECT least(start_terminal, end_terminal) AS a, greatest(start_terminal, end_terminal) AS b, count(*) AS w
          FROM trip_data WHERE start_terminal <> end_terminal GROUP BY ALL HAVING count(*) >= 50),
l AS (SELECT a AS x, b AS y FROM pairs UNION SELECT b, a FROM pairs),
r(id, reach) AS (SELECT id, id FROM nodes UNION SELECT r.id, l.y FROM r JOIN l ON l.x = r.reach)
SELECT id AS station_id, min(reach) AS component_id FROM r GROUP BY id
"""


def station_components(spark: SparkSession, tables_dir: str, min_trips: int = 50) -> DataFrame:
    """Stations grouped by routes with at least ``min_trips`` trips in both directions combined."""
    found = _routes(trips(spark, tables_dir))
    routes = _route_weights(found)
    pair = routes.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight"
    ).groupBy("a", "b").agg(F.sum("weight").alias("w"))
    links = pair.where(F.col("w") >= min_trips).select("a", "b")
    labels = connected_components(_nodes(found), links)
    return labels.select(F.col("id").alias("station_id"), F.col("component").alias("component_id"))


STATIONS_WITHIN_HOPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT start_terminal AS src, end_terminal AS dst FROM trip_data WHERE start_terminal <> end_terminal),
src AS (SELECT start_terminal AS id FROM trip_data GROUP BY start_terminal ORDER BY count(*) DESC, start_terminal LIMIT 1),
r(id, hops) AS (SELECT id, 0 FROM src UNION SELECT e.dst, r.hops + 1 FROM r JOIN e ON e.src = r.id
                WHERE r.hops < (SELECT count(DISTINCT src) FROM e))
SELECT id AS station_id, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY id
"""


def stations_within_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hop distance along ridden routes from the busiest station."""
    t = trips(spark, tables_dir)
    source = busiest_station(t)
    edges = _route_weights(_routes(t)).select("src", "dst")
    if source is None:
        return spark.range(0).select(F.lit(None).cast("bigint").alias("station_id"), F.lit(0).alias("hops"))
    hops = hop_distances(edges, source)
    return hops.select(F.col("id").cast("bigint").alias("station_id"), F.col("hops").cast("int"))


def fastest_station_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least sum of route median durations from the busiest station to every station."""
    t = trips(spark, tables_dir)
    source = busiest_station(t)
    timed = t.where((F.col("duration") >= 0) & (F.col("start_terminal") != F.col("end_terminal")))
    edges = timed.groupBy(F.col("start_terminal").alias("src"), F.col("end_terminal").alias("dst")).agg(
        F.median("duration").cast("double").alias("weight")
    )
    if source is None:
        return spark.range(0).select(F.lit(None).cast("bigint").alias("station_id"), F.lit(0.0).alias("total_seconds"))
    dist = shortest_paths(edges, source)
    return dist.select(F.col("id").cast("bigint").alias("station_id"), F.col("distance").alias("total_seconds"))
