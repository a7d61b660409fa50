"""Graph algorithms over DataFrames of nodes and edges.

Each algorithm is an iteration of joins and aggregations. Every iteration's
working set is written to the shared checkpoint folder (``DataFrame.checkpoint``):
an iteration refers to the previous one more than once, so without the cut the
logical plan would double every round, and a lost executor recomputes at most
one iteration. Only one or two scalars per iteration (a convergence measure)
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.joins import BROADCAST_ROW_LIMIT
from dockflow.session import checkpoint_root


class NotConverged(RuntimeError):
    """The iteration limit was reached before the result was final."""


def _persist(df: DataFrame) -> DataFrame:
    """Materialise one iteration and cut its lineage with a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _small(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a node-sized frame when its known row count is under the limit."""
    return F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 1000,
    block: int = 10,
) -> DataFrame:
    """PageRank with weighted edges and dangling mass spread evenly.

    ``nodes``: (id); ``edges``: (src, dst, weight) with src != dst. Iterates
    rank(b) = (1-d)/N + d * (sum_a rank(a) w(a,b)/W(a) + D/N) until the L1
    change over an iteration block is below ``tol``. Returns (id, rank).

    Node-sized frames (ranks, contributions) are broadcast when the node count
    is under the broadcast limit, so a step shuffles only the edge-side
    aggregation. Without dangling nodes D is always 0, so ``block`` steps are
    chained in one plan (each step reads the previous one once) and checked
    together; otherwise D is summed after every step.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    norm = _persist(edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("w_out")).alias("p")))
    dangling = _persist(
        nodes.join(out_weight.select(F.col("src").alias("id")), "id", "left_anti").select("id")
    )
    n_dangling = dangling.count()
    base_nodes = _persist(nodes.select("id"))

    def step(ranks: DataFrame, d_mass: float) -> DataFrame:
        current = _small(ranks.select(F.col("id").alias("src"), F.col("rank").alias("r")), n)
        contrib = norm.join(current, "src").groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("r") * F.col("p")).alias("c"))
        base = (1.0 - damping) / n + damping * d_mass / n
        return base_nodes.join(_small(contrib, n), "id", "left").select(
            "id", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")
        )

    def change(new: DataFrame, old: DataFrame) -> float:
        joined = new.join(old.select("id", F.col("rank").alias("old")), "id")
        return joined.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]

    ranks = _persist(base_nodes.select("id", F.lit(1.0 / n).alias("rank")))
    done = 0
    while done < max_iter:
        previous = ranks
        if n_dangling == 0:
            steps = min(block, max_iter - done)
            for _ in range(steps):
                ranks = step(ranks, 0.0)
        else:
            steps = 1
            d_mass = previous.join(dangling, "id").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
            ranks = step(ranks, d_mass)
        ranks = _persist(ranks)
        done += steps
        if change(ranks, previous) < tol:
            return ranks
    raise NotConverged(f"ranks still change after {max_iter} steps")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest node id of each undirected connected component.

    ``nodes``: (id); ``links``: (a, b) undirected pairs of them. Returns (id, component).
    """
    roots = component_roots(links.select("a", "b"))
    return nodes.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("root", "id").alias("component")
    )


def component_roots(links: DataFrame) -> DataFrame:
    """Map every node but the smallest of its component to that smallest node.

    ``links`` has two columns of one ordered type, a row per link, in any direction;
    nulls and links to itself are left out. Returns columns ``node`` and ``root``.
    Each round points neighbours at the smallest node around them, and the loop ends
    when a round changes nothing. Rounds are checkpointed; nothing comes to the driver
    but a count and a checksum.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = _persist(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before = None
    while (now := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = now
        edges = _persist(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Link all larger neighbours of a node to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("root", "node")).toDF("at", "to")
    least = both.groupBy("at").agg(F.min("to").alias("least"))
    return (
        both.where(F.col("to") > F.col("at"))
        .join(least, "at")
        .select(F.col("to").alias("node"), F.least("least", "at").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    others = edges.join(least, "node").where(F.col("root") != F.col("least")).select("root", "least")
    return others.union(least.select("node", "least")).toDF("node", "root").distinct()


def hop_distances(edges: DataFrame, source, max_iter: int = 100000) -> DataFrame:
    """Fewest directed edges from ``source`` to every reachable node (BFS).

    ``edges``: (src, dst). Each round expands the frontier by one hop and drops
    nodes already reached. Returns (id, hops).
    """
    spark = edges.sparkSession
    e = edges.select("src", "dst").distinct().cache()
    reached = _persist(spark.range(1).select(F.lit(source).alias("id"), F.lit(0).alias("hops")))
    frontier = reached
    for i in range(1, max_iter + 1):
        step = frontier.join(e, frontier.id == e.src).select(F.col("dst").alias("id")).distinct()
        fresh = step.join(reached, "id", "left_anti").select("id", F.lit(i).alias("hops"))
        fresh = _persist(fresh)
        if fresh.limit(1).count() == 0:
            break
        reached = _persist(reached.unionByName(fresh))
        frontier = fresh
    else:
        raise NotConverged(f"nodes are still being reached after {max_iter} hops")
    e.unpersist()
    return reached


def shortest_paths(edges: DataFrame, source, max_iter: int = 100000) -> DataFrame:
    """Least total weight of directed paths from ``source`` (Bellman-Ford).

    ``edges``: (src, dst, weight) with non-negative weights. Distances relax
    along every edge each round until none improves. Returns (id, distance).
    """
    spark = edges.sparkSession
    e = edges.select("src", "dst", "weight").cache()
    dist = _persist(spark.range(1).select(F.lit(source).alias("id"), F.lit(0.0).alias("distance")))
    for i in range(1, max_iter + 1):
        offers = dist.join(e, dist.id == e.src).select(F.col("dst").alias("id"), (F.col("distance") + F.col("weight")).alias("distance"))
        best = dist.unionByName(offers).groupBy("id").agg(F.min("distance").alias("distance"))
        new = best.join(dist.select("id", F.col("distance").alias("old")), "id", "left")
        new = _persist(new)
        improved = new.where(F.col("old").isNull() | (F.col("distance") < F.col("old"))).limit(1).count()
        dist.unpersist()
        dist = new.drop("old")
        if improved == 0:
            break
    else:
        raise NotConverged(f"paths still get shorter after {max_iter} rounds")
    e.unpersist()
    return dist
