"""Mixing sources to target weights by repeating and sampling whole documents.

Sizes are summed per source, and each source gets a repetition rate that brings it
to its target. A document is taken floor(rate) times, plus once more with a
probability equal to the fraction, decided by a seeded hash of its id.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.ranges import unit_hash
from dockflow.session import checkpoint_root
from dockflow.sources.tables import read_table

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0
DRAW_STEPS = 4096
MAX_SOURCES = 100_000


def targets(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, no source above ``most`` times its size.

    What a full source can't take is shared again among the others by weight.
    """
    result = [0.0] * len(sizes)
    free, left = [i for i, s in enumerate(sizes) if s > 0], total
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > most * sizes[i]]
        for i in full or free:
            result[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(result[i] for i in full)
        free = [i for i in free if i not in set(full)]
    return result


def _targets_on_driver(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Every source with its size and target."""
    rows = sorted(totals.collect(), key=lambda r: (r["__source"] is None, r["__source"] or ""))
    sizes = [r["size"] for r in rows]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    return totals.sparkSession.createDataFrame(
        [(r["__source"], r["size"], aim) for r, aim in zip(rows, aims)], "__name string, source_size double, target double"
    )


def _targets_of_many(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """The same for any number of sources, which stay in a table sorted by range.

    A source gets its weight times a unit, or its limit if that is less. The unit grows as
    full sources leave their excess to the others, until no more become full.
    """
    order = (F.col("__source").isNull(), F.col("__source"))
    sorted_ = totals.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    parts = sorted_.groupBy(F.shiftright("__at", 33).alias("part")).count().orderBy("part").collect()
    before = list(accumulate((p["count"] for p in parts), initial=0))
    offset = F.create_map(*[F.lit(v) for p, n in zip(parts, before) for v in (p.part, n)])[F.shiftright("__at", 33)]
    place = F.col("__at").bitwiseAND(F.lit((1 << 33) - 1)) + offset
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))).cast("int"))
    sources = sorted_.select("__source", "size", weight.alias("weight"), (F.col("size") * most).alias("limit")).checkpoint()
    left = share * sources.agg(F.sum("size")).first()[0]
    unit, full = -1.0, F.lit(False)
    while True:
        sums = sources.where("size > 0").agg(F.sum(F.when(full, F.col("limit"))).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("free")).first()
        raised = (left - (sums.full or 0.0)) / sums.free if sums.free else math.inf
        if raised <= unit or math.isinf(raised):
            break
        unit, full = raised, F.lit(raised) * F.col("weight") > F.col("limit")
    target = F.when(F.col("size") > 0, F.when(full, F.col("limit")).otherwise(F.lit(unit) * F.col("weight"))).otherwise(0.0)
    return sources.select(F.col("__source").alias("__name"), F.col("size").alias("source_size"), target.alias("target"))


def mix_sources(
    docs: DataFrame,
    size_col: str,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes the row).

    ``share`` is the size of the mix against all sizes together. Sources in code-point
    order, null last, get ``weights`` in turn. The draw compares a hash of the id, even
    over [0, 1), with the fraction of the source's rate; the bar is set to the nearest of
    4096 steps at which the source's own sizes meet its target, so that a few long
    documents don't carry a small source off it. Rows that repeat an id share one draw,
    reruns agree, a source of size 0 has target 0 and its rows are not taken. Columns
    named like the added ones are replaced.

    The plan of up to ``MAX_SOURCES`` sources is made on the driver and broadcast. More are
    planned and joined as a table, with the same result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    passed = [F.col(f"`{c}`") for c in docs.columns if c not in ("source_size", "target", "copies")]
    draw = F.floor(unit_hash(id_col, seed=seed) * DRAW_STEPS)
    steps = (
        docs.groupBy(F.col(source_col).cast("string").alias("__source"), draw.alias("__draw"))
        .agg(F.sum(F.col(size_col).cast("double")).alias("__size"))
        .checkpoint()
    )
    totals = steps.groupBy("__source").agg(F.coalesce(F.sum("__size"), F.lit(0.0)).alias("size"))
    few = totals.limit(MAX_SOURCES + 1).count() <= MAX_SOURCES
    aims = _targets_on_driver(totals, weights, share, most) if few else _targets_of_many(totals, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(rate).cast("int")
    plan = aims.select("__name", "source_size", "target", whole.alias("__whole"), ((rate - whole) * F.col("source_size")).alias("__extra"))
    sent = F.broadcast if few else lambda table: table
    same = F.col("__source").eqNullSafe(F.col("__name"))
    so_far = F.sum("__size").over(Window.partitionBy("__source").orderBy("__draw"))
    bars = (
        steps.select("__source", "__draw", so_far.alias("__so_far"))
        .join(sent(plan), same)
        .withColumn("__missed", F.abs(F.col("__so_far") - F.col("__extra")))
        .groupBy(*plan.columns)
        .agg(F.min_by("__draw", "__missed").alias("__last"), F.min("__missed").alias("__missed"))
        .withColumn("__bar", F.when(F.col("__missed") < F.col("__extra"), F.col("__last") + 1).otherwise(0))
    )
    copies = F.col("__whole") + (F.col("__draw") < F.col("__bar")).cast("int")
    return (
        docs.select(*passed, F.col(source_col).cast("string").alias("__source"), draw.alias("__draw"))
        .join(sent(bars), same)
        .select(*passed, F.col("source_size").cast("long").alias("source_size"), "target", copies.alias("copies"))
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Emit every row as often as its ``copies`` say."""
    return mixed.where("copies > 0").withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("__copy")


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, sized by words."""
    return repeat_rows(mix_sources(docs.withColumn("__words", word_count("text")), "__words")).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from every document."""
    docs = read_table(spark, tables_dir, "documents")
    checkpoint_root(spark)
    sized = docs.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    return mix_sources(sized, "size").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
