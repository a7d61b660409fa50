"""Sharding by sampled splitters: shards of near-equal bytes, equal texts together.

Large groups of equal keys are placed first, each whole in the emptiest shard. For the
rest, size-weighted key samples give quantile boundaries, which range-partition the
records into many small ranges. Overfull ranges are subdivided, and consecutive ranges are
then laid end to end and cut to fill up the shards.
"""

from __future__ import annotations

import heapq
import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.ranges import KeyRanges, cuts_before, fit_ranges, hash_key
from dockflow.session import checkpoint_root
from dockflow.sources.tables import read_table

RANGES_PER_SHARD = 16
RECORD_OVERHEAD = 16
#: A group of equal keys is large from this part of a shard on.
LARGE_PART = 256
SLOT_BUCKETS = 64


def assign_shards(records: DataFrame, shards: int, key_col: str, size_col: str) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard).

    Shards hold near-equal sums of ``size_col``, a positive integer. Records of one
    key go to one shard; only a key that outweighs a shard is cut between records. A
    single record larger than that fills a shard alone. A null key is a key like any
    other, repeated records each get a slot of their own, and an empty table gives an
    empty result. Columns named ``shard`` or ``slot`` are replaced.

    The records are checkpointed, so pass only the columns to be kept with the
    assignment, not the texts. At most a few hundred keys per shard and one total per
    range come to the driver.
    """
    spark = records.sparkSession
    checkpoint_root(spark)
    passed = [F.col(f"`{c}`") for c in records.columns if c not in ("shard", "slot")]
    rows = records.select(
        *passed,
        F.col(size_col).cast("long").alias("__size"),
        hash_key(F.coalesce(F.col(key_col).cast("string"), F.lit(""))).alias("__key"),
        F.monotonically_increasing_id().alias("__row"),
    ).checkpoint()
    share = (rows.agg(F.sum("__size")).first()[0] or 0) / shards
    groups = rows.groupBy("__key").agg(F.sum("__size").alias("size"), F.count(F.lit(1)).alias("rows"))
    large = groups.where((F.col("size") * LARGE_PART > share) & ((F.col("size") <= share) | (F.col("rows") == 1))).collect()
    placed, room = place_groups({g["__key"]: g["size"] for g in large}, share * shards, shards)
    # Not more than LARGE_PART groups per shard.
    whole = F.broadcast(spark.createDataFrame(list(placed.items()), "__key string, __shard int"))
    loose = rows.join(whole, "__key", "left_anti")

    key, size, salt = F.col("__key"), F.col("__size"), F.xxhash64("__row")
    ranges = fit_ranges(loose, key, size, salt, shards * RANGES_PER_SHARD)
    ranges, totals = _subdivide(loose, ranges, shards * RANGES_PER_SHARD)
    starts = list(zip([t.range for t in totals], accumulate((t.size for t in totals), initial=0)))
    # One row per range: a bounded multiple of the number of shards.
    offsets = F.broadcast(spark.createDataFrame(starts, "__range int, __before long"))
    # The default frame of an ordered sum takes in all records of the same key.
    filled = F.sum("__size").over(Window.partitionBy("__range").orderBy("__order")) + F.col("__before")
    cuts = F.split(F.lit(" ".join(str(c) for c in room)), " ").cast("array<long>")
    shared = (
        loose.select("*", ranges.index(key, salt).alias("__range"), ranges.full_key(key, salt).alias("__order"))
        .join(offsets, "__range")
        .withColumn("shard", F.least(cuts_before(cuts, len(room), filled - 1), F.lit(shards - 1)).cast("int"))
    )
    columns = [*passed, "__row", "shard"]
    return _numbered(shared.select(*columns).unionByName(rows.join(whole, "__key").withColumnRenamed("__shard", "shard").select(*columns)), passed)


def place_groups(sizes: dict[str, int], total: float, shards: int) -> tuple[dict[str, int], list[int]]:
    """Put each group in the emptiest shard, the largest first.

    Also returns where to cut what remains of ``total``, laid end to end, so that it fills
    all shards to one level.
    """
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(sizes.items(), key=lambda g: (-g[1], g[0])):
        load, shard = heapq.heappop(loads)
        placed[key] = shard
        heapq.heappush(loads, (load + size, shard))
    filled, level = total - sum(sizes.values()), math.inf
    for n, (load, _) in enumerate(sorted(loads), 1):
        if load >= level:
            break
        # The level at which the n emptiest shards take all that remains.
        filled += load
        level = filled / n
    by_shard = {shard: load for load, shard in loads}
    return placed, [round(c) for c in accumulate(max(0.0, level - by_shard[s]) for s in range(shards))]


def _numbered(placed: DataFrame, passed: list) -> DataFrame:
    """Slots without gaps: records are numbered in buckets, and each bucket starts where the one before ends."""
    rows = placed.withColumn("__bucket", F.pmod(F.xxhash64("__row"), F.lit(SLOT_BUCKETS)).cast("int")).checkpoint()
    sizes = rows.groupBy("shard", "__bucket").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "__bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__start"))
    number = F.row_number().over(Window.partitionBy("shard", "__bucket").orderBy("__row")) - 1
    return rows.join(F.broadcast(starts), ["shard", "__bucket"]).select(*passed, "shard", (F.col("__start") + number).cast("long").alias("slot"))


def _subdivide(rows: DataFrame, ranges: KeyRanges, wanted: int) -> tuple[KeyRanges, list]:
    """Cut ranges that hold over twice their share until only single keys are left in them."""
    key, size, salt = F.col("__key"), F.col("__size"), F.xxhash64("__row")
    while True:
        placed = rows.withColumn("__range", ranges.index(key, salt))
        totals = (
            placed.groupBy(F.col("__range").alias("range"))
            .agg(F.sum("__size").alias("size"), F.count(F.lit(1)).alias("rows"))
            .orderBy("range")
            .collect()
        )
        share = sum(t.size for t in totals) / wanted
        overfull = [t for t in totals if t.size > 2 * share and t.rows > 1]
        if not overfull:
            return ranges, totals
        pieces = math.ceil(sum(t.size for t in overfull) / share)
        finer = fit_ranges(placed.where(F.col("__range").isin([t.range for t in overfull])), key, size, salt, pieces)
        merged = KeyRanges(
            sorted({*ranges.splitters, *finer.splitters}), sorted({*ranges.heavy, *finer.heavy})
        )
        if merged == ranges:
            return ranges, totals
        ranges = merged


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """All documents in shards of near-equal bytes, copies of a text together."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(records, shards, "text_hash", "size").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
