"""Exact de-duplication by sorting content.

Splitters drawn from a sample range-partition the normalised texts, an external
sort places equal texts next to each other, and neighbours are compared in full.
Only one row of each class of equal texts is marked as kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.ranges import fit_ranges, hash_key
from dockflow.sources.tables import read_table

PREFIX_CHARS = 12
RANGES_PER_PARTITION = 4


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    keep: str = "smallest",
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    ``keep`` says whether the row with the ``smallest`` or ``largest`` id of a class
    stays. A null text counts as empty, and empty texts are one class. Rows without
    an id stay only if no row of their class has one; of rows that repeat the id as
    well, exactly one stays. All input columns are passed on; columns of the same
    names as the added ones are replaced. An empty table gives an empty result.

    The texts are shuffled once. A text with very many copies is spread over several
    ranges, whose results are merged from one row per such text.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    passed = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = normalise(text) if normalise else text
    key = F.concat(F.hex(F.substring(content, 1, PREFIX_CHARS)), F.lit("."), hash_key(content))
    salt = F.xxhash64(F.col(id_col))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = fit_ranges(docs, key, F.octet_length(content) + 16, salt, RANGES_PER_PARTITION * partitions)

    order = F.col(id_col).asc_nulls_last() if keep == "smallest" else F.col(id_col).desc_nulls_last()
    equal = Window.partitionBy("__range", "__content").orderBy(order)
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = (
        docs.select(*passed, content.alias("__content"), ranges.index(key, salt).alias("__range"))
        .repartition("__range")
        .select(
            *passed,
            F.row_number().over(equal).alias("__place"),
            F.first(id_col).over(whole).alias("keep_id"),
            F.count(F.lit(1)).over(whole).alias("group_size"),
            F.sha2("__content", 256).alias("text_sha256"),
        )
    )
    if ranges.heavy:
        best = F.min(id_col) if keep == "smallest" else F.max(id_col)
        heavy = (
            docs.where(ranges.is_heavy(key))
            .groupBy(F.sha2(content, 256).alias("text_sha256"))
            .agg(best.alias("__keep_id"), F.count(F.lit(1)).alias("__size"))
        )
        # One row per heavy key, of which there are at most two per range.
        marked = (
            marked.join(F.broadcast(heavy), "text_sha256", "left")
            .withColumn("keep_id", F.when(F.col("__size").isNotNull(), F.col("__keep_id")).otherwise(F.col("keep_id")))
            .withColumn("group_size", F.coalesce("__size", "group_size"))
        )
    kept = (F.col("__place") == 1) & F.col(id_col).eqNullSafe(F.col("keep_id"))
    return marked.withColumn("kept", kept).select(*passed, *added)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the id that stands for its text; the largest id stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_exact_duplicates(docs, keep="largest").drop("text")
