"""Set-style comparison of two snapshots of a keyed table.

Snapshots are bags of rows; "distinct rows" compare every column with NULL
equal to NULL (grouping semantics). All operators here are expressed as
aggregations over the union of both snapshots. Copies are merged before rows move, and
unchanged rows travel to their key without their values, so a key with very many copies
doesn't fill a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import differs


def tag_rows(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct row of either snapshot with flags ``in_old``/``in_new``."""
    o = old.select(*columns, F.lit(True).alias("o"), F.lit(False).alias("n"))
    n = new.select(*columns, F.lit(False).alias("o"), F.lit(True).alias("n"))
    return o.unionByName(n).groupBy(*columns).agg(F.max("o").alias("in_old"), F.max("n").alias("in_new"))


def differing_columns(a: Column, b: Column, columns: Sequence[str]) -> Column:
    """Sorted names of the struct fields that differ between ``a`` and ``b``."""
    flags = [F.when(differs(a.getField(c), b.getField(c)), F.lit(c)) for c in sorted(columns)]
    return F.array_compact(F.array(*flags))


def per_key_versions(tagged: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key: distinct-row counts on each side, whether the sets differ, and a row
    that only the old and one that only the new snapshot has, if any."""
    only_old, only_new = F.col("in_old") & ~F.col("in_new"), F.col("in_new") & ~F.col("in_old")
    row = F.struct(*[F.col(c) for c in columns])
    # Unchanged rows drop their values here, so the sort before the aggregate is narrow.
    narrow = tagged.select(
        key, "in_old", "in_new", F.when(only_old, row).alias("old_row"), F.when(only_new, row).alias("new_row")
    )
    return narrow.groupBy(key).agg(
        F.sum(F.col("in_old").cast("int")).alias("old_rows"),
        F.sum(F.col("in_new").cast("int")).alias("new_rows"),
        F.max((F.col("in_old") != F.col("in_new")).cast("int")).alias("changed"),
        F.max("old_row").alias("old_row"),
        F.max("new_row").alias("new_row"),
    )


def full_diff(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys whose set of distinct rows differs: inserted, deleted or updated.

    For an updated key with exactly one distinct row per side, the sorted names
    of the differing columns; otherwise NULL.
    """
    versions = per_key_versions(tag_rows(old, new, columns), key, columns).where(F.col("changed") == 1)
    kind = (
        F.when(F.col("old_rows") == 0, F.lit("inserted"))
        .when(F.col("new_rows") == 0, F.lit("deleted"))
        .otherwise(F.lit("updated"))
    )
    single = (F.col("old_rows") == 1) & (F.col("new_rows") == 1)
    names = F.when(single, differing_columns(F.col("old_row"), F.col("new_row"), columns))
    return versions.select(F.col(key), kind.alias("change_kind"), names.alias("changed_columns"))


def column_change_counts(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per non-key column, the keys (one distinct row on each side) whose value changed."""
    versions = per_key_versions(tag_rows(old, new, columns), key, columns).where(
        (F.col("old_rows") == 1) & (F.col("new_rows") == 1)
    )
    value_columns = [c for c in columns if c != key]
    sums = versions.agg(
        *[
            F.count(F.when(differs(F.col(f"old_row.{c}"), F.col(f"new_row.{c}")), 1)).alias(c)
            for c in value_columns
        ]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in value_columns)
    return sums.select(F.expr(f"stack({len(value_columns)}, {pairs}) AS (column_name, changed_trips)"))


def scd2_merge(history: DataFrame, snapshot: DataFrame, columns: Sequence[str], as_of: Column) -> DataFrame:
    """Merge a snapshot into a versioned table (columns + valid_from, valid_to, is_current).

    Current versions absent from the snapshot are closed at ``as_of``; snapshot
    rows without a current version are inserted as current from ``as_of``;
    closed versions pass through. Merging the same snapshot again changes
    nothing.
    """
    closed = history.where(~F.col("is_current"))
    current = history.where(F.col("is_current")).select(*columns, "valid_from", F.lit(True).alias("h"), F.lit(False).alias("s"))
    incoming = snapshot.select(*columns, F.lit(None).cast("date").alias("valid_from"), F.lit(False).alias("h"), F.lit(True).alias("s"))
    merged = current.unionByName(incoming).groupBy(*columns).agg(
        F.max("h").alias("h"), F.max("s").alias("s"), F.min("valid_from").alias("valid_from")
    )
    out = merged.select(
        *columns,
        F.when(F.col("h"), F.col("valid_from")).otherwise(as_of).alias("valid_from"),
        F.when(F.col("h") & ~F.col("s"), as_of).otherwise(F.lit(None).cast("date")).alias("valid_to"),
        F.col("s").alias("is_current"),
    )
    return closed.select(*columns, "valid_from", "valid_to", "is_current").unionByName(out)


def upsert(current: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Rows of ``incoming`` for its keys, plus ``current`` rows of keys it lacks (distinct)."""
    kept = current.join(incoming.select(key).distinct(), key, "left_anti")
    return incoming.distinct().unionByName(kept.distinct())
