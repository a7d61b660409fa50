"""Grouped counts and ordered summaries.

Counts are hash aggregates with map-side partial aggregation, so a hot group
(one station holding a large share of all trips) is combined inside each task
before the shuffle and never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], count_name: str = "trips") -> DataFrame:
    """Rows per group; NULL is a group value, duplicates count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def busiest_first(df: DataFrame, count_name: str, keys: Sequence[str]) -> DataFrame:
    """Order by the count descending, ties by the keys ascending with NULL first."""
    return df.orderBy(F.col(count_name).desc(), *[F.col(k).asc_nulls_first() for k in keys])


def ranked(df: DataFrame, count_name: str, keys: Sequence[str], top: int, rank_name: str = "rank") -> DataFrame:
    """The ``top`` groups by count as a numbered list (a top-k, not a full sort)."""
    order = [F.col(count_name).desc(), *[F.col(k).asc_nulls_first() for k in keys]]
    best = df.orderBy(*order).limit(top)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
