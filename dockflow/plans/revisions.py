"""What changed between the revisions of a subscription document."""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.sources.documents import select_keys, text_field, well_formed_object
from dockflow.sources.tables import documents


def differing_fields(before: str, after: str) -> Column:
    """Sorted names of the top-level fields whose JSON values differ between two objects.

    Numbers compare by value and the order of object members doesn't matter. Spark has
    no such comparison of JSON values, so pairs of texts go to Python in Arrow batches.
    """

    # Nested functions are shipped with the job, so executors don't need this package.
    def number(text: str) -> tuple:
        try:
            return (Decimal(text),)
        except InvalidOperation:
            return (text,)

    def fields(text: str) -> dict:
        return json.loads(text, parse_int=number, parse_float=number, strict=False)

    def differing(a: str, b: str) -> list[str]:
        old, new = fields(a), fields(b)
        names = sorted(k for k in old.keys() | new.keys() if old.get(k) != new.get(k))
        return [k.encode("utf-8", "replace").decode() for k in names]

    @F.pandas_udf("array<string>")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([differing(x, y) for x, y in zip(a, b)], dtype=object)

    return compare(before, after)


def revision_changes(docs: DataFrame) -> DataFrame:
    """Each revision that differs from the one before it, with the names of the changed fields.

    The revisions of a key are its distinct well-formed texts in order of
    ``updated_on_time``, then text. Only keys with several texts reach the comparison.
    """
    revisions = (
        docs.where(well_formed_object("document"))
        .select("document_id", "document")
        .distinct()
        .withColumn("updated", text_field("document", "updated_on_time"))
    )
    in_order = Window.partitionBy("document_id").orderBy(F.col("updated").asc_nulls_first(), "document")
    pairs = revisions.select(
        "document_id", F.row_number().over(in_order).alias("revision"), F.lag("document").over(in_order).alias("before"), "document"
    ).where(F.col("before").isNotNull())
    changed = pairs.select("document_id", "revision", differing_fields("before", "document").alias("changed_fields"))
    return changed.where(F.size("changed_fields") > 0)


def subscription_changes_between_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revision_changes(select_keys(documents(spark, tables_dir)))
