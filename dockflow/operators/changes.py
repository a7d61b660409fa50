"""Changed-row detection between two snapshots of a keyed table.

Rows of the old and new snapshot that share a key are paired (every old row
with every new row for a repeated key) and kept when their tracked tuples
differ, NULL equal only to NULL. Keys present in one snapshot only are not
reported. The tuples are compared directly; the MD5 fingerprints of both sides
are computed only for the rows that changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import differs, fingerprint

TRACKED = ("trip_id", "start_date", "duration", "start_station")
HISTORY_COLUMNS = (
    "trip_id",
    "start_date_new",
    "duration_new",
    "start_station_new",
    "record_date",
    "flag",
    "hash_key",
    "hash_key_new",
)


def first_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """The ``limit`` rows of smallest key (a top-k; ties at the cut are arbitrary)."""
    return df.orderBy(F.col(key).asc()).limit(limit)


def changed_rows(
    old: DataFrame,
    new: DataFrame,
    key: str = "trip_id",
    tracked: Sequence[str] = TRACKED,
    limit: int | None = None,
) -> DataFrame:
    """Pairs of old and new rows with equal key and differing tracked tuples.

    Returns the key, each tracked column of the new row suffixed ``_new``, and
    ``hash_key`` / ``hash_key_new`` fingerprints of the old and new tuple.
    """
    others = [c for c in tracked if c != key]
    o = old.select(*tracked)
    n = new.select(*tracked)
    if limit is not None:
        o = first_rows(o, key, limit)
        n = first_rows(n, key, limit)
    n = n.select(F.col(key).alias("_key_new"), *[F.col(c).alias(f"{c}_new") for c in others])
    joined = o.join(n, o[key] == n["_key_new"], "inner")
    change = F.lit(False)
    for c in others:
        change = change | differs(F.col(c), F.col(f"{c}_new"))
    changed = joined.where(change)
    old_tuple = [(c, F.col(c)) for c in tracked]
    new_tuple = [(c, F.col("_key_new") if c == key else F.col(f"{c}_new")) for c in tracked]
    return changed.select(
        F.col(key),
        *[F.col(f"{c}_new") for c in others],
        fingerprint(old_tuple).alias("hash_key"),
        fingerprint(new_tuple).alias("hash_key_new"),
    )


def stamp(changes: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Add ``record_date`` (as_of, default the run date, as yyyy-MM-dd) and flag '1'."""
    if as_of is None:
        record_date = F.current_date().cast("string")
    else:
        text = as_of.isoformat() if isinstance(as_of, dt.date) else str(as_of)
        record_date = F.lit(dt.date.fromisoformat(text).isoformat())
    return changes.withColumn("record_date", record_date).withColumn("flag", F.lit("1"))


def change_history(old: DataFrame, new: DataFrame, as_of=None, limit: int | None = None) -> DataFrame:
    """Dated change history rows of the trip snapshots, in the history layout."""
    return stamp(changed_rows(old, new, limit=limit), as_of).select(*HISTORY_COLUMNS)
