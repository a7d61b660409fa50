"""Join helpers: dimension lookups with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is shipped to every task only when it has at most this many rows and bytes of values.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 << 20


def is_small(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows and ``max_bytes`` bytes, its values written as JSON.

    Reads at most ``max_rows + 1`` rows.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in dim.columns])
    sizes = dim.limit(max_rows + 1).select(F.octet_length(F.to_json(row)).cast("long").alias("size"))
    rows, size = sizes.agg(F.count(F.lit(1)), F.sum("size")).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def checked_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, small: bool | None = None) -> DataFrame:
    """Mark ``dim`` for broadcast if it is small in rows and bytes.

    The check stops at ``max_rows + 1`` rows, so it is cheap even when
    the dimension turns out large; a large one is left to the planner, which
    then shuffles both sides (sort-merge join, adaptive skew splitting). Pass
    ``small`` when the same source was already checked.
    """
    if small is None:
        small = is_small(dim, max_rows)
    return F.broadcast(dim) if small else dim
