"""Predecessor of each row within its group, split across tasks for huge groups.

A window ``lag`` partitioned by the group puts a whole group in one task. Here
rows are range-partitioned on (group, order), so a group holding a large share
of all rows spans many tasks. Each task walks its sorted rows as Arrow batches
and takes the predecessor from the row before; the first row of each task then
takes it from the last row of the preceding non-empty task, a table of one row
per partition (bounded by the partition count, so it is broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from dockflow.session import checkpoint_root

PID = "_partition"
HEAD = "_head"
TAIL = "_tail"


def _predecessors(group: Sequence[str], carry: Sequence[str], prefix: str, out_schema: pa.Schema):
    """Per task: predecessor columns within the task, and head/tail markers.

    One batch is held back so that the task's last row can be marked as its
    tail. The returned function refers only to its closure and to pyarrow, so
    it is shipped to executors by value and needs no copy of this package there.
    """
    wanted = list(dict.fromkeys([*group, *carry]))
    group = list(group)
    head_name, tail_name = HEAD, TAIL

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        def same_group(cols, prev, n):
            same = pa.array([True] * n)
            for g in group:
                a, b = cols[g], prev[g]
                both_null = pc.and_(pc.is_null(a), pc.is_null(b))
                equal = pc.fill_null(pc.equal(a, b), False)
                same = pc.and_(same, pc.or_(equal, both_null))
            return same

        def mark_tail(batch):
            n = batch.num_rows
            cols = [batch.column(i) for i in range(batch.num_columns - 1)]
            return pa.RecordBatch.from_arrays(cols + [pa.array([False] * (n - 1) + [True])], schema=out_schema)

        last = None
        head = True
        held = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            cols = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            prev = {}
            for c in wanted:
                arr = cols[c]
                first = pa.array([None if last is None else last[c]], type=arr.type)
                prev[c] = pa.concat_arrays([first, arr.slice(0, n - 1)])
            same = same_group(cols, prev, n)
            if last is None:
                same = pa.concat_arrays([pa.array([False]), same.slice(1)])
            out = dict(cols)
            for c in wanted:
                out[prefix + c] = pc.if_else(same, prev[c], pa.nulls(n, type=cols[c].type))
            out[head_name] = pa.array([head] + [False] * (n - 1))
            out[tail_name] = pa.array([False] * n)
            last = {c: cols[c][n - 1].as_py() for c in wanted}
            head = False
            if held is not None:
                yield held
            held = pa.RecordBatch.from_arrays([out[f.name] for f in out_schema], schema=out_schema)
        if held is not None:
            yield mark_tail(held)

    return run


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    carry: Sequence[str],
    prefix: str = "prev_",
    num_partitions: int | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each group and carried column: the value on the
    previous row of the same group in ``order`` (NULL on a group's first row).

    ``order`` must make rows of a group totally ordered (include a unique
    tie-breaker), so the result does not depend on how rows were split. The
    marked rows are checkpointed once, so heads and tails see one partition
    numbering and a lost executor does not recompute a different split. With
    ``keep``, only these columns are written and returned besides the group, the
    carried columns and their previous values.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys).withColumn(PID, F.spark_partition_id())
    wanted = list(dict.fromkeys([*group, *carry]))

    prev_fields = [T.StructField(prefix + c, ordered.schema[c].dataType, True) for c in wanted]
    flags = [T.StructField(HEAD, T.BooleanType(), False), T.StructField(TAIL, T.BooleanType(), False)]
    out_struct = T.StructType(ordered.schema.fields + prev_fields + flags)
    marked = ordered.mapInArrow(_predecessors(group, carry, prefix, to_arrow_schema(out_struct)), out_struct)
    kept = ordered.columns if keep is None else list(dict.fromkeys([*wanted, *keep, PID]))
    rows = marked.select(*kept, *[prefix + c for c in wanted], HEAD, TAIL).checkpoint(eager=True)

    by_partition = Window.orderBy(PID)
    tails = rows.where(F.col(TAIL)).select(PID, *wanted)
    before = tails.select(PID, *[F.lag(c).over(by_partition).alias(prefix + c) for c in wanted])

    heads = rows.where(F.col(HEAD)).drop(*[prefix + c for c in wanted]).join(F.broadcast(before), PID, "left")
    same = F.lit(True)
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(prefix + g))
    fixed = heads.select(
        *kept,
        *[F.when(same, F.col(prefix + c)).alias(prefix + c) for c in wanted],
        F.col(HEAD),
        F.col(TAIL),
    )
    result = rows.where(~F.col(HEAD)).unionByName(fixed)
    return result.drop(PID, HEAD, TAIL)
