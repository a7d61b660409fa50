"""Repair the turn structure of conversations at the least cost.

A repaired conversation may open with a system turn, then user and assistant alternate,
the assistant last. Each turn is kept, given another role or deleted, and empty turns may
be inserted. What has been repaired so far is in one of four states, by its last role, so
a run of turns is described by a table of costs from state to state.

The cheapest edits are found by Hirschberg's divide and conquer: cost vectors from the
start and from the end meet in the middle, the best crossing fixes a state there, and both
halves are solved alike. The first cuts are between stretches of a conversation that lie
in different tasks, so a conversation of any length is spread out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from dockflow.session import checkpoint_root

BLANKS = " \t\n\x0b\f\r"
#: Roles by initial; what has been repaired so far is in the state of its last role, or 0.
INITIALS = "sua"
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {EMPTY: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
CLEAN, TRUNCATED, DUPLICATE, BLANK = range(4)
INSERT, REROLE, DELETE, LEFT_TRUNCATED = 3, 3, 4, 3

#: The cheapest way from one state to another: its cost, and what orders ways of equal cost.
Table = dict[int, dict[int, tuple[int, object]]]


def _next_role(state: int) -> int:
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def turn_table(kind: str) -> Table:
    """Edits that take in one turn. ``kind`` is a letter for its role and fault."""
    role, fault = divmod(ord(kind) - ord("A"), 4)
    table: Table = {}
    for start in range(4):
        ways: dict[int, tuple[int, str]] = {}
        state = start
        # A third insertion would only lead back to a state that was left.
        for inserted in range(3):
            edits = [(state, DELETE, "D")]
            if fault in (CLEAN, TRUNCATED):
                left = LEFT_TRUNCATED * (fault == TRUNCATED)
                edits.append((_next_role(state), REROLE + left, "R"))
                if role in FOLLOWS[state]:
                    edits.append((role, left, "K"))
            for end, cost, letter in edits:
                way = (INSERT * inserted + cost, "I" * inserted + letter)
                ways[end] = min(ways.get(end, way), way)
            state = _next_role(state)
        table[start] = ways
    return table


#: Insertions that complete a conversation after its last turn.
CLOSING: Table = {EMPTY: {EMPTY: (0, "")}, SYSTEM: {EMPTY: (2 * INSERT, "II")}, USER: {EMPTY: (INSERT, "I")}, ASSISTANT: {EMPTY: (0, "")}}


def _forward(tables: Sequence[Table], start: int) -> dict[int, tuple[int, int]]:
    """Cost of the cheapest edits to each state, and the rank of their letters among the states."""
    reached = {start: (0, 0)}
    for table in tables:
        best: dict[int, tuple] = {}
        for state, (cost, rank) in reached.items():
            for end, (more, order) in table[state].items():
                way = (cost + more, rank, order)
                best[end] = min(best.get(end, way), way)
        # Edits to different states differ before either ends, so ranks carry on their order.
        ranks = {way: i for i, way in enumerate(sorted(w[1:] for w in best.values()))}
        reached = {end: (way[0], ranks[way[1:]]) for end, way in best.items()}
    return reached


def _backward(tables: Sequence[Table], end: int) -> dict[int, int]:
    left = {end: 0}
    for table in reversed(tables):
        left = {s: min(c + left[e] for e, (c, _) in ways.items() if e in left) for s, ways in table.items() if left.keys() & ways.keys()}
    return left


def cheapest_states(tables: Sequence[Table], start: int, end: int) -> list[int]:
    """The state after each table on the cheapest way, of equal ones that with the least letters."""
    if len(tables) < 2:
        return [end] * len(tables)
    middle = len(tables) // 2
    before, after = _forward(tables[:middle], start), _backward(tables[middle:], end)
    crossing = min((cost + after[s], rank, s) for s, (cost, rank) in before.items() if s in after)[2]
    return cheapest_states(tables[:middle], start, crossing) + cheapest_states(tables[middle:], crossing, end)


def stretch_table(kinds: str) -> Table:
    """The table of a whole run of turns."""
    tables = [turn_table(k) for k in kinds]
    return {start: _forward(tables, start) for start in range(4)}


def stretch_edits(kinds: str, start: int, end: int) -> list[tuple[str, str]]:
    """Per turn the letters of its edits and the initials of the roles they give (``-`` for none)."""
    tables, state, found = [turn_table(k) for k in kinds], start, []
    for table, after in zip(tables, cheapest_states(tables, start, end)):
        letters, roles, role = table[state][after][1], "", state
        for letter in letters:
            role = after if letter == "K" else role if letter == "D" else _next_role(role)
            roles += "-" if letter == "D" else INITIALS[role - 1]
        found.append((letters, roles))
        state = after
    return found


#: Most conversations are short and many have the same kinds of turns; up to this length results are remembered.
SHORT = 64


@lru_cache(1 << 14)
def _short_table(kinds: str) -> Table:
    return stretch_table(kinds)


@lru_cache(1 << 14)
def _short_edits(kinds: str, start: int, end: int) -> list[tuple[str, str]]:
    return stretch_edits(kinds, start, end)


def _illegal_pairs(kinds: str) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    roles = [(ord(k) - ord("A")) // 4 for k in kinds]
    return sum(a == EMPTY or b not in FOLLOWS[a] for a, b in pairwise(roles))


def _struct(**fields) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields.items()])


@F.arrow_udf(_struct(ways=ArrayType(ArrayType(LongType())), illegal=LongType()))
def _described(kinds: pa.Array) -> pa.Array:
    rows = []
    for k in kinds.to_pylist():
        table = (_short_table if len(k) <= SHORT else stretch_table)(k)
        rows.append({"ways": [[s, e, *way] for s, ways in table.items() for e, way in ways.items()], "illegal": _illegal_pairs(k)})
    return pa.array(rows, pa.struct({"ways": pa.list_(pa.list_(pa.int64())), "illegal": pa.int64()}))


@F.arrow_udf(_struct(cost=LongType(), seams=LongType(), states=ArrayType(IntegerType())))
def _crossed(stretches: pa.Array, edges: pa.Array) -> pa.Array:
    """A conversation's cost, its illegal neighbours in different stretches, and the states around each stretch."""
    rows = []
    for conversation, outer in zip(stretches.to_pylist(), edges.to_pylist()):
        tables: list[Table] = []
        for ways in conversation:
            tables.append({s: {} for s in range(4)})
            for start, end, cost, rank in ways:
                tables[-1][start][end] = (cost, rank)
        tables.append(CLOSING)
        rows.append(
            {
                "cost": _forward(tables, EMPTY)[EMPTY][0],
                "seams": sum(_illegal_pairs(a[-1] + b[0]) for a, b in pairwise(outer)),
                "states": [EMPTY, *cheapest_states(tables, EMPTY, EMPTY)[:-1]],
            }
        )
    return pa.array(rows, pa.struct({"cost": pa.int64(), "seams": pa.int64(), "states": pa.list_(pa.int32())}))


@F.arrow_udf(ArrayType(_struct(letters=StringType(), roles=StringType())))
def _edited(kinds: pa.Array, starts: pa.Array, ends: pa.Array, last: pa.Array) -> pa.Array:
    rows = []
    for k, start, end, closes in zip(kinds.to_pylist(), starts.to_pylist(), ends.to_pylist(), last.to_pylist()):
        found = list((_short_edits if len(k) <= SHORT else stretch_edits)(k, start, end))
        if closes:
            closing = CLOSING[end][EMPTY][1]
            found[-1] = (found[-1][0] + closing, found[-1][1] + "ua"[2 - len(closing) :])
        rows.append([{"letters": letters, "roles": roles} for letters, roles in found])
    return pa.array(rows, pa.list_(pa.struct({"letters": pa.string(), "roles": pa.string()})))


def _in_order(values: Column) -> Column:
    """The second field of collected pairs, by the first."""
    return F.transform(F.array_sort(values), lambda v: v["value"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of all conversations and repair them.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    Turns are taken by ``turn``, nulls first, then by role and a hash of the text. A null
    role or text counts as empty, and rows without a ``conv_id`` are one conversation. A
    turn is *blank*, or a *duplicate* of an earlier one with its role and text, and must be
    deleted; or *truncated*, if its last character isn't ``.``, ``!`` or ``?``.

    Returns a report and the repaired turns. The report has one row per conversation:
    ``gaps`` in the turn numbers; the numbers of ``blank``, ``duplicate`` and ``truncated``
    turns and of ``illegal`` neighbours; and the ``cost`` and ``audit`` of the repair: Keep,
    Rerole, Delete and Insert in order, of equal costs the least in code points. The turns
    have ``conv_id``, ``place`` and ``part`` (their order), ``edit``, ``role`` and ``text``.
    An empty table gives two empty ones.
    """
    checkpoint_root(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    kept = F.rtrim(text, F.lit(BLANKS))
    identity = [F.xxhash64(F.lit(seed), "conv_id", role, text).alias(name) for seed, name in ((0, "one"), (1, "two"))]
    code = F.array_position(F.array(*[F.lit(i) for i in INITIALS]), F.left(role, F.lit(1)))
    ordered = (
        turns.select(
            "conv_id", "turn", role.alias("role"), *identity, code.cast("int").alias("code"),
            (kept == "").alias("blank"), F.right(kept, F.lit(1)).isin(".", "!", "?").alias("complete"),
        )
        .repartitionByRange("conv_id", "turn", "role", "one", "two")
        .sortWithinPartitions("conv_id", "turn", "role", "one", "two")
        .withColumn("place", F.monotonically_increasing_id())
        .checkpoint()
    )
    firsts = ordered.groupBy("one", "two").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("first").isNull(), DUPLICATE).when(F.col("complete"), CLEAN).otherwise(TRUNCATED)
    marked = ordered.join(firsts, "place", "left").withColumn("fault", fault)
    letter = F.char(F.lit(ord("A")) + 4 * F.col("code") + F.col("fault"))
    counted = [F.count_if(F.col("fault") == f) for f in (BLANK, DUPLICATE, TRUNCATED)]
    # One string per conversation and task, of one letter per turn.
    stretches = (
        marked.groupBy("conv_id", F.shiftright("place", 33).alias("task"))
        .agg(
            F.min("place").alias("at"),
            F.array_join(_in_order(F.collect_list(F.struct("place", letter.alias("value")))), "").alias("kinds"),
            *[c.alias(n) for c, n in zip(counted, ("blank", "duplicate", "truncated"))],
        )
        .withColumn("described", _described("kinds"))
        .checkpoint()
    )
    edge = F.concat(F.left("kinds", F.lit(1)), F.right("kinds", F.lit(1)))
    whole = stretches.groupBy("conv_id").agg(
        *[F.sum(n).alias(n) for n in ("blank", "duplicate", "truncated")],
        F.sum("described.illegal").alias("illegal"),
        F.array_sort(F.collect_list("at")).alias("at"),
        _in_order(F.collect_list(F.struct("at", edge.alias("value")))).alias("edges"),
        _in_order(F.collect_list(F.struct("at", F.col("described.ways").alias("value")))).alias("ways"),
    )
    crossed = whole.withColumn("crossed", _crossed("ways", "edges")).checkpoint()
    bounds = crossed.select(F.posexplode("at").alias("i", "at"), "crossed.states").select(
        "at", F.get("states", F.col("i")).alias("start"), F.get("states", F.col("i") + 1).alias("end"), (F.col("i") + 2 == F.size("states")).alias("last")
    )
    edited = stretches.join(bounds, "at").select("conv_id", "at", _edited("kinds", "start", "end", "last").alias("edits")).checkpoint()
    audits = edited.groupBy(F.col("conv_id").alias("__conv")).agg(
        F.array_join(_in_order(F.collect_list(F.struct("at", F.array_join("edits.letters", "").alias("value")))), "").alias("audit")
    )
    gaps = ordered.groupBy(F.col("conv_id").alias("__id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    report = (
        crossed.join(audits, F.col("conv_id").eqNullSafe(F.col("__conv")))
        .join(gaps, F.col("conv_id").eqNullSafe(F.col("__id")))
        .select(
            "conv_id", "gaps", "blank", "duplicate", "truncated",
            (F.col("illegal") + F.col("crossed.seams")).alias("illegal"),
            F.col("crossed.cost").alias("cost"), "audit",
        )
    )
    return report, _repaired_turns(turns.select("conv_id", role.alias("role"), text.alias("text"), *identity), ordered, edited)


def _repaired_turns(texts: DataFrame, ordered: DataFrame, edited: DataFrame) -> DataFrame:
    """The turns that remain or are inserted, with their texts."""
    edits = edited.select("conv_id", "at", F.posexplode("edits").alias("i", "edits")).select(
        "conv_id", (F.col("at") + F.col("i")).alias("place"), F.posexplode(F.split("edits.letters", "")).alias("part", "edit"), "edits.roles"
    )
    named = F.create_map(*[F.lit(x) for x in ("u", "user", "a", "assistant")])
    remaining = edits.where("edit <> 'D'").withColumn("given", named[F.substring("roles", F.col("part") + 1, F.lit(1))])
    # Of equal turns only the first remains, so one text stands for all of them.
    held = remaining.where("edit <> 'I'").join(ordered.select("place", "one", "two"), "place")
    distinct = texts.groupBy("one", "two").agg(F.any_value("role").alias("role"), F.any_value("text").alias("text"))
    kept = held.join(distinct, ["one", "two"]).withColumn("role", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("given")))
    columns = ("conv_id", "place", "part", "edit", "role", "text")
    inserted = remaining.where("edit = 'I'").select(*columns[:4], F.col("given").alias("role"), F.lit("").alias("text"))
    return kept.select(*columns).unionByName(inserted)


def conversation_fingerprints(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, in order.

    A conversation streams through one hash, so only a batch of its turns is in memory.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or conv_id != open_id:
                    if digest is not None:
                        done.append((open_id, digest.hexdigest()))
                    open_id, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            kind = batch.schema.field(0).type
            yield _pairs(done, kind)
        if digest is not None:
            yield _pairs([(open_id, digest.hexdigest())], kind)

    def _pairs(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])

    schema = _struct(conv_id=turns.schema["conv_id"].dataType, sha256=StringType())
    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    return lines.select("conv_id", F.concat("role", F.lit(":"), "text")).mapInArrow(digests, schema)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The report of all conversations with ``repaired_sha256``, by which repaired texts can be compared."""
    report, repaired = repair_conversations(turns)
    prints = conversation_fingerprints(repaired).withColumnRenamed("conv_id", "__conv")
    return report.join(prints, F.col("conv_id").eqNullSafe(F.col("__conv")), "left").select(
        *report.columns, F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    )
