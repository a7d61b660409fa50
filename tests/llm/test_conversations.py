"""Conversation repair against a plain search, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

from dockflow.llm import conversations
from dockflow.llm.conversations import repair_conversations, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
BLANK = re.compile(r"[^\x20\x09-\x0D]")
#: (role initials so far end in, next initial): the repaired roles match (s?(ua)+)?
LEGAL = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def made_up_turns(seed: int, conversations: int = 60) -> list[tuple]:
    """Short conversations with all kinds of faults."""
    draw = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(draw.randint(1, 9)):
            text = draw.choice(["Yes.", "No!", f"Say {draw.random()}?", f"cut {draw.random()}", "", " \t", None, "Long. " * 300])
            row = (conv or None, draw.choice([turn, turn, turn, None, 2 * turn]), draw.choice(["user", "assistant", "user", "system", "tool", None]), text, "x")
            rows += [row] * draw.choice([1, 1, 1, 2])
    return rows


def plain_repair(rows: list[tuple]) -> tuple:
    """All ways kept side by side with their letters: the least cost, then the least letters."""
    seen, faults, ways = set(), [], {"": (0, "", ())}
    roles = [r[0][:1] for r in rows]
    for role, text in rows:
        shown = BLANK.findall(text)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        for _ in range(3):
            ways = with_insertion(ways)
        after = {}
        for end, (cost, audit, lines) in ways.items():
            steps = [(end, 4, "D", ())]
            if fault in ("", "truncated"):
                extra = 3 * (fault == "truncated")
                if (end, role[:1]) in LEGAL:
                    steps.append((role[:1], extra, "K", (f"{role}:{text}",)))
                for name in ("user", "assistant"):
                    if (end, name[0]) in LEGAL:
                        steps.append((name[0], 3 + extra, "R", (f"{name}:{text}",)))
            for to, more, letter, line in steps:
                way = (cost + more, audit + letter, lines + line)
                after[to] = min(after.get(to, way), way)
        ways = after
    for _ in range(3):
        ways = with_insertion(ways)
    cost, audit, lines = min(w for end, w in ways.items() if end in ("", "a"))
    illegal = sum(a + b not in ("su", "ua", "au") if a and b else True for a, b in zip(roles, roles[1:]))
    sha = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha


def with_insertion(ways: dict) -> dict:
    found = dict(ways)
    for end, (cost, audit, lines) in ways.items():
        for name in ("user", "assistant"):
            if (end, name[0]) in LEGAL:
                way = (cost + 3, audit + "I", (*lines, f"{name}:"))
                found[name[0]] = min(found.get(name[0], way), way)
    return found


def in_library_order(spark, rows: list[tuple]) -> dict:
    """The turns of each conversation; ties go by role and text hash."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, SCHEMA).na.fill("", ["role", "text"])
    hashed = df.withColumn("h", F.xxhash64(F.lit(0), "conv_id", "role", "text")).orderBy("conv_id", "turn", "role", "h").collect()
    return {k: list(g) for k, g in groupby(hashed, key=lambda r: r.conv_id)}


def test_repairs_match_a_plain_search(spark):
    rows = made_up_turns(3)
    expected = in_library_order(spark, rows)
    found = repaired_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.conv_id for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        turns = expected[r.conv_id]
        numbers = {t.turn for t in turns} - {None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256) == plain_repair([(t.role, t.text) for t in turns])


def test_long_conversation_is_spread_over_tasks(spark):
    draw = random.Random(8)
    rows = [(7, i, draw.choice(["user", "assistant", "system"]), draw.choice([f"Turn {i}.", f"turn {i}", "Again."]), "") for i in range(3000)]
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        report, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA))
        found = report.collect()[0]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert turns.selectExpr("shiftright(place, 33) as task").distinct().count() > 1
    expected = plain_repair([(r[2], r[3]) for r in rows])
    assert (found.blank, found.duplicate, found.truncated, found.illegal, found.cost, found.audit) == expected[:-1]
    assert conversations.conversation_fingerprints(turns).collect()[0].sha256 == expected[-1]


def test_no_conversations(spark):
    assert repaired_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
