"""Language-model scores against counting by hand, on texts made up for the tests."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.llm import suffix_tree_model
from dockflow.llm.suffix_tree_model import score_texts

DRAW = np.random.default_rng(2)
WORDS = [f"w{i}" for i in range(60)]


def dependent_text(n: int) -> str:
    """Mostly, two words decide the next one."""
    text = [int(i) for i in DRAW.integers(0, 60, 2)]
    while len(text) < n:
        text.append((7 * text[-1] + 3 * text[-2]) % 12 if DRAW.random() < 0.8 else int(DRAW.integers(0, 60)))
    return " ".join(WORDS[i] for i in text)


ROWS = [(i, dependent_text(int(DRAW.integers(5, 80))), i % 7 == 2, "x") for i in range(700)]
ROWS += [(700, None, False, "x"), (701, "", True, "x"), (702, " \n ", None, "x"), (703, "never seen W1", True, "x"), (None, "w1 w2", False, "x"), (1, ROWS[1][1], False, "x")]
SCHEMA = "doc_id long, text string, held boolean, score string"


def tokens(text: str | None) -> list[str]:
    return [*(text or "").lower().split(), "\n"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def plain_scores() -> list[tuple]:
    """The same tree from plain dictionaries."""
    m = suffix_tree_model
    grams = [Counter(), Counter(), Counter()]
    trained = [tokens(t) for _, t, held, _ in ROWS if not held]
    for text in trained:
        for n in range(3):
            grams[n].update(zip(*(text[i:] for i in range(n + 1))))
    whole, known = sum(grams[0].values()), len(grams[0])

    def tested(length: int, suffix) -> dict:
        gains = {}
        for text in trained:
            for i in range(length, len(text)):
                context, count = tuple(text[i - length : i]), grams[length - 1][tuple(text[i - length : i])]
                if count >= m.LEAST_COUNT:
                    ratio = (grams[length][(*context, text[i])] - 1) / max(count - 1, 1) / suffix(text, i)
                    gains[context] = gains.get(context, 0) + np.log(1 - m.WEIGHTS + m.WEIGHTS * ratio)
        return {c: m.WEIGHTS[g.argmax()] for c, g in gains.items() if g.max() >= m.LEAST_GAIN}

    def chance(length: int, text: list[str], i: int) -> float:
        if not length:
            return (grams[0][(text[i],)] + 1) / (whole + known + 1)
        shorter, context = chance(length - 1, text, i), tuple(text[max(0, i - length) : i])
        weight = kept[length].get(context, 0) if i >= length else 0
        return (1 - weight) * shorter + weight * grams[length][(*context, text[i])] / max(grams[length - 1][context], 1)

    kept = {1: tested(1, lambda t, i: chance(0, t, i))}
    kept[2] = tested(2, lambda t, i: chance(1, t, i))
    assert kept[1] and kept[2]
    for context in list(kept[2])[:5]:
        # All known words, and one unknown for the rest, share a probability of one.
        assert sum(chance(2, [*context, w], 2) for w in [*(g for g, in grams[0]), "unknown"]) == pytest.approx(1)
    result = []
    for doc, text, held, _ in ROWS:
        own = tokens(text)
        logs = [sum(math.log10(chance(n, own, i)) for i in range(len(own))) for n in (0, 2)]
        result.append((doc, bool(held), len(own), sum((t,) in grams[0] for t in own), whole, *logs))
    return result


@pytest.mark.parametrize("block_bytes, bucket_keys", [(4 << 20, 1 << 20), (9000, 3000)])
def test_scores(rows, monkeypatch, block_bytes, bucket_keys):
    monkeypatch.setattr(suffix_tree_model, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(suffix_tree_model, "BUCKET_KEYS", bucket_keys)
    found = sorted(map(tuple, score_texts(rows, F.col("held")).collect()), key=str)
    expected = sorted(plain_scores(), key=str)
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    for a, b in zip(found, expected):
        assert a[5:] == pytest.approx(b[5:], rel=1e-6)
    held = [r for r in found if r[1]]
    assert sum(r[6] for r in held) > 0.8 * sum(r[5] for r in held)


def test_no_texts(rows):
    assert score_texts(rows.where("false"), F.col("held")).count() == 0
