"""Lexical search against scoring every document, on texts made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dockflow.llm import lexical_search, words
from dockflow.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DRAW = np.random.default_rng(4)
VOCABULARY = [*"the of to and in".split() * 20, *(f"w{i}" for i in range(300)), "Été", "ÉTÉ", "漢字"]


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up(n: int) -> str:
    return DRAW.choice([" ", ", ", "\n", "_"]).join(DRAW.choice(VOCABULARY, n))


DOCS = [(i, made_up(int(DRAW.integers(1, 60))), "x") for i in range(900)]
DOCS += [(i, DOCS[7][1], "x") for i in range(900, 960)] + [(960, None, "x"), (961, "", None), (962, "--- ...", "x"), (963, made_up(20_000), "x"), (964, "x" * 300_000 + " w1", "x"), (5, DOCS[5][1], "x")]
ITEMS = [(i, made_up(12)) for i in range(25)] + [(25, None), (26, "nothingofthekind"), (27, DOCS[7][1]), (27, "w1 w2"), (28, "X" * 300_000)]


def plain_search() -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t, _ in DOCS]
    held = Counter(t for _, c in counts for t in c)
    some, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    result = []
    for item in sorted({i for i, _ in ITEMS}):
        wanted = {t for i, text in ITEMS if i == item for t in terms(text)}
        scores = []
        for doc, count in counts:
            m = 10 + 90 * sum(count.values()) * some // total
            score = sum(
                math.floor(1000 * math.log((2 * some + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                for t in wanted if count[t]
            )
            scores.append((-score, doc))
        result += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:10], 1) if s]
    return result


@pytest.mark.parametrize("block_bytes, at_once", [(4 << 20, 5000), (3000, 9)])
def test_best_documents(spark, monkeypatch, block_bytes, at_once):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, score string").repartition(3)
    found = search_documents(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), queries_at_once=at_once)
    assert sorted(map(tuple, found.collect())) == plain_search()


def test_no_documents_or_queries(spark):
    docs, items = spark.createDataFrame(DOCS[:3], "doc_id long, text string, score string"), spark.createDataFrame(ITEMS[:2], "item_id long, text string")
    assert search_documents(docs.where("false"), items).count() == 0
    assert search_documents(docs, items.where("false")).count() == 0


def test_pairs_leave_documents_aside():
    """With a threshold between the joint maximum and the sum of both maxima, nothing is scored."""
    block = lexical_search.BlockSearch(3, np.array([0, 0, 1]), np.array([0, 1, 2]), np.array([50, 10, 60]), np.array([[0, 1]]))
    assert len(block.best([(0, 1)], 70)[0]) == 0 and block._joint == {(0, 1): 60}
    assert block.best([(0, 1)], 50)[0].tolist() == [0, 2]


def test_word_hashes():
    inside = np.array([b > 32 for b in range(256)])
    texts = ["a b  Ab", None, "", "ab " + "z" * 700_000 + " b", " "]
    hashes, counts = words.word_hashes(pa.array(texts), inside)
    assert counts.tolist() == [3, 0, 0, 3, 0]
    assert hashes[1] == hashes[5] and hashes[2] == hashes[3] and len(set(hashes.tolist())) == 4
    numbers = np.array([3, -1, 2**40])
    assert words.unpack_numbers(words.pack_numbers(numbers)).tolist() == numbers.tolist()
