"""Ranked lexical search of all documents with MaxScore and bounds on pairs of terms.

A document's score adds up the impacts of the terms it shares with a query. Documents are
indexed in blocks. Per block, the terms of each query are paired, and the intersection of
two terms' lists gives the largest impact that both have together in one document. That
is often far below the sum of both maxima, so more pairs can be left aside: documents that
hold only those can't reach the results found so far and are never scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.tokens import release_memory
from dockflow.llm.words import pack_numbers, text_blocks, unpack_numbers, word_hashes
from dockflow.session import work_path
from dockflow.sources.tables import read_table

BLOCK_BYTES = 4 << 20
QUERIES_AT_ONCE = 5_000
INDEX_SCHEMA = "documents long, words long, ids binary, lengths binary, terms binary, places binary, counts binary"
#: Letters and digits of ASCII, and every byte of other characters.
IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class Queries:
    """Sorted term hashes, and per query its id and the places of its terms among them."""

    names: list
    terms: np.ndarray
    held: list[np.ndarray]


def read_queries(rows: pa.Table) -> Queries:
    """Queries by id; rows that share an id are one query with the terms of all."""
    found: dict = {}
    for name, text in zip(rows.column(0).to_pylist(), rows.column(1).combine_chunks()):
        found.setdefault(name, []).append(word_hashes(pa.array([text.as_py()], pa.string()), IN_TERM)[0])
    sets = [np.unique(np.concatenate(parts)) for parts in found.values()]
    terms = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]))
    return Queries(list(found), terms, [np.searchsorted(terms, s) for s in sets])


def index_documents(docs: DataFrame, terms: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of the given terms, one row per block of documents; nothing is shuffled."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, 1, BLOCK_BYTES):
                hashes, lengths = word_hashes(block.column(1), IN_TERM)
                at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
                met = np.flatnonzero(terms[at] == hashes) if len(terms) else np.empty(0, np.int64)
                place = np.repeat(np.arange(len(lengths)), lengths)[met]
                posting, counts = np.unique(at[met] * len(lengths) + place, return_counts=True)
                ids = block.column(0).fill_null(-1).to_numpy(zero_copy_only=False)
                arrays = (ids, lengths, posting // len(lengths), posting % len(lengths), counts)
                row = [int((lengths > 0).sum()), int(lengths.sum()), *(pack_numbers(a.astype(np.int64)) for a in arrays)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], pa.int64() if i < 2 else pa.binary()) for i, v in enumerate(row)], names
                )
            release_memory()

    names = [part.split()[0] for part in INDEX_SCHEMA.split(", ")]
    return docs.where(F.col(id_col).isNotNull() | F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long"), F.col(text_col).cast("string")
    ).mapInArrow(indexed, INDEX_SCHEMA)


def term_frequencies(index: DataFrame, terms: int) -> np.ndarray:
    """The number of documents that hold each term."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            for blob in batch.column(0).to_pylist():
                total += np.bincount(unpack_numbers(blob), minlength=terms)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "documents"])

    sums = index.select("terms").mapInArrow(counted, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    result = np.zeros(terms, np.int64)
    for row in sums.toLocalIterator():
        result[row.term] = row.documents
    return result


class BlockSearch:
    """The impacts of one block of documents, and the joint maxima of the paired terms."""

    def __init__(self, size: int, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray, pairs: np.ndarray):
        self._size, self._places, self._impacts = size, places, impacts
        count = int(pairs.max()) + 1 if len(pairs) else 0
        self._starts = np.searchsorted(terms, np.arange(count + 1))
        self._most = np.zeros(count + 1, np.int64)
        np.maximum.at(self._most, terms, impacts)
        self._joint = self._joint_maxima(pairs)

    def _list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self._starts[term], self._starts[term + 1])
        return self._places[span], self._impacts[span]

    def _joint_maxima(self, pairs: np.ndarray) -> dict[tuple[int, int], int]:
        """The most that a document can get from either or both terms of a pair."""
        dense, found, held = np.zeros(self._size, np.int64), {}, -1
        for a, b in pairs.tolist():
            if a != held:
                dense[:] = 0
                places, impacts = self._list(a)
                dense[places], held = impacts, a
            places, impacts = self._list(b)
            both = int((dense[places] + impacts).max(initial=0))
            found[a, b] = max(both, int(self._most[a]))
        return found

    def best(self, pairs: list[tuple[int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents whose score may be ``least`` or more, with exact scores."""
        bounds = sorted((self._joint[p], p) for p in pairs)
        so_far, aside = 0, []
        while bounds and so_far + bounds[0][0] < least:
            so_far += bounds[0][0]
            aside.append((so_far, bounds.pop(0)[1]))
        scores = np.zeros(self._size, np.int64)
        for _, pair in bounds:
            for term in set(pair):
                places, impacts = self._list(term)
                scores[places] += impacts
        found = np.flatnonzero(scores)
        kept = scores[found]
        for bound, pair in reversed(aside):
            near = kept + bound >= least
            found, kept = found[near], kept[near]
            if not len(found):
                break
            for term in set(pair):
                places, impacts = self._list(term)
                if len(places):
                    at = np.minimum(np.searchsorted(places, found), len(places) - 1)
                    kept = kept + np.where(places[at] == found, impacts[at], 0)
        near = kept >= max(least, 1)
        return found[near], kept[near]


def term_pairs(terms: np.ndarray, frequencies: np.ndarray) -> list[tuple[int, int]]:
    """A query's terms in pairs, the most frequent first; an odd last one is paired with itself."""
    order = terms[np.lexsort((terms, -frequencies[terms]))].tolist()
    order += order[-1:] * (len(order) % 2)
    return [(min(p), max(p)) for p in zip(order[::2], order[1::2])]


def _search(index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The best documents of each task for every query: its number, document and score."""
    totals = index.agg(F.sum("documents"), F.sum("words")).first()
    documents, words = int(totals[0] or 0), int(totals[1] or 0)
    frequencies = term_frequencies(index, len(queries.terms))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in frequencies], np.int64)
    pairs = [term_pairs(t, frequencies) if len(t) else [] for t in queries.held]
    distinct = np.array(sorted({p for own in pairs for p in own}), np.int64).reshape(-1, 2)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in pairs]
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lengths, terms, places, counts = (unpack_numbers(batch.column(c)[row].as_py()) for c in range(5))
                if not len(terms):
                    continue
                share = 10 + 90 * lengths * documents // words
                impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * share[places]))
                block = BlockSearch(len(ids), terms, places, impacts, distinct)
                for number, own in enumerate(pairs):
                    known, scores = best[number]
                    found, new = block.best(own, int(scores[-1]) if len(scores) == top else 1)
                    known, scores = np.concatenate([known, ids[found]]), np.concatenate([scores, new])
                    order = np.lexsort((known, -scores))[:top]
                    best[number] = known[order], scores[order]
        rows = [(n, int(i), int(s)) for n, (ids, scores) in enumerate(best) for i, s in zip(ids, scores)]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["query", "doc_id", "score"])

    return index.select("ids", "lengths", "terms", "places", "counts").mapInArrow(searched, "query long, doc_id long, score long")


def search_documents(
    docs: DataFrame, queries: DataFrame, query_id: str = "item_id", query_text: str = "text", top: int = 10,
    queries_at_once: int = QUERIES_AT_ONCE,
) -> DataFrame:
    """The ``top`` documents for every query: ``query_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of all other characters, with only A-Z
    lower-cased. A term's weight falls with the share of documents that hold it, and its
    impact grows with its count against the document's length. Equal scores go by
    ``doc_id``; a score of 0 is no result. ``docs`` has ``doc_id`` (long, not negative) and
    ``text``; null and empty texts have no terms, and repeated rows are ranked each for
    itself. Queries that share an id are one query. Other columns are left out.

    Queries are searched in blocks of ``queries_at_once``, whose terms go to every task.
    """
    spark, results = docs.sparkSession, []
    rows = queries.select(F.col(query_id), F.col(query_text).cast("string"))
    blocks = max(1, math.ceil(rows.count() / queries_at_once))
    for block in range(blocks):
        some = read_queries(rows.where(F.pmod(F.xxhash64(F.col(query_id)), F.lit(blocks)) == block).toArrow())
        path = work_path(spark, "postings")
        index_documents(docs, some.terms).write.parquet(path)
        names = spark.createDataFrame(list(enumerate(some.names)), f"query long, {query_id} {rows.schema[0].dataType.simpleString()}")
        results.append(_search(spark.read.parquet(path), some, top).join(F.broadcast(names), "query").drop("query"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy(query_id).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(query_id, "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
