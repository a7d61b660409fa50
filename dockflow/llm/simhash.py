"""SimHash near-duplicates, searched with BK-trees.

Two 64-bit fingerprints that differ in at most two bits agree on all but two of any
equal blocks, so fingerprints meet in buckets that share all but two blocks. Each
bucket is a BK-tree, whose children are keyed by their Hamming distance to the parent;
a search follows only edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.tokens import release_memory
from dockflow.operators.graph import component_roots
from dockflow.session import checkpoint_root
from dockflow.sources.tables import read_table

SEED = 42
BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_LIMIT = 1024
HASHES_AT_ONCE = 1 << 17
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is set if over half of the text's word shingles have it set in their hash."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1]
    ends = ends[width - 1 :]
    total = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        spans = zip(starts[at : at + HASHES_AT_ONCE].tolist(), ends[at : at + HASHES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit number; zero for null texts and texts without words."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        release_memory()
        prints = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return hashed(text)


def link_bucket(values: list[int], radius: int = MAX_DISTANCE) -> Iterator[tuple[int, int]]:
    """Spanning links of the groups that arise by joining values within the radius."""
    parent = {v: v for v in values}

    def root(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    tree: tuple[int, dict] = (values[0], {})
    for value in values[1:]:
        waiting = [tree]
        while waiting:
            other, children = waiting.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius and (a := root(value)) != (b := root(other)):
                parent[max(a, b)] = min(a, b)
            waiting += [child for d, child in children.items() if distance - radius <= d <= distance + radius]
        other, children = tree
        while (distance := (value ^ other).bit_count()) in children:
            other, children = children[distance]
        if distance:
            children[distance] = (value, {})
    return ((v, root(v)) for v in values if root(v) != v)


def _bucket_links(prints: DataFrame, blocks: int, limit: int) -> DataFrame:
    """Links between fingerprints that agree on all but two of ``blocks`` blocks.

    A bucket of over ``limit`` members is not searched: its members come back with
    a null ``other``.
    """
    width = BITS // blocks
    block = [((1 << width) - 1) << (i * width) for i in range(blocks)]
    masks = [((1 << BITS) - 1) ^ block[a] ^ block[b] for a, b in combinations(range(blocks), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("rest")) for i, m in enumerate(signed)]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(pairs: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["print", "other"]
            )

        def groups(table: np.ndarray, whole: bool) -> tuple[list, np.ndarray]:
            """Links of all groups that are complete, and the rows of the last one if it may go on."""
            change = (table[1:, :2] != table[:-1, :2]).any(axis=1)
            edges = np.concatenate([[0], np.flatnonzero(change) + 1, [len(table)]])
            last = edges[-1] if whole else edges[-2]
            pairs = []
            for at in np.flatnonzero(np.diff(edges) > 1):
                if edges[at] >= last:
                    break
                values = table[edges[at] : edges[at + 1], 2]
                if len(values) > limit:
                    pairs += [(v, None) for v in values.tolist()]
                else:
                    links = np.array(list(link_bucket(values.view(np.uint64).tolist())), np.uint64).reshape(-1, 2)
                    pairs += links.view(np.int64).tolist()
            return pairs, table[last:]

        rest, overfull = np.empty((0, 3), np.int64), None
        for batch in batches:
            table = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1).astype(np.int64)
            pairs = []
            if overfull is not None:
                same = int((table[:, :2] == overfull).all(axis=1).sum())
                pairs, table = [(v, None) for v in table[:same, 2].tolist()], table[same:]
            if len(table):
                overfull = None
                more, rest = groups(np.concatenate([rest, table]), whole=False)
                pairs += more
                if len(rest) > limit:
                    pairs += [(v, None) for v in rest[:, 2].tolist()]
                    overfull, rest = rest[0, :2], rest[:0]
            yield found(pairs)
        if len(rest):
            yield found(groups(rest, whole=True)[0])

    return (
        prints.select("print", keys.alias("key"))
        .select("key.mask", "key.rest", "print")
        .repartition("mask", "rest")
        .sortWithinPartitions("mask", "rest")
        .mapInArrow(search, "print long, other long")
    )


def similar_groups(documents: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Map each distinct ``print`` of the documents to the smallest id of its group.

    Groups join documents by links of at most two differing bits, directly or through
    others. Copies of a fingerprint are one node, so they cost nothing more. Buckets
    that are too large for one tree are searched again with finer blocks, which leave
    at most 256 fingerprints in a bucket: no link is lost.
    """
    checkpoint_root(documents.sparkSession)
    prints = documents.groupBy("print").agg(F.min(id_col).alias("first_id")).checkpoint()
    links = _bucket_links(prints, blocks=4, limit=BUCKET_LIMIT).checkpoint()
    overfull = links.where("other is null").select("print").distinct()
    if not overfull.isEmpty():
        links = links.union(_bucket_links(overfull, blocks=16, limit=BUCKET_LIMIT))
    roots = component_roots(links.where("other is not null"))
    placed = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return placed.join(groups, "root").select("print", "component_id")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """The id, ``text_hash``, ``print`` and ``component_id`` of every row of ``docs``.

    Rows without words have the fingerprint zero and are linked like any other. Repeated
    rows each come back; rows without an id never name a group, whose ``component_id`` is
    null only if none of its rows has an id. An empty table gives an empty result. Only
    the four named columns are returned.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(
        F.col(id_col), F.xxhash64(text_col).alias("text_hash"), fingerprint(text_col, shingle_words).alias("print")
    ).checkpoint()
    return prints.join(similar_groups(prints, id_col), "print").select(id_col, "text_hash", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id.

    Among rows that share this id the text with the smallest hash stays, and rows that
    repeat both id and text stay or go together. Columns are passed on as they are.
    """
    found = near_duplicates(docs, id_col, text_col).select(F.col(id_col).alias("__id"), "text_hash", "component_id", "print")
    found = found.checkpoint()
    # Rows without any id in their group are held together by their fingerprint.
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("print")))
    row = F.struct(F.col("__id").isNull(), "__id", "text_hash")
    first = found.groupBy(group.alias("group")).agg(F.min(row).alias("first"))
    gone = (
        found.withColumn("group", group)
        .join(first, "group")
        .where(row != F.col("first"))
        .select("__id", F.col("text_hash").alias("__hash"))
        .distinct()
    )
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__hash"))
    return docs.join(gone, same, "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id among its near copies."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
