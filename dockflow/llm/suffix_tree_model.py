"""Language-model scores from a probabilistic suffix tree over words.

A context is the one or two words before a word. The tree retains a context if its own
next-word distribution predicts the training text better than that of its suffix, each
occurrence being predicted without itself; its weight in the mixture with the suffix's
distribution is chosen by the same test. A word is scored by the longest retained context.

The tree grows with the corpus and is never in one place. Texts stay in blocks; a block
sends the n-grams it holds to buckets by their hash, and gets back their totals over all
blocks. So counts, tests and scores cover every word, and a very frequent word or pair is
one number per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.tokens import release_memory
from dockflow.llm.words import mixed, pack_numbers, text_blocks, unpack_numbers, word_hashes
from dockflow.sources.tables import read_table

BLOCK_BYTES = 16 << 20
BUCKET_KEYS = 1 << 20
LEAST_COUNT = 16
LEAST_GAIN = 5.0
#: Possible weights of a context's own distribution.
WEIGHTS = np.array([0.2, 0.5, 0.8])
SCALE = 100.0
END = np.uint64(0)
IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
WORD_COUNT, PAIR_COUNT, WORD_GAIN, TRIPLE_COUNT, PAIR_GAIN = range(5)
PIECES = "block long, kind int, bucket int, keys binary, values binary"
TOTALS = "block long, kind int, bucket int, totals binary, distinct long, whole long"


def tokenised(docs: DataFrame, held_out: Column, id_col: str, text_col: str) -> DataFrame:
    """The words of all texts in blocks: distinct hashes, and each token's place among them.

    Rows are sorted in each task, so that a task run again after a loss makes the same blocks.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_blocks(batch, 1, BLOCK_BYTES):
                found, lengths = word_hashes(part.column(1), IN_WORD)
                ends = np.cumsum(lengths + 1) - 1
                hashes = np.full(len(found) + len(lengths), END)
                hashes[np.delete(np.arange(len(hashes)), ends)] = found
                words, tokens = np.unique(hashes, return_inverse=True)
                held = part.column(2).fill_null(False).to_numpy(zero_copy_only=False).astype(np.int64)
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0))
                blobs = [pa.array([pack_numbers(a)], pa.binary()) for a in (lengths + 1, held, words, tokens)]
                yield pa.RecordBatch.from_arrays([pa.array([number]), ids, *blobs], names)
                number += 1
            release_memory()

    names = ["block", "ids", "lengths", "held", "words", "tokens"]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"block long, ids array<{kind}>, lengths binary, held binary, words binary, tokens binary"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), held_out.alias("held"))
    return rows.sortWithinPartitions("id", F.xxhash64("text"), "held").mapInArrow(split, schema)


class TextBlock:
    """The tokens of a block, with what is known of their n-grams from all blocks.

    Contexts are numbered by their distinct hashes. ``totals`` holds, per kind of total
    that has come back so far, one row per distinct hash in order.
    """

    def __init__(self, part: pa.Table, precision: int, known: pa.Table | None = None):
        lengths, held, self.words, self.tokens = (
            unpack_numbers(part.column(name)[0].as_py(), kind)
            for name, kind in (("lengths", "<i8"), ("held", "<i8"), ("words", "<u8"), ("tokens", "<i8"))
        )
        self.number, self.ids = part.column("block")[0].as_py(), part.column("ids")[0]
        self.held, self.lengths, self.starts = held.astype(bool), lengths, np.cumsum(lengths) - lengths
        self.train = np.repeat(~self.held, lengths)
        place = np.arange(len(self.tokens)) - np.repeat(self.starts, lengths)
        self.second, self.third = np.flatnonzero(place >= 1), np.flatnonzero(place >= 2)
        self._kept = np.uint64(-1 << (64 - precision) & (1 << 64) - 1)
        hashes = self.words[self.tokens]
        self.pairs, pair = self._distinct(hashes[self.second - 1], hashes[self.second])
        self.pair = np.zeros(len(hashes), np.int64)
        self.pair[self.second] = pair
        self.totals: dict[int, np.ndarray] = {}
        if known is not None:
            rows = sorted(zip(*(known.column(c).to_pylist() for c in ("kind", "bucket", "totals", "distinct", "whole"))))
            for kind in {r[0] for r in rows}:
                self.totals[kind] = np.concatenate([unpack_numbers(r[2]) for r in rows if r[0] == kind])
            self.vocabulary, self.trained = (sum(r[i] for r in rows if r[0] == WORD_COUNT) for i in (3, 4))

    def _distinct(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct hashes of contexts with one more word, and each token's place among them."""
        return np.unique(mixed(context * np.uint64(0x9E3779B97F4A7C15) + word) & self._kept, return_inverse=True)

    def counts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Training counts of words and pairs."""
        yield WORD_COUNT, self.words, np.bincount(self.tokens[self.train], minlength=len(self.words))
        seen = self.second[self.train[self.second]]
        yield PAIR_COUNT, self.pairs, np.bincount(self.pair[seen], minlength=len(self.pairs))

    def base(self) -> np.ndarray:
        """Each token's probability without a context; all unknown words together count as one."""
        return ((self.totals[WORD_COUNT] + 1) / (self.trained + self.vocabulary + 1))[self.tokens]

    def _gains(self, at: np.ndarray, context: np.ndarray, size: int, own: np.ndarray, whole: np.ndarray, suffix: np.ndarray) -> np.ndarray:
        """Per context, what its distribution gains over its suffix's at training tokens ``at``, for each weight.

        A token that follows nowhere else gains ``log(1 - weight)``. That part is left out,
        for few tokens then have a gain to send; the last column counts all of them.
        """
        again = own > 1
        ratio = (own[again] - 1) / (whole[again] - 1) / suffix[at[again]]
        gains = [np.bincount(context[again], np.log1p(w / (1 - w) * ratio) * SCALE, size) for w in WEIGHTS]
        return np.rint(np.column_stack([*gains, np.bincount(context, minlength=size)])).astype(np.int64)

    def word_contexts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The test of frequent words as contexts, and the counts of words after frequent pairs."""
        counts, base = self.totals[WORD_COUNT], self.base()
        before = self.tokens[self.second - 1]
        tested = self.train[self.second] & (counts[before] >= LEAST_COUNT)
        at, before = self.second[tested], before[tested]
        gains = self._gains(at, before, len(self.words), self.totals[PAIR_COUNT][self.pair[at]], counts[before], base)
        yield WORD_GAIN, self.words[counts >= LEAST_COUNT], gains[counts >= LEAST_COUNT]
        at, triples, triple = self.triples()
        yield TRIPLE_COUNT, triples, np.bincount(triple[self.train[at]], minlength=len(triples))

    def triples(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens after frequent pairs, the distinct hashes with their pair, and each token's place among them."""
        at = self.third[self.totals[PAIR_COUNT][self.pair[self.third - 1]] >= LEAST_COUNT]
        return at, *self._distinct(self.pairs[self.pair[at - 1]], self.words[self.tokens[at]])

    def _weights(self, kind: int, frequent: np.ndarray) -> np.ndarray:
        """The weight of each context's own distribution; 0 if the tree doesn't retain it."""
        weights = np.zeros(len(frequent))
        weights[frequent] = np.concatenate([[0.0], WEIGHTS])[self.totals[kind]]
        return weights

    def after_word(self) -> np.ndarray:
        """Each token's probability after the word before it."""
        counts, result = self.totals[WORD_COUNT], self.base()
        before = self.tokens[self.second - 1]
        weight = self._weights(WORD_GAIN, counts >= LEAST_COUNT)[before]
        own = self.totals[PAIR_COUNT][self.pair[self.second]] / np.maximum(counts[before], 1)
        result[self.second] = (1 - weight) * result[self.second] + weight * own
        return result

    def pair_contexts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The test of frequent pairs as contexts."""
        counts, (at, _, triple) = self.totals[PAIR_COUNT], self.triples()
        seen = self.train[at]
        at, own = at[seen], self.totals[TRIPLE_COUNT][triple[seen]]
        before = self.pair[at - 1]
        gains = self._gains(at, before, len(self.pairs), own, counts[before], self.after_word())
        yield PAIR_GAIN, self.pairs[counts >= LEAST_COUNT], gains[counts >= LEAST_COUNT]

    def after_context(self) -> np.ndarray:
        """Each token's probability after its longest retained context."""
        counts, result, (at, _, triple) = self.totals[PAIR_COUNT], self.after_word(), self.triples()
        before = self.pair[at - 1]
        weight = self._weights(PAIR_GAIN, counts >= LEAST_COUNT)[before]
        result[at] = (1 - weight) * result[at] + weight * self.totals[TRIPLE_COUNT][triple] / counts[before]
        return result

    def scores(self) -> pa.Table:
        known = self.totals[WORD_COUNT][self.tokens] > 0
        return pa.table(
            {
                "id": self.ids.values,
                "held_out": self.held,
                "n_tokens": self.lengths,
                "n_known": np.add.reduceat(known.astype(np.int64), self.starts),
                "train_tokens": np.full(len(self.lengths), self.trained),
                "base_score": np.add.reduceat(np.log10(self.base()), self.starts),
                "score": np.add.reduceat(np.log10(self.after_context()), self.starts),
            }
        )


def _pieces(number: int, sent: Iterator[tuple[int, np.ndarray, np.ndarray]], bits: int) -> pa.Table:
    """What a block sends, cut by the leading bits of the hashes. Every bucket hears of its words."""
    rows = []
    for kind, keys, values in sent:
        cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64)) if bits else [0, len(keys)]
        for bucket, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if b > a or kind == WORD_COUNT:
                rows.append((number, kind, bucket, pack_numbers(keys[a:b]), pack_numbers(values[a:b].ravel())))
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["block", "kind", "bucket", "keys", "values"])


def _added_up(part: pa.Table) -> pa.Table:
    """The totals of a bucket's hashes over all blocks, sent back to each block in its own order.

    Of a context's gains, only the number of the best weight goes back, or 0 if none gains enough.
    """
    keys = [unpack_numbers(k, "<u8") for k in part.column("keys").to_pylist()]
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    values = np.concatenate([unpack_numbers(v) for v in part.column("values").to_pylist()])
    values = values.reshape(len(place), -1) if len(place) else values.reshape(0, 1)
    # Whole numbers add up exactly in any order.
    totals = np.column_stack([np.bincount(place, column) for column in values.T]).astype(np.int64)
    if part.column("kind")[0].as_py() in (WORD_GAIN, PAIR_GAIN):
        gains = totals[:, :-1] + totals[:, -1:] * np.log(1 - WEIGHTS) * SCALE
        totals = np.where(gains.max(axis=1) >= LEAST_GAIN * SCALE, gains.argmax(axis=1) + 1, 0)[:, None]
    cuts = np.cumsum([0, *map(len, keys)])
    back = [pack_numbers(totals[place[a:b]].ravel()) for a, b in zip(cuts[:-1], cuts[1:])]
    seen, whole = int((totals[:, 0] > 0).sum()), int(totals[:, 0].sum())
    same = part.select(["block", "kind", "bucket"])
    return same.append_column("totals", pa.array(back, pa.binary())).append_column("distinct", pa.array([seen] * len(back))).append_column("whole", pa.array([whole] * len(back)))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a suffix tree learned from those that aren't ``held_out``.

    Tokens are words between white space, with only A-Z lower-cased, and one end per text.
    Returns per row the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` of the whole corpus, ``base_score`` (log10 probability
    without contexts) and ``score`` (with them). A null or empty text is only its end, a
    null ``held_out`` counts as false, repeated rows are learned and scored each for itself,
    and an empty table gives an empty result. Other columns are left out.
    """
    # About six bytes make a word. Hashes of n-grams are as long as keeps them apart, to one in a million.
    size = (docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0) / 6 + 1
    bits = math.ceil(math.log2(max(1.0, size / BUCKET_KEYS)))
    precision = min(64, math.ceil(math.log2(size)) + 21)
    texts = tokenised(docs, held_out, id_col, text_col).groupBy("block")

    def totals(pieces: DataFrame) -> DataFrame:
        return pieces.groupBy("kind", "bucket").applyInArrow(_added_up, TOTALS)

    def after(known: DataFrame, step: str) -> DataFrame:
        def sent(part: pa.Table, told: pa.Table) -> pa.Table:
            block = TextBlock(part, precision, told)
            return _pieces(block.number, getattr(block, step)(), bits)

        return totals(texts.cogroup(known.groupBy("block")).applyInArrow(sent, PIECES))

    def counted(part: pa.Table) -> pa.Table:
        block = TextBlock(part, precision)
        return _pieces(block.number, block.counts(), bits)

    counts = totals(texts.applyInArrow(counted, PIECES))
    words = counts.unionByName(after(counts, "word_contexts"))
    known = words.unionByName(after(words, "pair_contexts"))
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        texts.cogroup(known.groupBy("block"))
        .applyInArrow(
            lambda part, told: TextBlock(part, precision, told).scores(),
            f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
        .withColumnRenamed("id", id_col)
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability; a seventh of them is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, tables_dir, "documents"), held_out)
