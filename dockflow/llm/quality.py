"""Quality scores from a generalised additive model with pairwise interactions.

Features count kinds of characters and of neighbouring characters over the whole text.
Boosting goes round the features again and again; each step fits a shallow tree to one
feature (or one pair) and adds it to that feature's lookup table. A score is then the
sum of one table entry per feature and pair.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.tokens import release_memory
from dockflow.sources.tables import read_table

#: Kinds of bytes: white space, line end, lower case, upper case, digit, sentence mark, other ASCII, beyond ASCII.
KINDS = 8
BLOCK_BYTES = 32 << 20
MAX_TRAINING_ROWS = 20_000


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, 6, np.uint8)
    kinds[[9, 11, 12, 13, 32]] = 0
    kinds[10] = 1
    kinds[97:123] = 2
    kinds[65:91] = 3
    kinds[48:58] = 4
    kinds[[ord(c) for c in ".,;:?'\"-()"]] = 5
    kinds[128:] = 7
    return kinds


KIND_OF_BYTE = _kind_of_byte()
FEATURES = 3 + KINDS + KINDS * KINDS


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: log length, bytes per word, compressibility, shares of kinds and of pairs of kinds.

    Null and empty texts have zeros.
    """
    result = np.zeros((len(texts), FEATURES))
    for row, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.empty(0, np.uint8)
        pairs, packer, packed = np.zeros(KINDS * KINDS, np.int64), zlib.compressobj(1), 0
        for start in range(0, len(data), BLOCK_BYTES):
            kinds = KIND_OF_BYTE[data[max(0, start - 1) : start + BLOCK_BYTES]]
            pairs += np.bincount(kinds[:-1] * np.uint8(KINDS) + kinds[1:], minlength=KINDS * KINDS)
            packed += len(packer.compress(data[start : start + BLOCK_BYTES]))
        if len(data):
            shares = pairs / len(data)
            square = shares.reshape(KINDS, KINDS)
            packed += len(packer.flush())
            word_ends = square[2:, :2].sum() + 1 / len(data)
            result[row] = [np.log1p(len(data)), 1 / word_ends, packed / len(data), *square.sum(axis=0), *shares]
    return result


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Best gain and cut of a run of bins with gradient and curvature sums."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    at = int(gains.argmax())
    return float(gains[at]), at + 1


def _shallow_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A step per bin from a tree of depth two."""
    _, middle = _split(g, h)
    cuts = {0, middle, len(g), _split(g[:middle], h[:middle])[1], middle + _split(g[middle:], h[middle:])[1]}
    step = np.zeros(len(g))
    for a, b in zip(sorted(cuts)[:-1], sorted(cuts)[1:]):
        step[a:b] = g[a:b].sum() / (h[a:b].sum() + 1.0)
    return step


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Best cut of a grid into four blocks: its gain and a step per cell."""
    sums = [np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h)]
    total = np.zeros((g.shape[0] - 1, g.shape[1] - 1))
    for rows in (0, 1):
        for columns in (0, 1):
            block = []
            for s in sums:
                near = s[1:-1, 1:-1]
                top, side, whole = s[1:-1, -1:], s[-1:, 1:-1], s[-1, -1]
                block.append([[near, top - near], [side - near, whole - top - side + near]][rows][columns])
            total += _gain(*block)
    a, b = np.unravel_index(total.argmax(), total.shape)
    step = np.zeros(g.shape)
    for rows in (slice(0, a + 1), slice(a + 1, None)):
        for columns in (slice(0, b + 1), slice(b + 1, None)):
            step[rows, columns] = g[rows, columns].sum() / (h[rows, columns].sum() + 1.0)
    return float(total.max() - _gain(g.sum(), h.sum())), step


@dataclass
class AdditiveModel:
    """Bin edges per feature, a lookup table per feature, and a grid per pair of features."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, "right") for e, x in zip(self.edges, features.T)], axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(bins), self.base)
        for f, table in enumerate(self.tables):
            total += table[bins[:, f]]
        for (a, b), grid in self.pairs.items():
            total += grid[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, rounds: int = 60, most_bins: int = 32, most_pairs: int = 6, rate: float = 0.2
) -> AdditiveModel:
    """Fit labels 0 and 1. With no rows the score is a half; with one label it leans to that label."""
    positive = labels.sum()
    base = float(np.log((positive + 0.5) / (len(labels) - positive + 0.5)))
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, most_bins + 1)[1:-1])) for x in features.T] if len(labels) else []
    model = AdditiveModel(base, edges, [np.zeros(len(e) + 1) for e in edges], {})
    if not len(labels) or positive in (0, len(labels)):
        return model
    bins, total = model.bins(features), np.full(len(labels), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            if len(table) > 1:
                step = rate * _shallow_tree(*(np.bincount(bins[:, f], s, len(table)) for s in slopes()))
                table += step
                total += step[bins[:, f]]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[a]), len(model.tables[b])
        cell = bins[:, a] * shape[1] + bins[:, b]
        return _quadrants(*(np.bincount(cell, s, shape[0] * shape[1]).reshape(shape) for s in slopes()))

    spread = [float(np.std(t[bins[:, f]])) for f, t in enumerate(model.tables)]
    strongest = [f for f in np.argsort(spread)[::-1][:12] if len(model.tables[f]) > 1]
    chosen = sorted(combinations(sorted(map(int, strongest)), 2), key=lambda p: -grid(*p)[0])[:most_pairs]
    model.pairs = {(a, b): np.zeros((len(model.tables[a]), len(model.tables[b]))) for a, b in chosen}
    for _ in range(rounds):
        for (a, b), table in model.pairs.items():
            step = rate * grid(a, b)[1]
            table += step
            total += step[bins[:, a], bins[:, b]]
    return model


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> AdditiveModel:
    """Fit the model on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    Labels other than 0 and 1, and ids labelled both ways, are left out.
    """

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(texts)), pa.list_(pa.float64()))

    chosen = (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy(F.col(id_col).alias("__id"))
        .agg(F.min(label_col).alias("__label"), F.max(label_col).alias("__other"))
        .where("__id is not null and __label = __other")
        .orderBy(F.xxhash64("__id"))
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"))
    rows = (
        texts.join(F.broadcast(chosen), "__id")
        .select("__id", "__label", measured("__text").alias("__features"))
        .orderBy(F.xxhash64("__id"), "__features")
        .limit(max_rows)
        .toArrow()
    )
    features = rows.column("__features").combine_chunks().flatten().to_numpy() if len(rows) else np.empty(0)
    return fit_additive_model(features.reshape(-1, FEATURES), rows.column("__label").to_numpy().astype(float))


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """The probability, from 0 to 1, that a text has label 1; also for null and empty texts."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        release_memory()
        if not model.edges:
            return pa.array(np.full(len(texts), 0.5))
        return pa.array(model.probability(text_features(texts)))

    return scored(text)


def is_held_out(id_col: str) -> Column:
    """A third of all ids, by their checksum, never used for training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def trained_on_tables(spark: SparkSession, tables_dir: str, docs: DataFrame) -> AdditiveModel:
    """The model fitted on the labels of the ids that are not held out."""
    return train_quality_model(docs, read_table(spark, tables_dir, "labels").where(~is_held_out("doc_id")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = trained_on_tables(spark, tables_dir, docs)
    scored = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
