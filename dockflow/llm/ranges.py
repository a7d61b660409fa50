"""Key ranges of near-equal size, cut at splitters drawn from a weighted sample.

Rows are sampled with a probability in proportion to their size, so the sampled
keys, in order, mark equal steps of total size. A key that alone outweighs half a
range (many copies of one text) is *heavy*: its rows are spread by a salt, so that
ranges can also be cut inside it. All other keys stay whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 24
_UNIT = float(2**53)


def unit_hash(*columns: Column | str, seed: int = 0) -> Column:
    """A repeatable number in [0, 1) drawn from the given columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return bits.cast("double") / F.lit(_UNIT)


def cuts_before(cuts: Column, count: int, value: Column) -> Column:
    """How many of ``count`` sorted cuts are at most ``value``, by binary search."""
    if not count:
        return F.lit(0)
    steps = [2**b for b in range(count.bit_length() - 1, -1, -1)]
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda at, step: F.when((at + step <= count) & (F.get(cuts, at + step - 1) <= value), at + step).otherwise(at),
    )


@dataclass(frozen=True)
class KeyRanges:
    """Sorted splitters over text keys made of ``0-9 A-F .`` characters."""

    splitters: list[str]
    heavy: list[str] = field(default_factory=list)

    @property
    def count(self) -> int:
        return len(self.splitters) + 1

    def is_heavy(self, key: Column) -> Column:
        return key.isin(self.heavy) if self.heavy else F.lit(False)

    def full_key(self, key: Column, salt: Column) -> Column:
        """The key that orders rows: heavy keys are followed by their salt."""
        if not self.heavy:
            return key
        return F.when(self.is_heavy(key), F.concat(key, F.lit("."), _hex(salt))).otherwise(key)

    def index(self, key: Column, salt: Column) -> Column:
        """The range a row belongs to, found by binary search in the splitters."""
        return cuts_before(F.split(F.lit(" ".join(self.splitters)), " "), len(self.splitters), self.full_key(key, salt))


def _hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 16, "0")


def hash_key(column: Column) -> Column:
    """Sixteen hexadecimal digits that are equal for equal values."""
    return _hex(F.xxhash64(column))


def fit_ranges(rows: DataFrame, key: Column, size: Column, salt: Column, ranges: int) -> KeyRanges:
    """Choose splitters that cut ``rows`` into about ``ranges`` ranges of equal total size.

    About ``ranges * SAMPLES_PER_RANGE`` keys come to the driver, however large the table is.
    """
    total = rows.agg(F.sum(size.cast("double"))).first()[0] or 0.0
    wanted = ranges * SAMPLES_PER_RANGE
    if ranges < 2 or total <= 0:
        return KeyRanges([])
    step = total / wanted
    drawn = (
        rows.select(key.alias("key"), _hex(salt).alias("salt"), size.cast("double").alias("size"), salt.alias("draw"))
        .where(unit_hash("key", "draw", seed=7) * F.lit(step) < F.col("size"))
        .select("key", "salt", F.greatest("size", F.lit(step)).alias("weight"))
        .collect()
    )
    return choose_splitters([(r.key, r.salt, r.weight) for r in drawn], ranges)


def choose_splitters(sample: list[tuple[str, str, float]], ranges: int) -> KeyRanges:
    """Quantile boundaries of a weighted sample of (key, salt, weight)."""
    sample = sorted(sample)
    target = sum(w for _, _, w in sample) / ranges
    weights = {k: [w for _, _, w in rows] for k, rows in groupby(sample, key=lambda r: r[0])}
    heavy = {k for k, w in weights.items() if len(w) > 1 and sum(w) > target / 2}
    splitters, filled = [], 0.0
    for key, salt, weight in sample:
        full = f"{key}.{salt}" if key in heavy else key
        if filled >= target and full != (splitters[-1] if splitters else None):
            splitters.append(full)
            filled -= target
        filled += weight
    return KeyRanges(sorted(set(splitters)), sorted(heavy))
