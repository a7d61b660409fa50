"""Hashes of all words of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard

PIECE_BYTES = 1 << 18
_STEP = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit numbers evenly; different ones stay different."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """One number per byte, the same for A-Z and a-z."""
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    return mixed((lower + np.uint64(1)) * np.uint64(_STEP))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64."""
    return tuple(
        np.cumprod(np.full(PIECE_BYTES, base, np.uint64)) for base in (np.uint64(_STEP), np.uint64(pow(_STEP, -1, 1 << 64)))
    )


def _hash_piece(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    if len(data) > PIECE_BYTES:  # one very long word: fold the hashes of its parts
        parts = [data[a : a + PIECE_BYTES] for a in range(0, len(data), PIECE_BYTES)]
        total = np.zeros(1, np.uint64)
        for part in parts:
            total = mixed(total) + _hash_piece(part, np.array([0]), np.array([len(part)]))
        return total
    up, down = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: pa.Array, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, with A-Z read as a-z, and the number of words per text.

    ``inside`` says for each byte whether it belongs to a word; the blank must not. Nulls have no words.
    """
    data = b" ".join([*((t.as_buffer() or b"") if t.is_valid else b"" for t in texts), b""])
    data = np.frombuffer(data, np.uint8)
    within = np.zeros(len(data) + 1, np.int8)
    within[1:] = inside[data]
    change = np.diff(within)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE_BYTES, "right")))
        first = starts[at]
        hashes[at:to] = _hash_piece(data[first : ends[to - 1]], starts[at:to] - first, ends[at:to] - first)
        at = to
    lengths = np.fromiter((len(t.as_buffer() or b"") if t.is_valid else 0 for t in texts), np.int64, len(texts))
    return hashes, np.diff(np.searchsorted(starts, np.cumsum(lengths + 1)), prepend=0)


def pack_numbers(values: np.ndarray) -> bytes:
    """Numbers of 8 bytes, compressed as planes of equal bytes: small or sorted ones take little room."""
    wide = np.ascontiguousarray(values, "<i8" if values.dtype.kind == "i" else "<u8").view(np.uint8)
    return zstandard.ZstdCompressor(level=1).compress(wide.reshape(-1, 8).T.tobytes())


def unpack_numbers(blob: bytes, kind: str = "<i8") -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(kind).ravel()


def text_blocks(part: pa.RecordBatch, column: int, most_bytes: int):
    """Slices of a batch whose texts have at most so many bytes, or one text."""
    sizes = np.array([len(t.as_buffer() or b"") if t.is_valid else 0 for t in part.column(column)], np.int64)
    start = 0
    while start < part.num_rows:
        end = max(start + 1, start + int(np.searchsorted(np.cumsum(sizes[start:]), most_bytes, "right")))
        yield part.slice(start, end - start)
        start = end
