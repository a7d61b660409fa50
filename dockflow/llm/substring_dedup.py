"""Remove passages that already occur in an earlier document, found by suffix arrays.

All windows of a fixed length with the same smallest 16-byte hash go to the same shard,
in runs of neighbouring windows, so equal windows always meet. Runs whose hash occurs
only once in the corpus can't repeat and stay out. Equal runs of a slice of documents go
out as one, so a text with many copies doesn't fill a shard. A shard sorts the suffixes of
its runs by induced sorting, compares each with the one before it, and tells the slices
which document has a window first; they apply that to all their copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.suffixes import repeats_previous, suffix_array, words_at
from dockflow.llm.tokens import gather
from dockflow.sources.tables import read_table

WINDOW = 50
SEED_BYTES = 16
LONGEST_RUN = 64
SLICE_BYTES = 6 << 20
BLOCK_BYTES = 1 << 20
SORT_BYTES = 1 << 20
NO_ID = np.iinfo(np.int64).max
#: Windows in a row (``at`` and ``count``) of the run that starts at byte ``place`` of a slice, and their first document.
KNOWN = np.dtype([("place", "<i8"), ("first", "<i8"), ("at", "u1"), ("count", "u1")])


def window_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows inside texts that end at ``ends``: first start, number of windows, smallest hash."""
    windows = len(data) - length + 1
    if windows < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        hashes = words_at(data, 0)[: len(data) - SEED_BYTES + 1] * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        hashes += words_at(data, 8)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
    width, seeds = 1, length - SEED_BYTES + 1
    while 2 * width <= seeds:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    least = np.minimum(hashes[:windows], hashes[seeds - width :][:windows])
    begins = np.concatenate([[0], ends[:-1]])
    fresh = np.zeros(windows + 1, bool)
    fresh[0] = fresh[windows] = True
    fresh[1:windows] = least[1:] != least[:-1]
    last = np.maximum(ends - length + 1, begins)
    fresh[begins[begins < windows]] = True
    fresh[last[last < windows]] = True
    starts = np.flatnonzero(fresh)
    counts, starts = np.diff(starts), starts[:-1]
    text = np.searchsorted(ends, starts, "right")
    inside = starts < last[text]
    starts, counts = starts[inside], counts[inside]
    pieces = -(-counts // LONGEST_RUN)
    offset = gather(np.zeros(len(pieces), np.int64), pieces) * LONGEST_RUN
    starts = np.repeat(starts, pieces) + offset
    return starts, np.minimum(np.repeat(counts, pieces) - offset, LONGEST_RUN), least[starts]


def rows_in_order(part: pa.Table) -> tuple[list, list[bytes]]:
    """Ids and texts of a slice, in an order that doesn't depend on how the rows arrived."""
    rows = list(zip(part.column("id").to_pylist(), [t or b"" for t in part.column("text").to_pylist()]))
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    return [r[0] for r in rows], [r[1] for r in rows]


def pack_blob(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(data)


def unpack_blobs(blobs: pa.ChunkedArray) -> bytes:
    return b"".join(zstandard.ZstdDecompressor().decompress(b) for b in blobs.to_pylist())


def _short(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Five bytes that tell the hashes of one bucket apart, up to rare mistakes.

    A mistake lets a run through that doesn't repeat, which the suffix arrays then find.
    """
    return hashes // np.uint64(buckets) & np.uint64((1 << 40) - 1)


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts joined to about a megabyte: the first one's place, the bytes and the texts' ends."""
    first, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_BYTES or at == len(texts) - 1:
            part = texts[first : at + 1]
            yield first, np.frombuffer(b"".join(part), np.uint8), np.cumsum([len(t) for t in part])
            first, size = at + 1, 0


def split_by_bucket(values: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the values in each bucket."""
    bucket = (values % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        yield int(bucket[order[a]]), order[a:b]


def _slice_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The texts' bytes and ends, and the first start, number of windows and smallest hash of all their runs."""
    found, base = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))], 0
    for _, data, ends in _blocks(texts):
        starts, counts, least = window_runs(data, ends, length)
        found.append((starts + base, counts, least))
        base += len(data)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), ends, *(np.concatenate(c) for c in zip(*found))


def _encoded(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number per segment of ``data``, the same for equal ones in order of appearance, and the distinct segments."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    coded = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _repeated_windows(segments: pa.Array, earliest: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For distinct segments laid end to end with a gap: their starts, and the earliest document per window."""
    sizes = pc.binary_length(segments).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    source = np.frombuffer(b"\0".join(segments.to_pylist()) + b"\0" * 8, np.uint8)
    text = source[: int(sizes.sum()) + len(sizes)].astype(np.uint16) + np.uint16(2)
    text[starts + sizes] = 1
    text = np.append(text, np.uint16(0))
    usable = np.zeros(len(text), bool)
    usable[gather(starts, sizes - length + 1)] = True
    order = suffix_array(text, 258, length)
    again = repeats_previous(source, order, usable, length)
    order = order[usable[order]]
    first = np.flatnonzero(~again[order])
    owner = earliest[np.searchsorted(starts, order, "right") - 1]
    least = np.empty(len(text), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owner, first), np.diff(first, append=len(order)))
    return starts, least


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans joined."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return starts[first], reach[np.append(first[1:], len(reach)) - 1]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = WINDOW) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that starts in a document with a smaller id too.

    Texts count as UTF-8 bytes, null as empty, and are all judged as they came. Returns
    the integer id, ``n_bytes``, ``spans`` (arrays ``starts`` and ``ends`` of the removed runs) and
    ``kept``, the remaining bytes. Rows that repeat an id don't count as earlier than one
    another; rows without an id come after all others. Every row gives one row, and other
    columns are not passed on.

    The texts are shuffled once, into slices of a few megabytes; a text stays whole.
    """
    if length < SEED_BYTES + 8:
        raise ValueError("length is too short for its seeds")
    size = docs.agg(F.sum(F.octet_length(text_col).cast("double"))).first()[0] or 0.0
    slices = max(1, math.ceil(size / SLICE_BYTES))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    texts = texts.withColumn("slice", F.pmod(F.xxhash64("id", "text"), F.lit(slices)).cast("int"))
    kinds = {"bucket": pa.int32(), "slice": pa.int32()}

    def table(rows: list[tuple], names: list[str]) -> pa.Table:
        return pa.table({n: pa.array([r[i] for r in rows], kinds.get(n, pa.binary())) for i, n in enumerate(names)})

    def five(values: np.ndarray) -> bytes:
        return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()

    def in_bucket(bucket: np.ndarray, short: np.ndarray) -> np.ndarray:
        return np.uint64(bucket) << np.uint64(40) | short

    def eight(blob: bytes) -> np.ndarray:
        wide = np.zeros((len(blob) // 5, 8), np.uint8)
        wide[:, :5] = np.frombuffer(blob, np.uint8).reshape(-1, 5)
        return wide.view("<u8").ravel()

    def hashes(part: pa.Table) -> pa.Table:
        found = [window_runs(data, ends, length)[2] for _, data, ends in _blocks(rows_in_order(part)[1])]
        found = np.concatenate([np.empty(0, np.uint64), *found])
        here = part.column("slice")[0].as_py()
        rows = [(b, here, five(_short(found[at], slices))) for b, at in split_by_bucket(found, slices)]
        return table(rows, ["bucket", "slice", "hashes"])

    def shared(part: pa.Table) -> pa.Table:
        blobs = [eight(b) for b in part.column("hashes").to_pylist()]
        value, count = np.unique_counts(np.concatenate(blobs))
        value, bucket = value[count > 1], part.column("bucket")[0].as_py()
        rows = [(bucket, s, five(value[np.isin(value, b)])) for s, b in zip(part.column("slice").to_pylist(), blobs)]
        return table([r for r in rows if r[2]], ["bucket", "slice", "hashes"])

    def runs(part: pa.Table, known: pa.Table) -> pa.Table:
        names = ["bucket", "slice", "segments", "sizes", "owners", "places"]
        if not len(part) or not len(known):
            return table([], names)
        here, (ids, texts) = part.column("slice")[0].as_py(), rows_in_order(part)
        wanted = np.sort(np.concatenate([in_bucket(b, eight(h)) for b, h in zip(known.column("bucket").to_numpy(), known.column("hashes").to_pylist())]))
        owners = np.array([NO_ID if i is None else i for i in ids], np.int64)
        data, ends, starts, counts, least = _slice_runs(texts, length)
        keys = in_bucket(least % np.uint64(slices), _short(least, slices))
        met = wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys
        starts, sizes, least = starts[met], counts[met] + length - 1, least[met]
        owner = owners[np.searchsorted(ends, starts, "right")]
        segment, _ = _encoded(data[gather(starts, sizes)], sizes)
        first = np.unique(segment, return_index=True)[1]
        # The smallest and the largest id of the documents that have the segment.
        bounds = np.column_stack([owner[first], owner[first]])
        np.minimum.at(bounds[:, 0], segment, owner)
        np.maximum.at(bounds[:, 1], segment, owner)
        starts, sizes, least = starts[first], sizes[first], least[first]
        marks = np.column_stack([sizes, least // np.uint64(slices) >> np.uint64(40)]).astype(np.uint8)
        rows = []
        for bucket, at in split_by_bucket(least, slices):
            parts = data[gather(starts[at], sizes[at])], marks[at], bounds[at], starts[at]
            rows.append((bucket, here, *(pack_blob(p.tobytes()) for p in parts)))
        return table(rows, names)

    def repeats(part: pa.Table) -> pa.Table:
        marks = [np.frombuffer(zstandard.ZstdDecompressor().decompress(b), np.uint8).reshape(-1, 2) for b in part.column("sizes").to_pylist()]
        here = np.repeat(part.column("slice").to_numpy(), [len(m) for m in marks])
        marks = np.concatenate(marks)
        if not len(marks):
            return table([], ["slice", "spans"])
        owner = np.frombuffer(unpack_blobs(part.column("owners")), np.int64).reshape(-1, 2)
        place = np.frombuffer(unpack_blobs(part.column("places")), np.int64)
        sizes, data = marks[:, 0].astype(np.int64), np.frombuffer(unpack_blobs(part.column("segments")), np.uint8)
        # Sorting a megabyte at a time keeps its arrays in the processor's cache.
        pieces = -(-len(data) // SORT_BYTES)
        starts, rows = np.cumsum(sizes) - sizes, []
        for _, at in split_by_bucket(marks[:, 1].astype(np.uint64), pieces):
            rows += spans_of(data[gather(starts[at], sizes[at])], sizes[at], here[at], owner[at], place[at])
        return table(rows, ["slice", "spans"])

    def spans_of(data: np.ndarray, sizes: np.ndarray, here: np.ndarray, owner: np.ndarray, place: np.ndarray) -> list[tuple]:
        segment, distinct = _encoded(data, sizes)
        earliest = np.full(len(distinct), NO_ID)
        np.minimum.at(earliest, segment, owner[:, 0])
        starts, least = _repeated_windows(distinct, earliest, length)
        rows = []
        for a in range(0, len(sizes), 1 << 16):
            some = slice(a, a + (1 << 16))
            windows = sizes[some] - length + 1
            first = least[gather(starts[segment[some]], windows)]
            begin = np.cumsum(windows) - windows
            fresh = np.concatenate([[True], first[1:] != first[:-1]])
            fresh[begin] = True
            at = np.flatnonzero(fresh)
            run = np.searchsorted(begin, at, "right") - 1
            known = np.zeros(len(at), KNOWN)
            known["place"], known["first"] = place[some][run], first[at]
            known["at"], known["count"] = at - begin[run], np.diff(at, append=len(first))
            cut = known["first"] < owner[some][run, 1]
            known, run = known[cut], run[cut]
            rows += [(int(s), pack_blob(known[at].tobytes())) for s, at in split_by_bucket(here[some][run].astype(np.uint64), slices)]
        return rows

    def cuts(ids: list, texts: list[bytes], known: np.ndarray) -> np.ndarray:
        """Text, start and end of all that earlier documents have, in every copy of the known runs."""
        data, ends, starts, counts, least = _slice_runs(texts, length)
        same = np.flatnonzero(np.isin(least, least[np.searchsorted(starts, known["place"])]))
        starts, sizes = starts[same], counts[same] + length - 1
        segment, _ = _encoded(data[gather(starts, sizes)], sizes)
        order = np.argsort(segment, kind="stable")
        wanted = segment[np.searchsorted(starts, known["place"])]
        low, high = np.searchsorted(segment[order], wanted), np.searchsorted(segment[order], wanted, "right")
        copies, known = starts[order[gather(low, high - low)]], np.repeat(known, high - low)
        text = np.searchsorted(ends, copies, "right")
        begin = copies - np.concatenate([[0], ends])[text] + known["at"]
        later = known["first"] < np.array([NO_ID if i is None else i for i in ids], np.int64)[text]
        return np.column_stack([text, begin, begin + known["count"] + length - 1])[later]

    def cleaned(part: pa.Table, spans: pa.Table) -> pa.Table:
        ids, texts = rows_in_order(part) if len(part) else ([], [])
        known = np.frombuffer(unpack_blobs(spans.column("spans")) if len(spans) else b"", KNOWN)
        found = cuts(ids, texts, known) if len(known) else np.empty((0, 3), np.int64)
        found = found[np.argsort(found[:, 0], kind="stable")]
        bounds = np.searchsorted(found[:, 0], np.arange(len(ids) + 1))
        removed, kept = [], []
        for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
            starts, ends = _merged(found[a:b, 1], found[a:b, 2]) if b > a else (found[:0, 1], found[:0, 2])
            removed.append((starts.tolist(), ends.tolist()))
            kept.append(b"".join(text[x:y] for x, y in zip([0, *removed[-1][1]], [*removed[-1][0], len(text)])))
        numbers = pa.list_(pa.int64())
        return pa.table(
            {
                "id": pa.array(ids, pa.int64()),
                "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                "starts": pa.array([r[0] for r in removed], numbers),
                "ends": pa.array([r[1] for r in removed], numbers),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    sliced = texts.groupBy("slice")
    seeds = sliced.applyInArrow(hashes, "bucket int, slice int, hashes binary")
    known = seeds.groupBy("bucket").applyInArrow(shared, "bucket int, slice int, hashes binary")
    met = sliced.cogroup(known.groupBy("slice")).applyInArrow(
        runs, "bucket int, slice int, segments binary, sizes binary, owners binary, places binary"
    )
    spans = met.groupBy("bucket").applyInArrow(repeats, "slice int, spans binary")
    result = sliced.cogroup(spans.groupBy("slice")).applyInArrow(
        cleaned, "id long, n_bytes long, starts array<long>, ends array<long>, kept binary"
    )
    return result.select(F.col("id").alias(id_col), "n_bytes", F.struct("starts", "ends").alias("spans"), "kept")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once passages of 50 bytes known from earlier ones are cut."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans.starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
