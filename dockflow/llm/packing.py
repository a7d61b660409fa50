"""Vector bin packing of examples into training sequences.

A sequence has a limit on tokens, on segments (pieces of examples) and on tokens that
bear loss. An open sequence takes, among the waiting examples that fit, the one whose
demand has the largest dot product with what the sequence has left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from dockflow.llm.tokens import release_memory, word_encoder
from dockflow.sources.tables import read_table

WAITING = 512
BLOCK_ROWS = 512
HELD_BYTES = 2 << 20
ADDED = ("start", "length", "loss_tokens", "doc_tokens", "sequence_id", "offset", "token_ids")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


@dataclass(frozen=True)
class Piece:
    """Tokens ``start`` to ``start + length`` of one example; its first ``prompt`` tokens bear no loss."""

    example: object
    ids: np.ndarray
    prompt: int
    start: int
    length: int

    @property
    def loss(self) -> int:
        return max(0, self.start + self.length - max(self.start, self.prompt))

    def first(self, tokens: int, loss: int) -> int:
        """How many tokens from the start of the piece stay within both limits."""
        return min(self.length, tokens, max(0, self.prompt - self.start) + loss)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return replace(self, length=length), replace(self, start=self.start + length, length=self.length - length)


class SequencePacker:
    """Packs a stream of examples, holding at most ``WAITING`` pieces back.

    With ``cut`` examples are cut freely: a sequence is filled to its limit with the
    beginning of a waiting example, and one that can't be filled is closed at a power of
    two tokens, which needs no padding. Without it only examples over a limit are cut.
    """

    def __init__(self, limits: Limits, cut: bool):
        self._limits, self._cut = limits, cut
        self._most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self._pieces: list[Piece] = []
        self._needs = np.empty((2 * WAITING, 3))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take an example; yields the sequences that are full by now."""
        while (n := piece.first(self._limits.tokens, self._limits.loss_tokens)) < piece.length or n == self._limits.tokens:
            head, piece = piece.cut(n)
            yield [head]
            if not piece.length:
                return
        self._wait(piece)
        while len(self._pieces) >= WAITING:
            yield self._sequence()

    def rest(self) -> Iterator[list[Piece]]:
        while self._pieces:
            yield self._sequence()

    def _wait(self, piece: Piece) -> None:
        self._needs[len(self._pieces)] = (piece.length, 1, piece.loss)
        self._pieces.append(piece)

    def _take(self, at: int) -> Piece:
        piece, last = self._pieces[at], self._pieces.pop()
        if at < len(self._pieces):
            self._pieces[at], self._needs[at] = last, self._needs[len(self._pieces)]
        return piece

    def _sequence(self) -> list[Piece]:
        left, taken = self._most.copy(), []
        while self._pieces:
            needs = self._needs[: len(self._pieces)]
            score = np.where((needs <= left).all(axis=1), needs @ (left / self._most**2), -1)
            at = int(score.argmax())
            if score[at] < 0:
                break
            taken.append(self._take(at))
            left -= (taken[-1].length, 1, taken[-1].loss)
        if not self._cut:
            return taken
        if self._pieces and left[0] >= 1 and left[1] >= 1:
            at = int(self._needs[: len(self._pieces), 0].argmax())
            if n := self._pieces[at].first(int(left[0]), int(left[2])):
                head, tail = self._take(at).cut(n)
                taken.append(head)
                if tail.length:
                    self._wait(tail)
        excess = sum(p.length for p in taken)
        excess -= 1 << (excess.bit_length() - 1)
        while excess:
            piece = taken.pop()
            if piece.length > excess:
                piece, tail = piece.cut(piece.length - excess)
                taken.append(piece)
            else:
                tail = piece
            self._wait(tail)
            excess -= tail.length
        return taken


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    limits: Limits = Limits(),
    cut: bool = True,
) -> DataFrame:
    """Tokenise examples and place them in sequences; one row per piece of an example.

    An example is its prompt, if ``prompt_col`` is given, then its text, then ``end_id``;
    only what follows the prompt bears loss. A null or empty text is an example of just
    ``end_id``. Every token lies in exactly one piece, repeated rows are packed each for
    itself, and an empty table gives an empty result.

    Rows: the example's id; ``start`` and ``length`` of the piece in the example;
    ``loss_tokens`` in it; ``doc_tokens`` of the whole example; ``sequence_id``; ``offset``
    in that sequence; ``token_ids`` as little-endian unsigned 32-bit numbers. Other
    columns are not passed on.

    Each task packs its own rows, so nothing is shuffled. Which sequence a piece is in
    depends on the order of rows in their partition: write the result before using it twice.
    """
    fields = [StructField("example", examples.schema[id_col].dataType)]
    fields += [StructField(name, BinaryType() if name == "token_ids" else LongType()) for name in ADDED]
    has_prompt = prompt_col is not None

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(tokenizer_file), SequencePacker(limits, cut)
        next_id, rows, held = TaskContext.get().partitionId() << 33, [], 0
        kind = None

        def placed(sequences: Iterator[list[Piece]]) -> None:
            nonlocal next_id, held
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    ids = p.ids[p.start : p.start + p.length].astype("<u4").tobytes()
                    rows.append((p.example, p.start, p.length, p.loss, len(p.ids), next_id, offset, ids))
                    offset += p.length
                    held += len(ids)
                next_id += 1

        def batch() -> pa.RecordBatch:
            nonlocal held
            kinds = [kind, *[pa.int64()] * 6, pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            rows.clear()
            held = 0
            return pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

        for part in batches:
            kind = part.column(0).type
            for start in range(0, part.num_rows, BLOCK_ROWS):
                block = part.slice(start, BLOCK_ROWS)
                names, texts = block.column(0).to_pylist(), encoder.encode(block.column(1).to_pylist())
                prompts = encoder.encode(block.column(2).to_pylist()) if has_prompt else [texts[0][:0]] * len(texts)
                for name, prompt, text in zip(names, prompts, texts):
                    ids = np.concatenate([prompt, text, np.array([end_id], np.uint32)])
                    placed(packer.add(Piece(name, ids, len(prompt), 0, len(ids))))
                    if held > HELD_BYTES:
                        yield batch()
                release_memory()
        placed(packer.rest())
        if rows:
            yield batch()

    columns = [F.col(id_col).alias("example"), F.col(text_col).cast("string").alias("text")]
    if has_prompt:
        columns.append(F.col(prompt_col).cast("string").alias("prompt"))
    return examples.select(*columns).mapInArrow(pack, StructType(fields)).withColumnRenamed("example", id_col)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_examples(read_table(spark, tables_dir, "documents"), f"{folder}/word_bpe_49k.json", end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
