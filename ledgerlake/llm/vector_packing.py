"""Packing of training examples under simultaneous limits on tokens, segments and loss-bearing tokens."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerlake.llm.word_cache import tokenizer_cache

WAITING = 1024


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


@dataclass(frozen=True)
class Piece:
    """Tokens ``start`` to ``start + length`` of an example, of which ``loss`` bear loss."""

    example: object
    start: int
    length: int
    loss: int


def cut(piece: Piece, length: int) -> tuple[Piece, Piece]:
    """Split a piece after ``length`` tokens; the loss-bearing ones are taken to be the last."""
    second = min(piece.loss, piece.length - length)
    return (Piece(piece.example, piece.start, length, piece.loss - second),
            Piece(piece.example, piece.start + length, piece.length - length, second))


class Packer:
    """Fill one sequence at a time from a bounded set of waiting pieces.

    Of the pieces that fit, the one whose needs have the largest dot product
    with what the sequence has left is placed next, both as shares of the
    limits.  When none fits, a waiting piece is cut to fill the sequence.
    """

    def __init__(self, limits: Limits) -> None:
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.int64)
        self.pieces: list[Piece] = []

    def add(self, example: object, tokens: int, loss: int) -> Iterator[list[Piece]]:
        """Take an example; yield the sequences that this fills."""
        rest = Piece(example, 0, tokens, loss)
        whole = int(min(self.limits[0], self.limits[2]))
        while rest.length >= whole:
            full, rest = cut(rest, whole)
            yield [full]
        if rest.length:
            self.pieces.append(rest)
        if len(self.pieces) >= WAITING:
            yield from self.fill(WAITING // 2)

    def fill(self, leave: int) -> Iterator[list[Piece]]:
        """Yield full sequences until at most ``leave`` pieces wait; with 0, also the rest in powers of two."""
        while len(self.pieces) > leave:
            needs = np.array([(p.length, 1, p.loss) for p in self.pieces], np.int64)
            waiting = np.ones(len(needs), bool)
            while waiting.sum() > leave:
                left, chosen = self.limits.copy(), []
                while left[0] and left[1]:
                    fits = waiting & (needs <= left).all(axis=1)
                    if not fits.any():
                        break
                    score = np.where(fits, (needs / self.limits) @ (left / self.limits), -1.0)
                    best = int(score.argmax())
                    chosen.append(self.pieces[best])
                    waiting[best] = False
                    left -= needs[best]
                gap = int(min(left[0], left[2]))
                if gap and left[1] and waiting.any():
                    longest = int(np.where(waiting, needs[:, 0], 0).argmax())
                    first, second = cut(self.pieces[longest], min(gap, self.pieces[longest].length - 1))
                    chosen.append(first)
                    self.pieces[longest] = second
                    needs[longest] = second.length, 1, second.loss
                elif left[0] and not waiting.any():
                    yield from powers_of_two(chosen)
                    break
                yield chosen
            self.pieces = [p for p, w in zip(self.pieces, waiting, strict=True) if w]


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut an unfilled sequence into ones whose lengths are powers of two, so that none needs padding."""
    total = sum(p.length for p in pieces)
    pieces = pieces[::-1]
    while total:
        size = room = 1 << total.bit_length() - 1
        chosen = []
        while room:
            piece = pieces.pop()
            if piece.length > room:
                piece, later = cut(piece, room)
                pieces.append(later)
            chosen.append(piece)
            room -= piece.length
        yield chosen
        total -= size


SCHEMA = ("_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "loss_tokens long")
TYPES = [pa.int64()] * 8
NAMES = [c.split()[0] for c in SCHEMA.split(", ")]


def pack_texts(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 0, id_col: str = "doc_id",
               text_col: str = "text", loss_of: Callable[[int], int] | None = None) -> DataFrame:
    """Tokenize every text and pack all of it into sequences; return one row per piece.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library;
    ``end_id`` follows each text.  ``loss_of`` gives the number of
    loss-bearing tokens, the last ones, from an example's length; by default
    all bear loss.  Each partition is packed by itself from a bounded number
    of waiting pieces, so nothing is shuffled: ``sequence_id`` holds the
    partition and a number in it.  Texts are cut freely, and what a partition
    has left at its end is cut into powers of two.

    A row has the piece's ``start`` and ``length`` in its text's ids, their
    ``ids_crc32``, the text's ``doc_tokens``, the ``sequence_id`` and
    ``offset`` in it, and its ``loss_tokens``.  Null and empty texts have the
    end id alone.  Each repeated row is packed by itself.  Extra columns are
    ignored.  An empty table gives an empty result.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = worker_cache(tokenizer), Packer(limits)
        number = TaskContext.get().partitionId() << 32
        end = end_id.to_bytes(4, "little")

        def rows(sequences: Iterator[list[Piece]]) -> list[tuple]:
            nonlocal number
            out = []
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    doc_id, ids = p.example
                    part = memoryview(ids)[4 * p.start:4 * (p.start + p.length)]
                    out.append((doc_id, p.start, p.length, zlib.crc32(part), len(ids) // 4, number, offset, p.loss))
                    offset += p.length
                number += 1
            return out

        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.encode(text.as_py()) + end
                size = len(ids) // 4
                out += rows(packer.add((doc_id, ids), size, loss_of(size) if loss_of else size))
            if out:
                yield table(out)
        if out := rows(packer.fill(0)):
            yield table(out)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES, strict=True)], NAMES)

    return docs.select(id_col, text_col).mapInArrow(packed, SCHEMA).withColumnRenamed("_id", id_col)


CACHES: dict[str, object] = {}


def worker_cache(path: str):
    """The word cache of this worker process, kept from task to task."""
    if path not in CACHES:
        CACHES[path] = tokenizer_cache(path, spaced=True)
    return CACHES[path]
