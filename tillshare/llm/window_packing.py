"""Packing tokenised documents into training windows in the order they come, by sums of squares."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillshare.llm.tokens import word_encoder

# Tokens that partly filled windows may hold before they are settled: bounds a task's memory.
_OPEN_TOKENS = 8_000_000
# Pieces handed back at once.
_PIECES_AT_ONCE = 2_000


class Piece(NamedTuple):
    """A stretch of a document's token ids; ``ids`` holds them as 4-byte integers."""

    id: object
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        """The first ``tokens`` ids and the rest."""
        return self._replace(ids=self.ids[: 4 * tokens]), self._replace(start=self.start + tokens, ids=self.ids[4 * tokens :])


class Windows:
    """Partly filled windows of ``size`` tokens, counted by how full they are.

    ``levels[h]`` is the number of windows that hold h tokens.  A piece goes to the level, or opens a
    window of its own, so that the sum of the squared counts grows least.  That keeps the levels
    evenly used, so that for most pieces a window is at hand which they fill exactly.  Ties go to the
    fullest window.  Empty and full windows do not count.
    """

    def __init__(self, size: int) -> None:
        self.size = size
        self.tokens = 0
        self.levels = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def level_for(self, length: int) -> int:
        """The level of the window that a piece of ``length`` tokens joins; 0 opens a new one."""
        used = np.append(np.flatnonzero(self.levels[: self.size - length + 1])[::-1], 0)
        change = 2 * (self.levels[used + length] - self.levels[used] + 1) - (used + length == self.size) - (used == 0)
        return int(used[change.argmin()])

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece; returns the pieces of its window if that is now full."""
        length = len(piece.ids) // 4
        level = self.level_for(length)
        window = self.open[level].pop() if level else []
        window.append(piece)
        self.levels[level] -= level > 0
        if level + length == self.size:
            self.tokens -= level
            return window
        self.open[level + length].append(window)
        self.levels[level + length] += 1
        self.tokens += length
        return None

    def settle(self) -> Iterator[list[Piece]]:
        """Empty all windows into as few as hold their tokens, none of which needs padding.

        Their pieces follow one another, fullest window first, and are cut where a window ends.  What
        is left in the end goes to windows whose lengths are powers of two.
        """
        waiting = [piece for level in sorted(self.open, reverse=True) for window in self.open[level] for piece in window]
        left, self.tokens = self.tokens, 0
        self.levels[:] = 0
        self.open.clear()
        waiting.reverse()
        while left:
            room = size = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            window = []
            while room:
                piece = waiting.pop()
                if len(piece.ids) // 4 > room:
                    piece, rest = piece.cut(room)
                    waiting.append(rest)
                window.append(piece)
                room -= len(piece.ids) // 4
            yield window
            left -= size


def packed_windows(pieces: Iterable[Piece], size: int, open_tokens: int = _OPEN_TOKENS) -> Iterator[list[Piece]]:
    """Whole documents placed into windows, each returned once it is complete.

    A document of ``size`` tokens or more first fills windows of its own; the rest is placed like a
    short document.  Windows are settled at the end, and whenever they hold ``open_tokens``.
    """
    windows = Windows(size)
    for piece in pieces:
        while len(piece.ids) >= 4 * size:
            first, piece = piece.cut(size)
            yield [first]
        if piece.ids:
            full = windows.add(piece)
            if full:
                yield full
        if windows.tokens >= open_tokens:
            yield from windows.settle()
    yield from windows.settle()


def pack_as_they_come(documents: DataFrame, tokenizer: str, end_id: int = 1, size: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, start, length, ids, doc_tokens, sequence_id, offset.

    For training that pads each sequence to ``size`` tokens unless its length is a power of two: no
    sequence needs padding.  Each document is its token ids followed by ``end_id``; NULL and empty
    texts are that id alone.  Documents stay whole where a window is at hand that they fill or that
    others will fill; see ``Windows``.  ``ids`` holds little-endian unsigned 32-bit integers, and
    the pieces of a sequence lie at gapless offsets from 0.

    Every task packs the rows of its own partition in their order, so nothing is shuffled; shuffle
    the documents first if neighbours should not share sequences.  Repeated rows are packed each for
    itself, NULL ids are kept, other columns are left out, and an empty table gives an empty result.
    """
    chosen = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type, kind = to_arrow_type(chosen.schema["id"].dataType), chosen.schema["id"].dataType.simpleString()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                yield Piece(key.as_py(), 0, ids, len(ids) // 4)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        first = TaskContext.get().partitionId() << 36
        for number, window in enumerate(packed_windows(pieces(batches), size), first):
            offset = 0
            for piece in window:
                length = len(piece.ids) // 4
                yield piece.id, piece.start, length, piece.ids, piece.doc_tokens, number, offset
                offset += length

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        found = rows(batches)
        while some := list(islice(found, _PIECES_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names=names)

    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return chosen.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
