"""Packing tokenised documents into training sequences by vector best fit."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillshare.llm.tokens import word_encoder

# Tokens packed together: bounds a task's memory, whatever the size of its partition.
_TOKENS_AT_ONCE = 12_000_000
# Pieces handed back at once (up to 16 KB each at 4096 tokens).
_PIECES_AT_ONCE = 1_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold.

    ``attention`` bounds the sum of squared piece lengths, the cost of attention that stays inside
    each document.  ``rule`` picks among the sequences that fit: ``residual`` takes the one whose
    capacities left over, weighted, have the smallest norm; ``dot`` the one whose free capacities
    line up best with what the piece needs (largest weighted dot product).
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    rule: str = "residual"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces placed first.

    A piece goes to the open sequence that ``capacity.rule`` prefers among those with room in every
    dimension; if there is none, it opens a new one.  Ties go to the sequence opened first.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)[:, None]
    free = np.zeros((3, max(1, len(lengths))))
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, oldest = 0, 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        room = free[:, oldest:opened]
        fits = np.flatnonzero((room[0] >= need[0]) & (room[1] >= 1.0) & (room[2] >= need[2]))
        if len(fits):
            left = room[:, fits] / full[:, None]
            share = (need / full)[:, None]
            score = (weights * (left - share) ** 2).sum(0) if capacity.rule == "residual" else -(weights * left * share).sum(0)
            chosen = oldest + int(fits[np.argmin(score)])
        else:
            chosen, opened = opened, opened + 1
            free[:, chosen] = full
        sequence[i], offset[i] = chosen, capacity.tokens - int(free[0, chosen])
        free[:, chosen] -= need
        while oldest < opened and free[0, oldest] < 1:
            oldest += 1
    return sequence, offset


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: Capacity = Capacity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, piece, start, length, ids, sequence_id, offset.

    Each document is its token ids followed by ``end_id``; NULL and empty texts are that id alone.
    Documents longer than a sequence are cut into pieces of exactly that length and a rest.  ``ids``
    holds a piece's ids as little-endian unsigned 32-bit integers, and the pieces of a sequence lie at
    gapless offsets from 0.  Documents are shuffled once, by a hash of id and text; every task packs
    what it gets, a bounded number of tokens at a time.  Repeated rows are packed each for itself,
    NULL ids are kept, and an empty table gives an empty result.
    """
    chosen = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    dealt = chosen.withColumn("key", F.xxhash64("id", "text")).repartition("key").sortWithinPartitions("key").select("id", "text")
    kind = dealt.schema["id"].dataType.simpleString()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 36
        pieces: list[tuple] = []
        tokens = 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                size = 4 * capacity.tokens
                pieces += [(key, n, n * capacity.tokens, ids[n * size : (n + 1) * size]) for n in range(-(-len(ids) // size))]
                tokens += len(ids) // 4
                if tokens >= _TOKENS_AT_ONCE:
                    yield from packed(pieces, first)
                    first, tokens = first + len(pieces), 0
                    pieces = []
        yield from packed(pieces, first)

    def packed(pieces: list[tuple], first: int) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(p[3]) // 4 for p in pieces], np.int64)
        sequence, offset = best_fit(lengths, capacity)
        for at in range(0, len(pieces), _PIECES_AT_ONCE):
            some = slice(at, at + _PIECES_AT_ONCE)
            key, number, start, ids = zip(*pieces[some])
            columns = [pa.array(key, id_type), pa.array(number, pa.int32()), pa.array(start, pa.int64()), pa.array(lengths[some])]
            columns += [pa.array(ids, pa.binary()), pa.array(first + sequence[some]), pa.array(offset[some])]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    id_type = to_arrow_type(dealt.schema["id"].dataType)
    schema = f"id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    return dealt.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
