"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillshare.llm.ordering import checkpointed

# Scaled components below this keep every squared distance of up to 1024 components within 64 bits.
_LARGEST = 1 << 26
# Split points of a tree node.
_FAN = 4
# Share by which distances may be off after rounding; far above what double precision loses.
_SLACK = 1e-9


def _squares(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of all queries to a few points, one column a point."""
    return np.stack([((queries - p) ** 2).sum(axis=1) for p in points], axis=1)


class EntryTree:
    """Geometric near-neighbour access tree over codebook entries.

    A node holds up to four entries as split points, chosen far apart, and a subtree of the entries
    nearest to each.  It knows, for every split point and subtree, the least and greatest distance
    between them.  A query closer to a split point, or farther from it, than those distances and the best
    distance so far allow cannot have its nearest entry in that subtree, and skips it whole.
    """

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None) -> None:
        numbers = np.arange(len(entries)) if numbers is None else numbers
        chosen, nearest = [0], _squares(entries, entries[:1])[:, 0]
        while len(chosen) < min(_FAN, len(entries)):
            nearest[chosen] = -1
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _squares(entries, entries[chosen[-1:]])[:, 0])
        self.points, self.numbers = entries[chosen], numbers[chosen]
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        apart = _squares(entries[rest], self.points)
        self.below = []
        for child in range(len(chosen)) if len(rest) else ():
            inside = apart.argmin(axis=1) == child
            if inside.any():
                distance = np.sqrt(apart[inside])
                ranges = distance.min(axis=0) * (1 - _SLACK), distance.max(axis=0) * (1 + _SLACK)
                self.below.append((child, *ranges, EntryTree(entries[rest[inside]], numbers[rest[inside]])))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each query's nearest entry; ties go to the lower number."""
        found = np.full(len(queries), np.iinfo(np.int64).max), np.full(len(queries), np.iinfo(np.int64).max)
        self._improve(queries, np.arange(len(queries)), *found)
        return found

    def _improve(self, queries: np.ndarray, at: np.ndarray, entry: np.ndarray, best: np.ndarray) -> None:
        apart = _squares(queries[at], self.points)
        for number, distance in zip(self.numbers, apart.T):
            closer = (distance < best[at]) | ((distance == best[at]) & (number < entry[at]))
            entry[at[closer]], best[at[closer]] = number, distance[closer]
        home, distance = apart.argmin(axis=1), np.sqrt(apart)
        # Each query first descends where its nearest split point leads, so that it skips more afterwards.
        for at_home in (True, False):
            for child, low, high, tree in self.below:
                reach = np.sqrt(best[at])[:, None] * (1 + _SLACK)
                possible = ((distance * (1 - _SLACK) - reach <= high) & (distance * (1 + _SLACK) + reach >= low)).all(axis=1)
                visitors = at[possible & ((home == child) == at_home)]
                if len(visitors):
                    tree._improve(queries, visitors, entry, best)


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, number]`` are whole numbers: a vector's components times ``scale``, rounded down."""

    entries: np.ndarray
    scale: int

    @property
    def width(self) -> int:
        """Components of the vectors that can be coded."""
        return self.entries.shape[0] * self.entries.shape[2]

    def coded(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per vector and part: the scaled components, the nearest entry and its squared distance."""
        parts, _, length = self.entries.shape
        whole = scaled(vectors, self.scale).reshape(len(vectors), parts, length)
        found = [EntryTree(entries).nearest(whole[:, part]) for part, entries in enumerate(self.entries)]
        return whole, np.stack([entry for entry, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)


def scaled(vectors: pa.Array, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down; one row a vector."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() >= _LARGEST:
        raise ValueError(f"components times {scale} must stay below {_LARGEST}")
    return values.astype(np.int64).reshape(len(vectors), -1)


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is neither NULL nor empty and holds only finite components."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & (F.size(vector_col) > 0))


def train_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding") -> Codebooks | None:
    """Codebooks for the equal consecutive parts of all usable vectors; None if there are none.

    A part's entries start as that part of the vectors with the smallest ids.  Every round assigns all
    vectors' parts to their nearest entries and moves each entry to the mean of its parts, rounded
    down; entries without parts stay.  All arithmetic is on whole numbers, so the result does not depend on
    how rows are spread.  Only sums per entry reach the driver.  Vectors of another length than the
    first one are left out; that length must be a multiple of ``parts``.  With fewer
    vectors than ``entries``, codebooks have as many entries as there are vectors.
    """
    if entries > 256:
        raise ValueError("a code has one byte a part, so a codebook has at most 256 entries")
    rows = usable_vectors(vectors, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = [r["vector"] for r in rows.where("id IS NOT NULL").orderBy("id", "vector").limit(entries).collect()]
    first = [v for v in first if len(v) == len(first[0])]
    if not first:
        return None
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components cannot be cut into {parts} equal parts")
    start = scaled(pa.array(first, pa.list_(pa.float64())), scale).reshape(len(first), parts, -1)
    books = Codebooks(start.transpose(1, 0, 2).copy(), scale)
    same = rows.where(F.size("vector") == books.width).select("vector")
    for _ in range(rounds):
        books = _moved(same, books)
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks with every entry at the mean of the parts nearest to it."""
    parts, entries, length = books.entries.shape

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per part and entry: the sums of its components, then how many parts it has.
        total = np.zeros((parts, entries, length + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                whole, nearest, _ = books.coded(batch.column(0))
                for part in range(parts):
                    np.add.at(total[part], nearest[:, part], np.insert(whole[:, part], length, 1, axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    totals = vectors.mapInArrow(summed, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros(parts * entries * (length + 1), np.int64)
    for place, total in totals.collect():
        sums[place] = total
    sums = sums.reshape(parts, entries, length + 1)
    members = sums[:, :, length:]
    return Codebooks(np.where(members > 0, sums[:, :, :length] // np.maximum(members, 1), books.entries), books.scale)


def encode_vectors(vectors: DataFrame, books: Codebooks | None, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per usable vector: id, label, code, error.

    ``code`` holds one byte a part, the number of its nearest entry; ``error`` is the sum of the squared
    distances to these entries, in scaled units.  Vectors that are NULL, empty or hold NULL or non-finite
    components have no row; those whose length the codebooks do not fit have a NULL code and error.
    NULL ids and labels and repeated rows are kept, other columns are left out.  An empty table, and
    ``books`` of None, give an empty result.
    """
    rows = usable_vectors(vectors, vector_col).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    kinds = [rows.schema[c].dataType for c in ("id", "label")]
    width = books.width if books else 0

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.equal(pc.list_value_length(batch.column(2)), width).to_numpy(zero_copy_only=False)
            code, error = np.full(len(fits), None, object), np.full(len(fits), None, object)
            if fits.any():
                _, nearest, distance = books.coded(batch.column(2).filter(pa.array(fits)))
                code[fits], error[fits] = [row.tobytes() for row in nearest.astype(np.uint8)], distance.sum(axis=1)
            columns = [batch.column(0), batch.column(1), pa.array(code, pa.binary()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays([c.cast(to_arrow_type(k)) for c, k in zip(columns, kinds)] + columns[2:], names=["id", "label", "code", "error"])

    coded = rows.mapInArrow(encoded, f"id {kinds[0].simpleString()}, label {kinds[1].simpleString()}, code binary, error long")
    return coded.withColumnsRenamed({"id": id_col, "label": label_col})


def with_label_error(coded: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``label_error``: the error summed over all rows of the same label, NULL labels together.

    Sums are made per label first and joined back, so no label's rows are gathered.
    """
    coded = checkpointed(coded)
    sums = coded.groupBy(F.col(label_col).alias("_of")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col(label_col).eqNullSafe(F.col("_of"))).drop("_of")
