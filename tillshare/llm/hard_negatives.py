"""Hard negatives for contrastive training: rows of other labels that score almost like a positive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillshare.llm.ordering import checkpointed, interval_index
from tillshare.llm.vector_codes import usable_vectors

# Classes that rows fall into by the length of their vectors.
_LENGTH_CLASSES = 32
# Coordinates of an anchor, largest first, whose feasible values narrow down the candidates.
_FOCUS = 4
# Rounding allowed for when feasible values are computed; far above what double precision loses.
_SLACK = 1e-7
_FOUND = "anchor long, of long, id long, score long"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows in double precision, filled up with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy()
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return rows


def _width(*vectors: pa.ChunkedArray) -> int:
    return max(pc.max(pc.list_value_length(v)).as_py() or 0 for v in vectors)


class CoordinateLists:
    """Rows of similar length with, for every coordinate, the list of rows sorted by it.

    For the lists, rows have length one.  If a row's inner product with a query reaches a threshold, the
    angle between them is bounded, and with it the values that the row can have in each coordinate.
    """

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows
        length = np.sqrt((rows * rows).sum(axis=1))
        self.longest = length.max(initial=0.0)
        if self.longest >= 1 << 26:
            raise ValueError("scaled vectors are too long for exact inner products")
        self.unit = rows / np.maximum(length, 1)[:, None]
        self.order = self.unit.argsort(axis=0)
        self.values = np.take_along_axis(self.unit, self.order, axis=0)

    def reaching(self, query: np.ndarray, least: float) -> np.ndarray:
        """Numbers of all rows whose inner product with ``query`` may be ``least`` or more, and few others."""
        if least <= 0:
            return np.arange(len(self.rows))
        length = np.sqrt(query @ query)
        if least > length * self.longest * (1 + _SLACK):
            return np.arange(0)
        focus = np.argsort(-np.abs(query))[:_FOCUS]
        widest, own = np.arccos(min(1.0, least / (length * self.longest))), np.arccos(np.clip(query[focus] / length, -1, 1))
        low, high = np.cos(np.minimum(own + widest, np.pi)) - _SLACK, np.cos(np.maximum(own - widest, 0)) + _SLACK
        spans = [np.searchsorted(self.values[:, f], bounds) for f, *bounds in zip(focus, low, high)]
        first = int(np.argmin([end - begin for begin, end in spans]))
        found = self.order[slice(*spans[first]), focus[first]]
        for i, f in enumerate(focus):
            if i != first:
                value = self.unit[found, f]
                found = found[(value >= low[i]) & (value <= high[i])]
        return found

    def scores(self, found: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products of some rows with ``query``."""
        return ((self.rows @ query)[found] if 2 * len(found) > len(self.rows) else self.rows[found] @ query).astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, best first; ties go to the smaller id."""
    return np.lexsort((ids, -scores))[:most]


def _below(count: Column) -> Column:
    """The whole numbers from 0 to one less than ``count``."""
    return F.sequence(F.lit(0).cast("long"), count.cast("long") - 1)


def _top(found: DataFrame, most: int) -> DataFrame:
    """The best ``most`` rows for each anchor and value of ``of``, numbered from 1 as ``rank``."""
    order = Window.partitionBy("anchor", "of").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", bucket: int = 8192, block: int = 65536) -> DataFrame:
    """One row per anchor, positive and hard negative: anchor_id, positive_id, rank, negative_id and both scores.

    Components are multiplied by ``scale`` and rounded down, so that scores, the inner products with
    the anchor, are exact whole numbers.  The positives of an anchor are the rows of its label with
    the highest scores.  The negatives of a positive are the best rows of other labels that score
    between ``least`` and ``most`` per cent of the positive's score.  Ties go to the smaller id.

    Rows are dealt into buckets of about ``bucket`` rows of similar length.  Blocks of anchors meet every
    bucket whose longest row can still reach the score that they need.  There, the values that such a row
    can have in the anchor's largest coordinates narrow down the candidates, whose scores are then
    computed.  No row is left out.

    Rows with a NULL id or label, or a vector that is NULL, empty or holds NULL or non-finite components,
    take no part.  Vectors shorter than others count as filled up with zeros.  Repeated rows are
    each a candidate; as an anchor, an id counts once, with its smallest label and vector.  ``is_anchor``
    sees all columns of the input.  Without anchors, or on an empty table, the result is empty.
    """
    usable = usable_vectors(vectors, vector_col).where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = usable.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = checkpointed(rows.withColumn("length", length))

    # Classes by length, longest first, each of as many buckets as its rows need.
    cuts = rows.approxQuantile("length", [i / _LENGTH_CLASSES for i in range(1, _LENGTH_CLASSES)], 0.01)
    cuts = sorted(set(cuts), reverse=True)
    rows = rows.withColumn("class", interval_index(cuts, lambda c: F.col("length") <= c))
    classes = rows.groupBy("class").agg(F.ceil(F.count(F.lit(1)) / bucket).alias("buckets"), F.max("length").alias("longest")).orderBy("class").collect()
    first, buckets = {}, 0
    for c in classes:
        first[c["class"]], buckets = (buckets, c["buckets"]), buckets + c["buckets"]
    begins, counts = (F.array(*[F.lit(first.get(c, (0, 1))[i]) for c in range(len(cuts) + 1)]) for i in (0, 1))
    rows = rows.withColumn("bucket", begins[F.col("class")] + F.pmod(F.xxhash64("id", "vector"), counts[F.col("class")]))

    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector", "length")).alias("row")).select(F.col("id").alias("id"), "row.*")
    anchors = checkpointed(anchors)
    blocks = -(-anchors.count() // block)
    if not blocks:
        return _named(rows.sparkSession.createDataFrame([], "anchor long, positive long, rank int, id long, of long, score long"))
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    rows = rows.select("bucket", "id", "label", "vector", F.explode(_below(F.lit(blocks))).alias("block"))

    def met(asking: DataFrame, needed: Column, search) -> DataFrame:
        """What ``search`` finds for anchors in all buckets with rows long enough for the score ``needed``."""
        reached = sum((F.when(F.col("length") * c["longest"] * (1 + _SLACK) >= needed, c["buckets"]).otherwise(0) for c in classes), F.lit(0))
        visits = asking.withColumn("bucket", F.explode(F.when(reached > 0, _below(reached))))
        keys, tasks = ["bucket", "block"], buckets * blocks
        sides = [side.repartition(tasks, *keys).groupBy(*keys) for side in (rows, visits)]
        return sides[0].cogroup(sides[1]).applyInArrow(search, _FOUND)

    def nearest(some: pa.Table, asking: pa.Table) -> pa.Table:
        ids, labels = some["id"].to_numpy(), some["label"].to_numpy()
        width = _width(some["vector"], asking["vector"])
        lists, found = CoordinateLists(_matrix(some["vector"], width)), []
        for anchor, label, query in zip(asking["id"].to_numpy(), asking["label"].to_numpy(), _matrix(asking["vector"], width)):
            other = (labels == label) & (ids != anchor)
            tried = lists.scores(np.flatnonzero(other)[: 8 * positives], query)
            near = lists.reaching(query, np.sort(tried)[-positives] if len(tried) >= positives else 0)
            near = near[other[near]]
            score = lists.scores(near, query)
            found += [(anchor, 0, ids[near[i]], score[i]) for i in _best(ids[near], score, positives)]
        return _table(found)

    def almost(some: pa.Table, asking: pa.Table) -> pa.Table:
        ids, labels = some["id"].to_numpy(), some["label"].to_numpy()
        width = _width(some["vector"], asking["vector"])
        lists, found = CoordinateLists(_matrix(some["vector"], width)), []
        for anchor, label, goals, query in zip(asking["id"].to_numpy(), asking["label"].to_numpy(), asking["goals"].to_pylist(), _matrix(asking["vector"], width)):
            near = lists.reaching(query, min(goals) * least / 100)
            near = near[labels[near] != label]
            score = lists.scores(near, query)
            for goal in goals:
                inside = np.flatnonzero((least * goal <= 100 * score) & (100 * score <= most * goal))
                found += [(anchor, goal, ids[near[i]], score[i]) for i in inside[_best(ids[near[inside]], score[inside], negatives)]]
        return _table(found)

    like = checkpointed(_top(met(anchors, F.lit(-1.0), nearest), positives).select("anchor", F.col("id").alias("positive"), F.col("score").alias("of")))
    goals = like.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("of").alias("goals"))
    asking = anchors.join(goals, "id")
    unlike = _top(met(asking, F.array_min("goals") * least / 100, almost), negatives)
    return _named(like.join(unlike, ["anchor", "of"]))


def _table(found: list[tuple]) -> pa.Table:
    columns = zip(*found) if found else [[]] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor", "of", "id", "score"])


def _named(found: DataFrame) -> DataFrame:
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("of").alias("positive_score"), F.col("score").alias("negative_score"))
