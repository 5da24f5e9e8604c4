"""Near-duplicate vectors, found by sorted projection passes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillshare.llm.components import connected_components
from tillshare.llm.groups import dealt_in_chunks, whole_groups
from tillshare.llm.ordering import checkpointed
from tillshare.llm.toxicity import drawn_by_hash

# Vectors drawn to place the hash planes: bounds what the driver holds, not what is compared.
_DRAWN = 4096
# Hashes of one bit that are concatenated into a sort key.
_BITS = 62
# Another round of passes follows while the last one joined more than one in so many of the vectors joined so far.
_SETTLED = 10_000


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of a table column as unit rows in double precision."""
    values = column.combine_chunks()
    rows = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def _centres(nodes: DataFrame) -> dict[int, np.ndarray]:
    """The mean direction of each group, from a bounded sample; small groups may be absent."""
    units: dict[int, list[np.ndarray]] = {}
    for group, vector in drawn_by_hash(nodes, _DRAWN, "node").select("group", "vector").collect():
        unit = np.array(vector, float)
        units.setdefault(group, []).append(unit / np.linalg.norm(unit))
    return {group: np.mean(some, axis=0) for group, some in units.items()}


def _sort_keys(unit: np.ndarray, centre: np.ndarray | float, seed: int, passes: int) -> np.ndarray:
    """Per vector and pass, the sides of random planes through ``centre`` on which it lies, as one number."""
    planes = np.random.default_rng([seed, unit.shape[1]]).standard_normal((unit.shape[1], passes * _BITS))
    sides = ((unit - centre) @ planes > 0).reshape(len(unit), passes, _BITS)
    return sides @ (np.int64(1) << np.arange(_BITS, dtype=np.int64))


def _joined_neighbours(unit: np.ndarray, least: float, window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a sorted stretch and, for each, the first row that it is connected to inside its window.

    Every row is compared with at least the ``window`` rows before it.  Single precision picks the
    candidates and double precision decides.
    """
    rough = unit.astype(np.float32)
    for at in range(0, len(unit), window):
        begin, end = max(0, at - window), min(len(unit), at + window)
        near = rough[begin:end] @ rough[at:end].T >= least - 1e-4
        near[np.arange(at - begin, end - begin), np.arange(end - at)] = False
        linked = near.any(axis=1)
        linked[at - begin :] |= near.any(axis=0)
        rows = begin + np.flatnonzero(linked)
        close = unit[rows] @ unit[rows].T >= least
        np.fill_diagonal(close, False)
        first = _roots(close)
        joined = first != np.arange(len(rows))
        yield rows[joined], rows[first[joined]]


def _tasks(rows: int) -> int:
    """Enough tasks to share the comparisons of a small table, and of bounded size for a large one."""
    return max(1, min(rows // 16_384, 1_000), rows // 250_000)


def _joined_by_passes(nodes: DataFrame, n_nodes: int, centres: dict[int, np.ndarray], least: float, window: int, seed: int, passes: int) -> DataFrame:
    """Links (a, b) between close vectors that are neighbours in one of ``passes`` random orders."""

    @F.pandas_udf("array<long>")
    def keys(groups: pd.Series, vectors: pd.Series) -> pd.Series:
        result = np.zeros((len(vectors), passes), np.int64)
        for group, of in groups.groupby(groups).indices.items():
            unit = np.stack(vectors.iloc[of]).astype(np.float64)
            unit /= np.linalg.norm(unit, axis=1)[:, None]
            result[of] = _sort_keys(unit, centres.get(group, 0.0), seed, passes)
        return pd.Series(list(result))

    def neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
            node = table["node"].to_numpy()
            for begin, end in _runs(table, ["order", "group"]):
                for rows, first in _joined_neighbours(_unit(table["vector"].slice(begin, end - begin)), least, window):
                    yield pa.RecordBatch.from_arrays([pa.array(node[begin + rows]), pa.array(node[begin + first])], names=["a", "b"])
            rest = table.slice(max(0, table.num_rows - window))

    order = ["order", "group", "key", "node"]
    keyed = nodes.select("group", "node", "vector", F.posexplode(keys("group", "vector")).alias("order", "key"))
    placed = keyed.repartitionByRange(_tasks(n_nodes * passes), *order).sortWithinPartitions(*order)
    return placed.select("order", "group", "node", "vector").mapInArrow(neighbours, "a long, b long")


def _roots(close: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected to."""
    root, left = np.arange(len(close)), close.any(axis=1)
    for i in np.flatnonzero(left):
        reached = np.array([i]) if left[i] else np.array([], int)
        while len(reached):
            root[reached], left[reached] = i, False
            reached = np.flatnonzero(close[reached].any(axis=0) & left)
    return root


def embedding_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.98, window: int = 512, passes: int = 4, block: int = 1024) -> DataFrame:
    """One row per vector: id, n_links, component_id, kept.

    Two vectors with equal labels link when their cosine, in double precision, is ``least`` or more.
    Equal vectors are one node from the start.  Each pass sorts the nodes of every label by the sides
    of random planes on which they lie, so that close vectors tend to become neighbours, and compares
    each with at least the ``window`` before it in its task.  Links of all passes are united.  Rounds of
    ``passes`` fresh orders follow until one joins almost nothing new.  The links inside each component
    are then counted exactly, in chunks of ``block``; only links between components that no pass
    joined can be missed.  Sorting and comparing grow with the number of vectors, counting with the
    squares of the components' sizes.

    Vectors that are NULL, zero, or hold NULL or non-finite components, and rows without a label or an
    id, link with nothing.  Vectors of one label must have equal lengths to be compared; others never
    link.  Repeated rows count as vectors of their own.  Other columns are ignored, whatever their
    names, and an empty table gives an empty result.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector_col, lambda x: x != 0) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, F.col(vector_col)).alias("vector"), F.col(label_col).alias("label"))
    group = F.xxhash64("label", F.size("vector")).alias("group")
    nodes = rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = checkpointed(nodes.select("*", group))

    n_nodes, centres = nodes.count(), _centres(nodes)
    components, joined = None, 0
    for seed in count():
        links = _joined_by_passes(nodes, n_nodes, centres, least, window, seed, passes)
        components = connected_components(links if components is None else links.union(components))
        before, joined = joined, components.where("node <> component").count()
        if (joined - before) * _SETTLED <= joined:
            break

    members = checkpointed(nodes.join(components, "node").select("component", "node", "vector", "copies"))
    meetings = dealt_in_chunks(members, "component", F.col("node"), block)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["component", "left", "right"]
        for table in whole_groups(batches, keys):
            node, copies, side = (table[c].to_numpy() for c in ("node", "copies", "side"))
            left, right = table["left"].to_numpy(), table["right"].to_numpy()
            for begin, end in _runs(table, keys):
                unit = _unit(table["vector"].slice(begin, end - begin))
                close = unit @ unit.T >= least
                np.fill_diagonal(close, False)
                if left[begin] != right[begin]:
                    close &= side[begin:end, None] != side[None, begin:end]
                yield pa.RecordBatch.from_arrays([pa.array(node[begin:end]), pa.array(close @ copies[begin:end])], names=["node", "links"])

    links = meetings.mapInArrow(counted, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    found = nodes.join(components, "node", "left").join(links, "node", "left")
    found = found.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    joined = rows.join(found, ["label", "vector"], "left")
    component = F.coalesce("component", "id").alias("component_id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component).withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def _runs(table: pa.Table, keys: list[str]) -> Iterator[tuple[int, int]]:
    """Begin and end of each group in a table sorted by its keys."""
    columns = np.stack([table[k].to_numpy().astype(np.int64) for k in keys])
    edges = np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1
    bounds = [0, *edges.tolist(), table.num_rows]
    return zip(bounds, bounds[1:])
