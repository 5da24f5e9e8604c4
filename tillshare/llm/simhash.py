"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshare.llm.components import connected_components
from tillshare.llm.groups import dealt_in_chunks, whole_groups
from tillshare.llm.ordering import checkpointed

# Shingles counted at once: bounds the memory that one very long text takes.
_SHINGLES_AT_ONCE = 65_536


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text as a signed long; no words give zero.

    Words are runs of anything but ASCII white space, A-Z in lower case.  Each run of ``shingle``
    words, repeats included, is hashed by XXH64 with seed 42 (fewer words: all of them together),
    and a bit of the fingerprint is set if more than half of the hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, n, _SHINGLES_AT_ONCE):
        some = range(start, min(n, start + _SHINGLES_AT_ONCE))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in some], "<u8")
        octets = hashes.view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text column as a signed long (see ``text_fingerprint``)."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def block_masks(max_bits: int, shared: int = 3) -> list[int]:
    """Masks over ``shared`` of the blocks that the 64 bits are split into, as signed longs.

    With ``max_bits + shared`` blocks, two fingerprints that differ in at most ``max_bits`` bits
    agree on ``shared`` whole blocks, so one mask at least leaves them equal.
    """
    edges = np.linspace(0, 64, max_bits + shared + 1).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(some) for some in combinations(blocks, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _group_links(group: np.ndarray, bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row, a row of its group that it is connected to through close pairs (its root).

    Rows are sorted by group.  All pairs at one distance in that order are compared together.
    """
    root = np.arange(len(group))
    near, distance = np.arange(len(group)), 1
    while True:
        near = near[near + distance < len(group)]
        near = near[group[near] == group[near + distance]]
        if not len(near):
            return root
        other = near + distance
        close = (root[near] != root[other]) & (np.bitwise_count(bits[near] ^ bits[other]) <= max_bits)
        if close.any():
            for a, b in zip(near[close].tolist(), other[close].tolist()):
                while root[a] != a:
                    a = root[a]
                while root[b] != b:
                    b = root[b]
                root[max(a, b)] = min(a, b)
            while (root != root[root]).any():
                root = root[root]
        distance += 1


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4, chunk: int = 2048) -> DataFrame:
    """(id, fingerprint long, component): documents whose fingerprints are linked by close pairs.

    Fingerprints link when they differ in at most ``max_bits`` bits; the component is the smallest id
    reachable over links, the document itself included.  Documents with equal fingerprints are one
    node from the start, however many they are.  Nodes that agree on enough blocks of bits meet and
    are compared bit by bit; a meeting reports only links that connect it, never all its pairs, and
    very large ones are split (``chunk``).  NULL and empty texts have fingerprint zero and link like
    any other; rows with a NULL id keep their fingerprint and have no component of their own
    (NULL unless linked); repeated rows stay.  An empty table gives an empty result.
    """
    prints = checkpointed(documents.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")))
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("node"))
    masks = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(block_masks(max_bits))])
    keyed = nodes.where("node IS NOT NULL").withColumn("block", F.explode(masks))

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block", "left", "right"]):
            keys = np.stack([table[k].to_numpy().astype(np.int64) for k in ("block", "left", "right")])
            group = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))])
            root = _group_links(group, table["fingerprint"].to_numpy().view(np.uint64), max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            node = table["node"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], names=["a", "b"])

    meetings = dealt_in_chunks(keyed, "block", F.col("node"), chunk).select("block", "left", "right", "fingerprint", "node")
    components = connected_components(meetings.mapInArrow(links, "a long, b long"))
    classes = nodes.join(components.hint("merge"), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return prints.join(classes.hint("merge"), "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component")
