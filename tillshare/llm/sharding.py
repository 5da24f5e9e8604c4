"""Dealing documents into shards of nearly equal bytes by a histogram sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillshare.llm.ordering import checkpointed, interval_index

# Bits of the key that one count resolves: 512 probes within each open interval.
_DIGIT = 9
_KEY_BITS = 63


def _splitters(keys: DataFrame, targets: list[float], tolerance: float) -> list[tuple[int, int]]:
    """Keys (first, second) below which lie ``targets`` bytes, each within ``tolerance`` if rows allow it.

    Every step counts the bytes below evenly spaced probes inside the intervals that still hold a
    target.  An interval of rows that share ``first`` is resolved further by ``second``.
    """
    found: list[tuple[int, int] | None] = [None] * len(targets)
    # For each target: the fixed value of the first key (or None), the interval's low end, bytes below it.
    open_: dict[int, tuple[int | None, int, float]] = {i: (None, 0, 0.0) for i in range(len(targets))}
    for column in ("first", "second"):
        bits = _KEY_BITS
        while bits and any((fixed is None) == (column == "first") for fixed, _, _ in open_.values()):
            active = {i: x for i, x in open_.items() if (x[0] is None) == (column == "first")}
            low = F.shiftright(column, bits)
            outer = F.lit(None).cast("long") if column == "first" else F.col("first")
            rows = keys.where(low.isin(sorted({x[1] >> bits for x in active.values()}))) if bits < _KEY_BITS else keys
            if column == "second":
                rows = rows.where(F.col("first").isin(sorted({x[0] for x in active.values()})))
            probe = F.shiftright(column, bits - _DIGIT)
            counted = rows.groupBy(outer.alias("fixed"), probe.alias("probe")).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"), F.min("first").alias("least"), F.max("first").alias("most"))
            by_interval: dict[tuple[int | None, int], list] = {}
            for r in sorted(counted.collect(), key=lambda r: r["probe"]):
                by_interval.setdefault((r["fixed"], r["probe"] >> _DIGIT), []).append(r)
            for i, (fixed, start, below) in active.items():
                for r in by_interval[fixed, start >> bits]:
                    if below + r["bytes"] >= targets[i]:
                        break
                    below += r["bytes"]
                begin, end = r["probe"] << (bits - _DIGIT), (r["probe"] + 1) << (bits - _DIGIT)
                short, over = targets[i] - below, below + r["bytes"] - targets[i]
                if min(short, over) <= tolerance or r["n"] == 1 or (column == "second" and bits == _DIGIT):
                    edge = begin if short <= over else end
                    found[i] = (edge, 0) if column == "first" else (fixed, edge)
                    del open_[i]
                elif column == "first" and r["least"] == r["most"]:
                    open_[i] = (r["least"], 0, below)
                else:
                    open_[i] = (fixed, begin, below)
            bits -= _DIGIT
    return sorted(found)


def shard_documents(documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16, tolerance: float = 0.002, cell_bytes: int = 128 << 20) -> DataFrame:
    """All columns of ``documents`` with size, shard (from 0) and slot (gapless from 0 in its shard).

    A document's size is its UTF-8 bytes plus ``overhead``.  Documents are ordered by a hash of
    their text and then of their id, so equal texts lie side by side and share a shard unless it
    ends among them.  Shards end where the exact bytes up to there match an equal share, within
    ``tolerance`` of a shard or one document.  Only counts per probe reach the driver.  Whole
    documents move once.  Inside a shard they are dealt by their ids into cells of about
    ``cell_bytes``, numbered one after the other, so a shard of any size is spread over many tasks
    and equal texts are spread over its cells.  NULL texts have no bytes; rows that repeat id and text
    stay together; an empty table gives an empty result.
    """
    text_key = F.shiftrightunsigned(F.xxhash64(text_col), 1)
    id_key = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(1)), 1)
    size = (F.coalesce(F.octet_length(text_col), F.lit(0)) + overhead).cast("long")
    keys = checkpointed(documents.select(text_key.alias("first"), id_key.alias("second"), size.alias("size")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    cells = max(1, -(-total // (shards * cell_bytes)))
    bounds = _splitters(keys, [share * i for i in range(1, shards)], tolerance * share) if total else []

    def placed(rows: DataFrame) -> DataFrame:
        first, second = F.col("first"), F.col("second")
        shard = interval_index(bounds, lambda b: (first > b[0]) | ((first == b[0]) & (second >= b[1])))
        return rows.withColumn("shard", shard).withColumn("cell", F.pmod(second, F.lit(cells)))

    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed(keys).groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("shard", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    kept = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in ("size", "shard", "slot")]).alias("kept")
    rows = placed(documents.select(kept, size.alias("size"), text_key.alias("first"), id_key.alias("second")))
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("first", "second")) - 1
    numbered = rows.withColumn("inside", inside).join(counts, ["shard", "cell"])
    return numbered.select("kept.*", "size", "shard", (F.col("before") + F.col("inside")).alias("slot"))
