"""Comparing the members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dealt_in_chunks(members: DataFrame, key: str, member: Column, chunk: int) -> DataFrame:
    """Members of groups with at least two rows, arranged so that every pair meets once or more.

    Adds ``left`` and ``right``, the two chunks that meet, and ``side``, the row's own chunk.  A group
    of up to ``chunk`` rows is one meeting (0, 0).  A larger one is split by ``member`` into chunks
    of about that size, and each pair of chunks is a meeting of its own, so no task ever holds a
    whole large group, and the sizes, of which there may be as many as rows, are never broadcast.  Rows arrive sorted by meeting within their partition.
    """
    sizes = members.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    chunks = F.ceil(F.col("_n") / chunk).cast("int")
    dealt = members.join(sizes.hint("merge"), key).withColumn("side", F.when(F.col("_n") <= chunk, 0).otherwise(F.pmod(F.xxhash64(member), chunks)).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), chunks - 1))).drop("_n")
    dealt = dealt.withColumn("left", F.least("side", "_other")).withColumn("right", F.greatest("side", "_other")).drop("_other")
    meeting = [key, "left", "right"]
    return dealt.repartition(*meeting).sortWithinPartitions(*meeting)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables made of whole groups from sorted batches; only the last group of a batch is held back."""
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        last = None
        for k in keys:
            same = pc.equal(table[k], table[k][-1])
            last = same if last is None else pc.and_(last, same)
        held = pc.sum(last).as_py()
        if held < table.num_rows:
            yield table.slice(0, table.num_rows - held).combine_chunks()
        rest = table.slice(table.num_rows - held)
    if rest is not None:
        yield rest.combine_chunks()
