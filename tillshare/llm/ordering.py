"""Running totals and neighbours over very large ordered tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillshare.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so later steps never recompute them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def with_running_total(df: DataFrame, group: Sequence[str], order: Sequence[str], size: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows before this one in its group, in ``order``.

    Group columns must not be NULL; ``order`` should be unique within a group, or tied rows may
    swap places.  The rows are range-partitioned, so one group may span any number of tasks: each
    task sums its own stretch, and the stretches' totals (one row per group and task) are summed
    before it.  An empty table stays empty.
    """
    keys = [*group, *order]
    placed = df.repartitionByRange(*keys) if keys else df
    placed = placed.sortWithinPartitions(*keys).withColumn("_stretch", F.spark_partition_id()).withColumn("_size", size)
    placed = checkpointed(placed)
    stretch = [*group, "_stretch"]
    earlier = Window.partitionBy(*group).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*stretch).agg(F.sum("_size").alias("_total"))
    totals = totals.select(*stretch, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    return summed.join(totals, stretch).withColumn(name, F.col("_before") + F.col("_inside")).drop("_stretch", "_size", "_before", "_inside")


def with_next(placed: DataFrame) -> DataFrame:
    """Add ``next`` (the row after this one in its partition, as a struct), ``stretch`` and ``first``.

    Rows keep their partition and order, so no window gathers them.  The last row of a partition has
    a NULL ``next``; ``ends_with_next`` gives it the first row of the following one.  ``stretch`` numbers the
    partition and ``first`` marks its first row.  An empty table stays empty.
    """
    fields = placed.schema.fields
    schema = T.StructType([*fields, T.StructField("next", T.StructType(fields)), T.StructField("stretch", T.IntegerType()), T.StructField("first", T.BooleanType())])

    def look_ahead(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, seen, held = TaskContext.get().partitionId(), False, None

        def rows(some: pa.RecordBatch, following: pa.Array) -> pa.RecordBatch:
            first = pa.array([not seen, *[False] * (some.num_rows - 1)])
            return pa.RecordBatch.from_arrays([*some.columns, following, pa.array([stretch] * some.num_rows, pa.int32()), first], names=schema.names)

        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                yield rows(held, batch.slice(0, 1).to_struct_array())
                seen = True
            if batch.num_rows > 1:
                yield rows(batch.slice(0, batch.num_rows - 1), batch.slice(1).to_struct_array())
                seen = True
            held = batch.slice(batch.num_rows - 1)
        if held is not None:
            yield rows(held, pa.nulls(1, held.to_struct_array().type))

    return placed.mapInArrow(look_ahead, schema)


def ends_with_next(ends: DataFrame, row: str) -> DataFrame:
    """The last row of every stretch with ``next``: the first row of the next stretch, after the last that of the first.

    ``ends`` holds the first and last rows of the stretches: ``stretch``, ``first``, ``last`` and the struct
    ``row``.  There are at most two of them per partition, and only their numbers are put in order.
    """
    # Partitions are numbered anew in every job, so the ends are read once.
    ends = checkpointed(ends)
    everywhere = Window.orderBy("stretch")
    heads = ends.where("first").select(F.col("stretch").alias("head"), F.col(row).alias("next"))
    following = ends.where("first").select("stretch").withColumn("head", F.coalesce(F.lead("stretch").over(everywhere), F.first("stretch").over(everywhere)))
    return ends.where("last").join(following, "stretch").join(heads, "head").drop("head")


def interval_index(bounds: Sequence, at_least: Callable[[object], Column]) -> Column:
    """How many of the sorted ``bounds`` a row has reached, by binary search.

    ``at_least(bound)`` says whether a row lies at or beyond a bound.
    """

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(at_least(bounds[middle]), search(middle + 1, high)).otherwise(search(low, middle))

    return search(0, len(bounds))
