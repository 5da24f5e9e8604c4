"""Tables kept current batch by batch, safe to repeat and to interrupt.

Each batch is aggregated first and stored in a folder of its own, named by the batch's number.
Nothing that an earlier batch wrote is ever changed: a repeated batch overwrites only its own
folder with the same rows, and a batch that stopped half-way is made whole by its repetition.
Reading the table merges the stored batches by key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"
_NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None while nothing has been written there.

    Every other error, such as an unreadable file, is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith(_NO_TABLE):
            raise
        return None


def write_batch(rows: DataFrame, path: str, batch: int, split_by: Sequence[str] = (), gathered: bool = False) -> None:
    """Store a batch's rows below ``path``, in place of an earlier attempt at the same batch.

    The batch's folder is split by the columns ``split_by``; it is always replaced as a whole.  Rows of one
    value are brought together first, so that each gets few files, but large ones are split again;
    ``gathered`` says that they lie together already.
    """
    rows = rows.hint("rebalance", *split_by) if split_by and not gathered else rows
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*split_by).parquet(f"{path}/{BATCH}={batch}")


def newest(column: str) -> Column:
    """Merge by taking the value that the newest batch gave."""
    return F.max_by(column, BATCH)


@dataclass(frozen=True)
class BatchedTable:
    """A table with one row per key (NULL is a key), merged from numbered batches.

    ``merges`` names for each other column the aggregate that merges its values across batches, such
    as ``F.sum`` for counts and amounts or :func:`newest` for values to be replaced.  Numbers start
    at 0 and grow; each belongs to one batch for good.  One writer at a time may add batches.

    So that a long-running stream never reads all of its past, ``fold`` batches make a stretch with a
    folder of its own.  When a stretch begins, the merged rows so far are stored as its state.  Reads and
    writes then open that state, the stretch's batches and a list with one short row a stretch.
    """

    path: str
    keys: Sequence[str]
    merges: Mapping[str, Callable[[str], Column]]
    fold: int = 200

    def _merged(self, rows: DataFrame) -> DataFrame:
        stored = {f.name: f.dataType for f in rows.schema}
        values = [merge(c).cast(stored[c]).alias(c) for c, merge in self.merges.items()]
        return rows.groupBy(*self.keys).agg(*values)

    def _newest_stretch(self, spark: SparkSession) -> int | None:
        begun = read_if_written(spark, f"{self.path}/stretches")
        return None if begun is None else begun.agg(F.max("number")).first()[0]

    def _begin(self, spark: SparkSession, stretch: int) -> None:
        """Store the state that a stretch starts from, then list it; until then, it has not begun."""
        before = self.read(spark)
        if before is not None:
            before.write.mode("overwrite").parquet(f"{self.path}/states/{stretch}")
        spark.range(stretch, stretch + 1, numPartitions=1).toDF("number").write.mode("overwrite").parquet(f"{self.path}/stretches/stretch={stretch}")

    def write(self, rows: DataFrame, batch: int) -> None:
        """Store one batch, which must have the table's columns; repeating a batch changes nothing."""
        stretch, newest = batch // self.fold, self._newest_stretch(rows.sparkSession)
        if newest is None or stretch > newest:
            self._begin(rows.sparkSession, stretch)
        write_batch(self._merged(rows.withColumn(BATCH, F.lit(batch))), f"{self.path}/batches/stretch={stretch}", batch)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The merged rows, or None before the first batch.

        ``before`` leaves out an earlier attempt at the batch of that number, which must be the newest or the next.
        """
        stretch = self._newest_stretch(spark)
        if stretch is None:
            return None
        state = read_if_written(spark, f"{self.path}/states/{stretch}")
        batches = read_if_written(spark, f"{self.path}/batches/stretch={stretch}")
        if batches is not None and before is not None:
            batches = batches.where(F.col(BATCH) < before)
        parts = [p for p in (batches, None if state is None else state.withColumn(BATCH, F.lit(-1))) if p is not None]
        return self._merged(reduce(DataFrame.unionByName, parts)) if parts else None

    def last_batch(self, spark: SparkSession) -> int | None:
        """The number of the newest batch, or None before the first."""
        stretch = self._newest_stretch(spark)
        batches = None if stretch is None else read_if_written(spark, f"{self.path}/batches/stretch={stretch}")
        last = None if batches is None else batches.agg(F.max(BATCH)).first()[0]
        return last if last is not None or not stretch else stretch * self.fold - 1
