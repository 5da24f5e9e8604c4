"""Passing on only the first arrival of each receipt line."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshare import schemas
from tillshare.sources.batches import BATCH, read_if_written, write_batch
from tillshare.streaming.source import receipt_line_stream, run_available, start_batches

MONTH = "receipt_month"
_MARKS = ["mark", "second_mark"]
# A sale day with more new lines than this is dealt to several tasks, by the bucket of the receipt.
_LINES_AT_ONCE = 1_000_000
_BUCKETS = 1024


def take_unseen(lines: DataFrame, index: str, store: str, batch: int, split_by: str, days: DataFrame | None = None) -> DataFrame:
    """Store the first arrivals among ``lines`` of identities that no earlier batch had, and return them.

    They are written to ``store``, split by batch and by ``split_by``, which is the sale day or month.  ``index``
    holds about 16 bytes per line stored, split by batch and sale month: two hashes of its identity, which
    together are as good as the identity itself.  A copy always has its original's sale day, so only
    the marks of the sale days present in the batch are needed.  Repeating a batch looks at earlier batches only and
    stores the same rows.

    Lines are shuffled once: the lines of a sale day meet the marks of that day, a busy day in several parts.
    ``days`` has the number of lines (``count``) of each ``receipt_date``, if they were counted before.
    """
    spark = lines.sparkSession
    days = lines.groupBy("receipt_date").count() if days is None else days
    most, sale_days, undated = days.agg(F.max("count"), F.collect_set("receipt_date"), F.coalesce(F.bool_or(F.col("receipt_date").isNull()), F.lit(False))).first()
    bucket = F.pmod(F.xxhash64("kkt_number", "fiscal_doc_number"), F.lit(_BUCKETS)).cast("int")
    rows = lines.select(*schemas.LINE_COLUMNS, bucket.alias("bucket"), *[F.lit(None).cast("long").alias(m) for m in _MARKS])
    seen = read_if_written(spark, index)
    if seen is not None:
        seen = _on_days(seen.where(F.col(BATCH) < batch), sale_days, undated).select("receipt_date", "bucket", *_MARKS)
        rows = rows.unionByName(seen, allowMissingColumns=True)
    parts = min(_BUCKETS, (most or 0) // _LINES_AT_ONCE + 1)
    placed = rows.withColumn("bucket", F.col("bucket") % parts).repartition("receipt_date", "bucket")
    placed = placed.withColumn("seen", F.col(_MARKS[0]).isNotNull())
    placed = placed.withColumns({name: F.coalesce(name, mark) for name, mark in zip(_MARKS, _identity_marks())})
    values = [c for c in schemas.LINE_IDENTITY if c != "receipt_date"]
    firsts = placed.groupBy("receipt_date", "bucket", *_MARKS).agg(*[F.first(c, ignorenulls=True).alias(c) for c in values], F.min("received_at").alias("received_at"), F.bool_or("seen").alias("seen"))
    month = F.trunc("receipt_date", "month").alias(MONTH)
    firsts = firsts.where("NOT seen").select(*schemas.LINE_COLUMNS, *([month] if split_by == MONTH else []))
    write_batch(firsts, store, batch, [split_by], gathered=True)
    stored = spark.read.schema(firsts.schema).parquet(f"{store}/{BATCH}={batch}")
    marks = [mark.alias(name) for name, mark in zip(_MARKS, _identity_marks())]
    write_batch(stored.select("receipt_date", bucket.alias("bucket"), *marks, month), index, batch, [MONTH], gathered=True)
    return stored


def _on_days(seen: DataFrame, sale_days: list[date], undated: bool) -> DataFrame:
    """The marks of these sale days, and of no sale day if ``undated``; folders of other months are not opened."""
    months = {day.replace(day=1) for day in sale_days}
    for column, present in ((MONTH, months), ("receipt_date", sale_days)):
        listed = ", ".join(f"DATE'{day}'" for day in present) or "NULL"
        seen = seen.where(f"{column} IN ({listed})" + (f" OR {column} IS NULL" if undated else ""))
    return seen


def _identity_marks() -> list[Column]:
    # A NULL leaves a hash as it was, so a marker says where the NULLs are.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in schemas.LINE_IDENTITY])
    return [F.xxhash64(F.lit(seed), nulls, *schemas.LINE_IDENTITY) for seed in range(len(_MARKS))]


def first_arrival_writer(clean: str, index: str):
    """foreachBatch writer: add the first arrivals of each batch to the clean table, split by batch and sale month."""

    def write(batch: DataFrame, epoch: int) -> None:
        take_unseen(batch, index, clean, epoch, MONTH)

    return write


def start_dedupe(spark: SparkSession, source: str, root: str, trigger: dict | None = None, max_files: int | None = None):
    """Start the dedupe query adding first arrivals to ``<root>/clean_lines``."""
    lines = receipt_line_stream(spark, source, max_files)
    return start_batches(lines, first_arrival_writer(f"{root}/clean_lines", f"{root}/seen_lines"), f"{root}/_checkpoints/dedupe", trigger)


def dedupe_stream(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Run the dedupe query over the files available now and return the clean table."""
    run_available(start_dedupe(spark, source, root))
    return spark.read.parquet(f"{root}/clean_lines").select(*schemas.LINE_COLUMNS)
