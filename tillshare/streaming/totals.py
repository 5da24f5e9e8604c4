"""Daily brand totals kept current from the receipt-line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshare import schemas
from tillshare.functions.columns import day_start_micros
from tillshare.sources.batches import BATCH, BatchedTable, write_batch
from tillshare.streaming.source import receipt_line_stream, run_available, start_batches

TOTAL_COLUMNS = ["receipt_date", "brand", "lines", "total_sum"]
TOTAL_KEYS = ["receipt_date", "brand"]


def totals_table(path: str) -> BatchedTable:
    """The table of daily brand totals at ``path``, to which every batch adds its own sums."""
    return BatchedTable(path, TOTAL_KEYS, {"lines": F.sum, "total_sum": F.sum})


def branded_stream(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Stream-static join of each line with every product row of the same hash."""
    return lines.join(products.select("product_name_hash", "brand"), "product_name_hash", "inner")


def daily_totals(branded: DataFrame) -> DataFrame:
    """Per (sale day, brand): line count and exact amount (NULL when all amounts are NULL)."""
    return branded.groupBy("receipt_date", "brand").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_sum").alias("total_sum")
    )


def start_daily_brand_totals(
    spark: SparkSession,
    source: str,
    products: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files: int | None = None,
):
    """Start the query keeping ``table`` equal to the daily brand totals of all lines seen.

    A line counts however late it arrives.  Each micro-batch is summed per day and brand and
    stored under its own number, so a repeated batch adds nothing.  ``trigger`` is passed to
    ``writeStream.trigger`` (for example ``{"processingTime": "1 minute"}`` to run continuously); by
    default the query processes the files available now and stops.  ``max_files`` limits the files of
    one micro-batch, so a backlog is worked off in several.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        totals_table(table).write(daily_totals(branded_stream(batch, products)), epoch)

    return start_batches(receipt_line_stream(spark, source, max_files), write, checkpoint, trigger)


def daily_brand_totals(spark: SparkSession, source: str, products: DataFrame, root: str, max_files: int | None = None) -> DataFrame:
    """Run the totals query over the files available now and return the table."""
    table = f"{root}/daily_brand_totals"
    run_available(start_daily_brand_totals(spark, source, products, table, f"{root}/_checkpoints/totals", max_files=max_files))
    return totals_table(table).read(spark).select(*TOTAL_COLUMNS)


# --- totals that close each day ----------------------------------------------------------

CLOSE_AFTER_DAYS = 4


def close_micros(days: int = CLOSE_AFTER_DAYS) -> F.Column:
    """When a line's sale day closes: 00:00 UTC ``days`` days after it."""
    return day_start_micros(F.date_add(F.col("receipt_date"), days))


def late_flag(days: int = CLOSE_AFTER_DAYS) -> F.Column:
    """True when a line arrived at or after the close of its sale day."""
    return F.unix_micros(F.col("received_at")) >= close_micros(days)


def _newest_arrival(path: str) -> BatchedTable:
    return BatchedTable(path, [], {"received_at": F.max})


def start_closing_totals(
    spark: SparkSession,
    source: str,
    products: DataFrame,
    root: str,
    trigger: dict | None = None,
    max_files: int | None = None,
):
    """Start the query behind :func:`closed_totals` and :func:`late_lines`.

    A line is late when it arrives three full days after its sale day ended.  Late lines are kept
    unchanged in a table of their own; on-time lines are added to the totals of their day and
    brand, in whatever order the files are read.  ``trigger`` and ``max_files`` are as for
    :func:`start_daily_brand_totals`.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        write_batch(batch.where(late_flag()), f"{root}/late_lines", epoch)
        on_time = batch.where(~F.coalesce(late_flag(), F.lit(False)))
        totals_table(f"{root}/on_time_totals").write(daily_totals(branded_stream(on_time, products)), epoch)
        _newest_arrival(f"{root}/newest_arrival").write(batch.select("received_at"), epoch)
        batch.unpersist()

    return start_batches(receipt_line_stream(spark, source, max_files), write, f"{root}/_checkpoints/closing", trigger)


def _with_closed(spark: SparkSession, root: str) -> DataFrame:
    """Totals of on-time lines, with ``closed``: whether any line has arrived after the day's close."""
    newest = _newest_arrival(f"{root}/newest_arrival").read(spark).first()["received_at"]
    totals = totals_table(f"{root}/on_time_totals").read(spark).select(*TOTAL_COLUMNS)
    return totals.withColumn("closed", close_micros() <= F.unix_micros(F.lit(newest).cast("timestamp")))


def closed_totals(spark: SparkSession, root: str, ended: bool = False) -> DataFrame:
    """Totals of on-time lines for every day that has closed.

    A day is closed once any line has arrived after its close.  An on-time line that is read
    later still corrects its day.  When the stream has ``ended``, all days are closed.
    """
    totals = _with_closed(spark, root)
    return (totals if ended else totals.where("closed")).select(*TOTAL_COLUMNS)


def emit_open_totals(spark: SparkSession, root: str) -> None:
    """When the stream ends, store the totals so far of the days that are still open.

    Every end adds rows to ``<root>/open_totals`` under the number of the last batch before it, so ending
    again without new lines changes nothing.  When the stream resumes, these days go on being counted.
    """
    last = totals_table(f"{root}/on_time_totals").last_batch(spark)
    if last is not None:
        write_batch(_with_closed(spark, root).where("NOT closed").select(*TOTAL_COLUMNS), f"{root}/open_totals", last)


def totals_since_first_end(spark: SparkSession, root: str) -> DataFrame:
    """Totals of on-time lines, whether their day has closed, and the lines that the first end emitted.

    ``lines_first_end`` is NULL for days that had closed by then, and for brands that had no line yet.
    """
    ends = spark.read.parquet(f"{root}/open_totals")
    first = ends.where(F.col(BATCH) == ends.agg(F.min(BATCH)).first()[0])
    first = first.select(F.col("receipt_date").alias("_day"), F.col("brand").alias("_brand"), F.col("lines").alias("lines_first_end"))
    same = F.col("receipt_date").eqNullSafe(F.col("_day")) & F.col("brand").eqNullSafe(F.col("_brand"))
    return _with_closed(spark, root).join(first, same, "left").drop("_day", "_brand")


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines that arrived after their day had closed."""
    return spark.read.parquet(f"{root}/late_lines").select(*schemas.LINE_COLUMNS)


def closing_brand_totals(
    spark: SparkSession, source: str, products: DataFrame, root: str, ended: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Run the query over the files available now; return the closed totals and the late lines."""
    run_available(start_closing_totals(spark, source, products, root))
    return closed_totals(spark, root, ended), late_lines(spark, root)
