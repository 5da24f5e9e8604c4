"""Register activity and delivery delays maintained from the receipt-line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshare.functions.columns import day_start_micros
from tillshare.operators.registers import derive_register_activity
from tillshare.sources.batches import BatchedTable
from tillshare.streaming.source import receipt_line_stream, run_available, start_batches

ACTIVITY_COLUMNS = ["kkt_number", "receipt_date_min", "receipt_date_max", "lines"]
DELAY_COLUMNS = ["receipt_date", "on_time", "late_1_3", "late_4_plus", "max_delay_days"]


def activity_table(path: str) -> BatchedTable:
    """The table of each register's first and last sale day and line count, over all batches."""
    return BatchedTable(path, ["kkt_number"], {"receipt_date_min": F.min, "receipt_date_max": F.max, "lines": F.sum})


def start_register_activity(
    spark: SparkSession, source: str, root: str, trigger: dict | None = None, max_files: int | None = None
):
    """Start the query keeping each register's first and last sale day and line count.

    The result is exact and independent of order, so the table equals the activity derived from all
    lines however they arrive.  ``trigger`` is passed to ``writeStream.trigger``; by default the
    files available now are processed.  ``max_files`` limits the files of one micro-batch.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        activity_table(f"{root}/register_activity").write(derive_register_activity(batch), epoch)

    return start_batches(receipt_line_stream(spark, source, max_files), write, f"{root}/_checkpoints/activity", trigger)


def register_activity(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Run the activity query over the files available now and return its table."""
    run_available(start_register_activity(spark, source, root))
    return activity_table(f"{root}/register_activity").read(spark).select(*ACTIVITY_COLUMNS)


def delay_days() -> F.Column:
    """Whole days between the sale day and the UTC calendar day the line arrived."""
    arrival_day = F.floor(F.unix_micros(F.col("received_at")) / F.lit(86_400_000_000))
    sale_day = day_start_micros(F.col("receipt_date")) / F.lit(86_400_000_000)
    return (arrival_day - sale_day).cast("int")


def delivery_delays(lines: DataFrame) -> DataFrame:
    """Per sale day: lines on time, one to three days late, four or more, and the largest delay."""
    d = delay_days()
    return lines.withColumn("delay", d).groupBy("receipt_date").agg(
        F.count(F.when(F.col("delay") <= 0, F.lit(1))).alias("on_time"),
        F.count(F.when(F.col("delay").between(1, 3), F.lit(1))).alias("late_1_3"),
        F.count(F.when(F.col("delay") >= 4, F.lit(1))).alias("late_4_plus"),
        F.max("delay").alias("max_delay_days"),
    )


def delays_table(path: str) -> BatchedTable:
    """The table of delivery delays per sale day, over all batches."""
    counts = {c: F.sum for c in ("on_time", "late_1_3", "late_4_plus")}
    return BatchedTable(path, ["receipt_date"], {**counts, "max_delay_days": F.max})


def start_late_arrivals(
    spark: SparkSession, source: str, root: str, trigger: dict | None = None, max_files: int | None = None
):
    """Start the delivery-delay monitor, which adds each batch's counts to ``<root>/delivery_delays``."""

    def write(batch: DataFrame, epoch: int) -> None:
        delays_table(f"{root}/delivery_delays").write(delivery_delays(batch), epoch)

    return start_batches(receipt_line_stream(spark, source, max_files), write, f"{root}/_checkpoints/delays", trigger)


def late_arrivals(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Run the delivery-delay monitor over the files available now and return its table."""
    run_available(start_late_arrivals(spark, source, root))
    return delays_table(f"{root}/delivery_delays").read(spark).select(*DELAY_COLUMNS)
