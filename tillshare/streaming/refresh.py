"""Refreshing a day-by-brand report as receipt lines keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshare.functions.dates import Period
from tillshare.operators.metrics import with_share
from tillshare.operators.sales import sales_in_period
from tillshare.sources.batches import read_if_written, write_batch
from tillshare.streaming.source import receipt_line_stream, run_available, start_batches
from tillshare.streaming.totals import branded_stream, daily_totals, totals_table

KEYS = ["receipt_date", "brand"]
REPORT_SCHEMA = "receipt_date date, brand string, total_sum decimal(29,2), total_sum_pct decimal(32,2)"


def refresh_writer(products: DataFrame, period: Period, root: str):
    """foreachBatch writer keeping ``<root>/report`` equal to the day report of all lines seen.

    Per batch, in this order: store the batch's exact (day, brand) totals; rewrite the report
    from the totals of all batches; then record the batch's ``received_at`` range in
    ``<root>/progress``.  Every step gives the same result when it is repeated, so a replay
    completes an interrupted batch and changes nothing after a whole one.
    """
    totals, progress, report = totals_table(f"{root}/totals"), f"{root}/progress", f"{root}/report"

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        totals.write(daily_totals(branded_stream(sales_in_period(batch, period), products)), epoch)
        current = totals.read(batch.sparkSession)
        day_totals = current.select(*KEYS, F.round(F.col("total_sum"), 2).alias("total_sum"))
        rows = with_share(day_totals, KEYS).select(*KEYS, "total_sum", "total_sum_pct").orderBy(*KEYS)
        rows.write.mode("overwrite").parquet(report)
        seen = batch.agg(
            F.min("received_at").alias("received_from"),
            F.max("received_at").alias("received_to"),
            F.count(F.lit(1)).alias("lines"),
        )
        write_batch(seen, progress, epoch)
        batch.unpersist()

    return write


def start_refresh(
    spark: SparkSession,
    source: str,
    products: DataFrame,
    period: Period,
    root: str,
    trigger: dict | None = None,
    max_files: int | None = None,
):
    """Start the query keeping ``<root>/report`` current; see :func:`refresh_writer`."""
    lines = receipt_line_stream(spark, source, max_files)
    return start_batches(lines, refresh_writer(products, period, root), f"{root}/_checkpoints/refresh", trigger)


def refresh_day_report(spark: SparkSession, source: str, products: DataFrame, period: Period, root: str) -> DataFrame:
    """Process the lines not yet seen and return the refreshed day-by-brand report.

    The streaming checkpoint records which files were processed; the ``progress`` table
    records, per batch, the range of ``received_at`` it covered.  Exact totals per (day,
    brand) are stored once per batch (a replay adds nothing), and the rounded report with
    shares within the day is rewritten from them.
    """
    run_available(start_refresh(spark, source, products, period, root))
    report = read_if_written(spark, f"{root}/report")
    return report if report is not None else spark.createDataFrame([], REPORT_SCHEMA)
