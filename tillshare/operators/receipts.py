"""Receipts and register turnover rebuilt from receipt lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillshare.functions.columns import EXACT_SUM

ANOMALY_MIN_DAYS = 10
ANOMALY_Z = 3.0


def receipt_totals(lines: DataFrame) -> DataFrame:
    """Per (register, fiscal document): first day, line count, exact amount, first arrival."""
    return lines.groupBy("kkt_number", "fiscal_doc_number").agg(
        F.min("receipt_date").alias("receipt_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_sum").cast(EXACT_SUM).alias("total_sum"),
        F.min("received_at").alias("first_received_at"),
    )


def register_daily_turnover(lines: DataFrame) -> DataFrame:
    """Per (register, day): distinct receipts, lines, exact amount and return lines."""
    return lines.groupBy("kkt_number", "receipt_date").agg(
        F.countDistinct("fiscal_doc_number").alias("receipts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_sum").cast(EXACT_SUM).alias("total_sum"),
        F.count(F.when(F.col("total_sum") < 0, F.lit(1))).alias("returns"),
    )


def register_sales_anomalies(lines: DataFrame, min_days: int = ANOMALY_MIN_DAYS, z_limit: float = ANOMALY_Z) -> DataFrame:
    """Register-days whose turnover lies more than ``z_limit`` population SDs from the mean.

    Day turnover is aggregated first (one row per register-day), so the per-register
    statistics window runs over at most one row per calendar day of a register.
    """
    days = (
        lines.where(F.col("kkt_number").isNotNull())
        .groupBy("kkt_number", "receipt_date")
        .agg(F.sum("total_sum").cast(EXACT_SUM).alias("turnover"))
        .where(F.col("turnover").isNotNull())
    )
    w = Window.partitionBy("kkt_number")
    x = F.col("turnover").cast("double")
    stats = (
        days.withColumn("mean_turnover", F.avg(x).over(w))
        .withColumn("sd", F.stddev_pop(x).over(w))
        .withColumn("n", F.count(F.lit(1)).over(w))
    )
    flagged = stats.where(
        (F.col("n") >= min_days) & (F.col("sd") > 0) & (F.abs(x - F.col("mean_turnover")) > z_limit * F.col("sd"))
    )
    return flagged.select(
        "kkt_number", "receipt_date", "turnover", "mean_turnover", ((x - F.col("mean_turnover")) / F.col("sd")).alias("z")
    )
