"""Table-maintenance jobs over a folder of input tables; each takes (spark, data_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshare import schemas
from tillshare.session import work_path
from tillshare.sources.tables import read_table
from tillshare.streaming.totals import TOTAL_COLUMNS, branded_stream, daily_totals, totals_table

CUTOFF = dt.datetime(2020, 7, 1, tzinfo=dt.timezone.utc)


def merge_daily_brand_totals(lines: DataFrame, products: DataFrame, table: str, batch: int) -> None:
    """Merge one numbered batch of lines into the daily brand totals; merging it again changes nothing."""
    totals_table(table).write(daily_totals(branded_stream(lines, products)), batch)


UPSERT_DAILY_BRAND_TOTALS_SQL = """SELECT s.receipt_date, p.brand, COUNT(*) AS lines, CAST(SUM(s.total_sum) AS DECIMAL(28,2)) AS total_sum
FROM receipt_lines s JOIN product_brands p ON s.product_name_hash = p.product_name_hash
GROUP BY s.receipt_date, p.brand"""


def upsert_daily_brand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily brand totals loaded from lines received before 2020-07-01, with the later lines merged in."""
    lines = read_table(spark, data_dir, schemas.RECEIPT_LINES)
    products = read_table(spark, data_dir, schemas.PRODUCT_BRANDS)
    early = F.coalesce(F.unix_micros(F.col("received_at")) < F.lit(int(CUTOFF.timestamp() * 1_000_000)), F.lit(False))
    table = work_path(spark, "daily_brand_totals")
    merge_daily_brand_totals(lines.where(early), products, table, 0)
    merge_daily_brand_totals(lines.where(~early), products, table, 1)
    return totals_table(table).read(spark).select(*TOTAL_COLUMNS)
