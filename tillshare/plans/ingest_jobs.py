"""Taking in the daily deliveries of receipt lines; each job takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshare import schemas
from tillshare.functions.columns import EXACT_SUM
from tillshare.operators.quality import quarantine_reason
from tillshare.session import work_path
from tillshare.sources.batches import BatchedTable, write_batch
from tillshare.sources.tables import read_table
from tillshare.streaming.dedupe import take_unseen

# Days whose deliveries are taken in together when a backlog is worked off.
DAYS_AT_ONCE = 200
COUNTS = ["receipt_date", "lines", "total_sum", "repeats", "quarantined", "last_changed"]


def delivery_day() -> F.Column:
    """Days from 1970-01-01 to the UTC day on which a line was received."""
    return F.expr("unix_micros(received_at) DIV 86400000000")


def received_between(first: int, last: int) -> F.Column:
    """Whether a line was received from one UTC day to another, both as days from 1970-01-01.

    The plain range of times, a day wider, lets Parquet skip what holds other days only.
    """
    start, end = (F.timestamp_micros(F.lit(day * 86_400_000_000)) for day in (first - 1, last + 1))
    return F.col("received_at").between(start, end) & delivery_day().between(first, last)


def daily_counts(root: str) -> BatchedTable:
    """What the store below ``root`` holds of each sale day, and what it left out."""
    sums = dict.fromkeys(("lines", "total_sum", "repeats", "quarantined"), F.sum)
    return BatchedTable(f"{root}/daily_counts", ["receipt_date"], {**sums, "last_changed": F.max})


def take_in(lines: DataFrame, root: str, number: int) -> None:
    """Take in one delivery, or several whose lines came one after the other, under a number that grows.

    Lines that no report can use go to ``<root>/quarantined`` with the reason.  Of the others, the first arrival
    of each line that no earlier delivery held is added to ``<root>/store``, which is split by sale day, so
    only the days that gain a line gain a file; the rest are repeats.  Everything that a delivery adds lies in
    folders of its own number, so taking it in again, also after a stop half-way, changes nothing.
    """
    checked = quarantine_reason(lines)
    write_batch(checked.where("reason IS NOT NULL").select(*schemas.LINE_COLUMNS, "reason"), f"{root}/quarantined", number)
    # One short row a sale day, kept so that the lines are counted once.
    days = checked.groupBy("receipt_date").agg(F.count_if(F.col("reason").isNull()).alias("count"), F.count("reason").alias("quarantined")).persist()
    try:
        added = take_unseen(checked.where("reason IS NULL"), f"{root}/seen_lines", f"{root}/store", number, "receipt_date", days.where("count > 0"))
        arrived = days.select("receipt_date", F.lit(0).alias("lines"), F.lit(0).cast(EXACT_SUM).alias("total_sum"), F.col("count").alias("repeats"), "quarantined", F.lit(None).cast("date").alias("last_changed"))
        kept = added.select("receipt_date", F.lit(1), F.col("total_sum").cast(EXACT_SUM), F.lit(-1).cast("long"), F.lit(0).cast("long"), F.date_from_unix_date(delivery_day().cast("int")))
        sums = [F.sum(c).alias(c) for c in COUNTS[1:5]]
        counts = arrived.union(kept).groupBy("receipt_date").agg(*sums, F.max("last_changed").alias("last_changed"))
        daily_counts(root).write(counts.withColumn("total_sum", F.col("total_sum").cast(EXACT_SUM)), number)
    finally:
        days.unpersist()


INGEST_DELIVERIES_SQL = """WITH checked AS (
  SELECT *, kkt_number IS NOT NULL AND coalesce(regexp_full_match(product_name_hash, '[0-9a-f]{32}'), false) AND total_sum IS NOT NULL
            AND epoch_us(received_at) >= epoch_us(CAST(receipt_date AS TIMESTAMP)) AS usable
  FROM receipt_lines
), store AS (
  SELECT receipt_date, total_sum, MIN(received_at) AS received_at FROM checked WHERE usable
  GROUP BY kkt_number, fiscal_doc_number, receipt_date, product_name_hash, total_sum
), kept AS (
  SELECT receipt_date, COUNT(*) AS lines, SUM(total_sum) AS total_sum, MAX(CAST(make_timestamp(epoch_us(received_at)) AS DATE)) AS last_changed
  FROM store GROUP BY receipt_date
), arrived AS (SELECT receipt_date, COUNT(*) AS n, COUNT(*) FILTER (WHERE NOT usable) AS quarantined FROM checked GROUP BY receipt_date)
SELECT a.receipt_date, coalesce(k.lines, 0) AS lines, CAST(coalesce(k.total_sum, 0) AS DECIMAL(28,2)) AS total_sum,
       a.n - a.quarantined - coalesce(k.lines, 0) AS repeats, a.quarantined, k.last_changed
FROM arrived a LEFT JOIN kept k ON a.receipt_date = k.receipt_date"""


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the store holds of each sale day after all deliveries were taken in, in the order of their days."""
    lines, root = read_table(spark, data_dir, schemas.RECEIPT_LINES), work_path(spark, "deliveries")
    first, last = lines.agg(F.min(delivery_day()), F.max(delivery_day())).first()
    for number in range(first or 0, (last or 0) + 1, DAYS_AT_ONCE):
        take_in(lines.where(received_between(number, number + DAYS_AT_ONCE - 1)), root, number)
    return daily_counts(root).read(spark).select(*COUNTS)
