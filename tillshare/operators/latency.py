"""Estimates for recent days whose lines have not all arrived yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillshare.functions.columns import EXACT_SUM, day_start_micros
from tillshare.functions.dates import Period
from tillshare.operators.sales import sales_in_period, sales_with_brands

_DAY = 86_400_000_000


def arrival_factors(lines: DataFrame, period: Period, ages: int) -> list[float]:
    """By what to multiply a day's sales when it ended 0, 1, ... ``ages`` - 1 days ago.

    Element a - 1 is the number of the period's lines over the number of those that had arrived by the
    start of the a-th day after their sale day; 1 if none had.  Only these counts reach the driver.
    """
    late = F.unix_micros("received_at") - day_start_micros(F.col("receipt_date"))
    arrived = [F.count_if(late < age * _DAY).alias(str(age)) for age in range(1, ages + 1)]
    total, *counts = sales_in_period(lines, period).agg(F.count(F.lit(1)), *arrived).first()
    return [total / n if n else 1.0 for n in counts]


def nowcast_brands(lines: DataFrame, products: DataFrame, period: Period, learnt_from: Period) -> DataFrame:
    """Per brand: its known sales in the period, what they should become, and its share of that.

    The report is made on the day after the period, and nothing received from then on plays a part.
    Each sale day is raised by the factor that lines of ``learnt_from`` show for its age.  Lines
    join every product row of the same hash; NULL brands are one brand.  Lines are summed per day and
    product before they meet the product list.
    """
    made = period.last + dt.timedelta(days=1)
    known = lines.where(F.unix_micros("received_at") < day_start_micros(F.lit(made)))
    factors = arrival_factors(known, learnt_from, period.days())
    sold = sales_in_period(known, period).groupBy("receipt_date", "product_name_hash").agg(F.sum("total_sum").alias("total_sum"))
    factor = F.array(*map(F.lit, factors))[F.date_diff(F.lit(made), "receipt_date") - 1]
    totals = sales_with_brands(sold, products).groupBy("brand").agg(
        F.sum("total_sum").cast(EXACT_SUM).alias("known_sum"), F.sum(F.col("total_sum").cast("double") * factor).alias("expected_sum")
    )
    return totals.withColumn("expected_share", F.try_divide("expected_sum", F.sum("expected_sum").over(Window.partitionBy())))
