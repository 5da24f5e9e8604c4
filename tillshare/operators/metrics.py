"""Totals and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillshare.functions.columns import rounded_total, share
from tillshare.operators.sales import brand_partials


def sales_totals(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum of ``total_sum`` per key combination, rounded half away from zero to 2 places.

    NULL keys form their own groups, negative amounts net off and an all-NULL group has a
    NULL total.  Spark aggregates partially before the shuffle, so hot keys cost one row
    per task.
    """
    return lines.groupBy(*keys).agg(rounded_total(F.col("total_sum")).alias("total_sum"))


def with_share(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``total_sum_pct``: the total over the sum of totals sharing all keys but the last.

    With a single key the divisor is the grand total.  The window runs over aggregated
    rows (one per key combination), so even the grand-total case is small.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys[:-1]) if len(keys) > 1 else Window.partitionBy()
    return totals.withColumn("total_sum_pct", share(F.col("total_sum"), F.sum("total_sum").over(w)))


def share_within_group(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_share(sales_totals(lines, keys), keys)


def share_of_total(lines: DataFrame, key: str = "brand") -> DataFrame:
    return with_share(sales_totals(lines, [key]), [key])


def brand_totals(lines: DataFrame, products: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Rounded totals per (``grain``..., brand) over lines joined to every product row.

    Same values as :func:`sales_totals` over the joined lines, computed through the
    size-checked product join, so a large product list is never broadcast.
    """
    partial = brand_partials(lines.select(*grain, "product_name_hash", "total_sum"), products, list(grain))
    return partial.select(*grain, "brand", F.round(F.col("total_sum"), 2).alias("total_sum"))
