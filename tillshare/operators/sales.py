"""Receipt-line filters and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillshare import schemas
from tillshare.functions.dates import Period
from tillshare.operators.registers import category_in_list


def sales_in_period(lines: DataFrame, period: Period) -> DataFrame:
    """Lines whose sale day lies in the closed period; NULL days never qualify.

    The comparison is against date literals, so it is pushed to the Parquet scan (and to a
    day-partitioned snapshot as partition pruning).
    """
    day = F.col("receipt_date")
    return lines.where((day >= F.lit(period.first)) & (day <= F.lit(period.last)))


def registers_in_categories(categories: DataFrame, items: list[str]) -> DataFrame:
    """Distinct registers that ever had a category in ``items``, any version (one column)."""
    return category_in_list(categories, items).select("kkt_number").distinct()


def sales_by_category(lines: DataFrame, categories: DataFrame, items: list[str]) -> DataFrame:
    """Lines of registers that ever had a category in ``items``; each line at most once.

    A left semi join never multiplies lines, however many category rows match.
    """
    return lines.join(registers_in_categories(categories, items), "kkt_number", "left_semi")


def sales_with_brands(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with the brand of every product row of the same hash; unlisted products drop.

    Hash text is compared exactly.  A product listed k times yields k rows per line.  The
    product list is a dimension: Spark broadcasts it when its estimated size is under the
    broadcast threshold and falls back to a shuffled join, split on skewed products by
    adaptive execution, when it is not.
    """
    brands = products.select("product_name_hash", "brand")
    joined = lines.join(brands, "product_name_hash", "inner")
    return joined.select(*[F.col(c) for c in lines.columns], F.col("brand"))


def sales_with_registers(lines: DataFrame, channels: DataFrame) -> DataFrame:
    """Lines with region and channel of every active register pair of the same register."""
    regs = channels.select("kkt_number", "region", "channel")
    out = lines.select("kkt_number", "receipt_date", "product_name_hash", "total_sum").join(
        regs, "kkt_number", "inner"
    )
    return out.select("kkt_number", "receipt_date", "product_name_hash", "total_sum", "region", "channel")


def line_columns(df: DataFrame) -> DataFrame:
    return df.select(*schemas.LINE_COLUMNS)


def brand_partials(lines: DataFrame, products: DataFrame, grain: list[str]) -> DataFrame:
    """Exact sums of ``total_sum`` per (``grain``..., brand) over lines joined to every product row.

    Without a register in ``grain``, lines are first summed per (``grain``..., product), which
    collapses them to few rows before the product join.  Per register that saves little, so
    lines meet the product list directly.  Spark picks the kind of join by size.  Amounts keep all
    their decimals; callers round once, after the last sum.
    """
    brands = products.select("product_name_hash", "brand")
    if "kkt_number" not in grain:
        lines = lines.groupBy(*grain, "product_name_hash").agg(F.sum("total_sum").alias("total_sum"))
    totals = lines.join(brands, "product_name_hash").groupBy(*grain, "brand").agg(F.sum("total_sum").alias("total_sum"))
    scale = max(2, getattr(totals.schema["total_sum"].dataType, "scale", 2))
    return totals.withColumn("total_sum", F.col("total_sum").cast(T.DecimalType(min(38, 26 + scale), scale)))
