"""Approximate summaries: distinct counts, quantiles, sampled shares and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window



def approx_distinct_registers(branded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per brand, a HyperLogLog++ estimate of distinct registers (relative SD ``rsd``).

    Sketches are built per task and merged, so no register list is ever collected.
    """
    return branded.where(F.col("kkt_number").isNotNull()).groupBy("brand").agg(
        F.approx_count_distinct("kkt_number", rsd).alias("registers")
    )


def approx_distinct_registers_per_brand(lines: DataFrame, products: DataFrame, rsd: float = 0.01) -> DataFrame:
    """:func:`approx_distinct_registers` from lines and the product list.

    The product list meets the distinct (product, register) pairs of the lines, to which a register
    selling a product many times contributes once.
    """
    sold = lines.where(F.col("kkt_number").isNotNull()).select("product_name_hash", "kkt_number")
    brands = products.select("product_name_hash", "brand")
    branded = sold.distinct().join(brands, "product_name_hash")
    return approx_distinct_registers(branded, rsd)


def approx_amount_quantiles(branded: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per brand: exact line count and approximate median and 90th percentile of amounts.

    ``percentile_approx`` returns amounts that occur in the data, with a rank error of at
    most ``n / accuracy``.
    """
    amounts = branded.where(F.col("total_sum").isNotNull())
    q = F.percentile_approx(F.col("total_sum").cast("double"), [0.5, 0.9], accuracy)
    agg = amounts.groupBy("brand").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return agg.select("brand", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def sampled_share(lines: DataFrame, products: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Brand shares of a Bernoulli sample of lines (each line kept independently)."""
    kept = lines.sample(withReplacement=False, fraction=fraction, seed=seed)
    branded = kept.select("product_name_hash", "total_sum").join(
        products.select("product_name_hash", "brand"), "product_name_hash", "inner"
    )
    sums = branded.groupBy("brand").agg(F.sum(F.col("total_sum").cast("double")).alias("s"))
    return sums.select("brand", (F.col("s") / F.sum("s").over(Window.partitionBy())).alias("share_est"))


def heavy_hitters(df: DataFrame, column: str, top: int = 50, tracked: int = 10_000) -> DataFrame:
    """The ``top`` most frequent values of ``column`` with estimated counts, NULL excluded.

    Each task tracks at most ``tracked`` values; with no more distinct values the counts are exact.
    """
    found = df.agg(F.expr(f"approx_top_k(`{column}`, {top}, {tracked})").alias("found"))
    return found.select(F.inline("found")).select(F.col("item").alias(column), F.col("count").alias("lines_est"))
