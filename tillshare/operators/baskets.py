"""What is bought together, and what registers issued but never delivered: questions about whole receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillshare.operators.sales import sales_with_brands
from tillshare.session import checkpointed

# Receipt numbers handled together: bounds the receipts of one register that a task orders.
NUMBERS_AT_ONCE = 10_000


def brand_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each set of brands that some receipts consist of, as a sorted array, and the number of those receipts.

    A receipt is all lines of one register with one fiscal document number; lines without a register, and
    receipts without a listed brand, are left out.  There are far fewer different sets than receipts.
    """
    brands = products.where("brand IS NOT NULL").select("product_name_hash", "brand").distinct()
    sold = sales_with_brands(lines.where("kkt_number IS NOT NULL").select("kkt_number", "fiscal_doc_number", "product_name_hash"), brands)
    receipts = sold.groupBy("kkt_number", "fiscal_doc_number").agg(F.sort_array(F.collect_set("brand")).alias("brands"))
    return receipts.groupBy("brands").agg(F.count(F.lit(1)).alias("receipts"))


def brands_bought_together(baskets: DataFrame) -> DataFrame:
    """Per pair of brands that share a receipt: receipts with both and with each, and the lift.

    The lift says how much more often the two meet than they would by chance.  Pairs are made inside each
    different set of brands, never by joining lines with lines; a brand paired with itself counts its
    own receipts.
    """
    pairs = F.flatten(F.transform("brands", lambda a: F.transform(F.filter("brands", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    baskets = checkpointed(baskets)
    n = baskets.agg(F.sum("receipts")).first()[0]
    met = baskets.select(F.explode(pairs).alias("pair"), "receipts").groupBy("pair.a", "pair.b").agg(F.sum("receipts").alias("receipts"))
    single = met.where("a = b")
    both = (
        met.where("a < b")
        .withColumnRenamed("receipts", "receipts_both")
        .join(single.select("a", F.col("receipts").alias("receipts_a")), "a")
        .join(single.select("b", F.col("receipts").alias("receipts_b")), "b")
    )
    lift = F.col("receipts_both") * F.lit(float(n or 0)) / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return both.select(F.col("a").alias("brand_a"), F.col("b").alias("brand_b"), "receipts_both", "receipts_a", "receipts_b", lift.alias("lift"))


def missing_receipts(lines: DataFrame, numbers_at_once: int = NUMBERS_AT_ONCE) -> DataFrame:
    """Runs of receipt numbers absent between two that arrived, with the sale days on both sides.

    Registers number their receipts in steps of one.  Each register's numbers are cut into ranges of
    ``numbers_at_once``, so a busy register spans many tasks.  Gaps inside a range come from the order
    of its receipts, gaps between ranges from the last receipt of one and the first of the next.
    """
    receipts = (
        lines.where("kkt_number IS NOT NULL")
        .groupBy("kkt_number", F.expr(f"fiscal_doc_number DIV {numbers_at_once}").alias("part"), F.col("fiscal_doc_number").alias("number"))
        .agg(F.min("receipt_date").alias("day"))
        .select("kkt_number", "part", F.struct("number", "day").alias("receipt"))
    )
    inside = Window.partitionBy("kkt_number", "part").orderBy("receipt")
    neighbours = receipts.select("kkt_number", F.col("receipt").alias("before"), F.lead("receipt").over(inside).alias("after"))
    ranges = receipts.groupBy("kkt_number", "part").agg(F.min("receipt").alias("first"), F.max("receipt").alias("last"))
    between = Window.partitionBy("kkt_number").orderBy("part")
    borders = ranges.select("kkt_number", F.col("last").alias("before"), F.lead("first").over(between).alias("after"))
    return (
        neighbours.union(borders)
        .where("after.number > before.number + 1")
        .selectExpr("kkt_number", "before.number + 1 AS first_missing", "after.number - 1 AS last_missing", "before.day AS date_before", "after.day AS date_after")
    )
