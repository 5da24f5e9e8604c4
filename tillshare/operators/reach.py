"""How many registers sell each brand, from stored daily summaries that answer any window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillshare.operators.sales import sales_with_brands
from tillshare.sources.batches import BatchedTable

# Each summary estimates its number of registers with a standard error of about 0.5 %.
SKETCH_BITS = 15


def _summaries(root: str) -> BatchedTable:
    return BatchedTable(f"{root}/daily_reach", ["brand", "day"], {"registers": F.hll_union_agg})


def _last_day(root: str) -> BatchedTable:
    return BatchedTable(f"{root}/last_day", [], {"receipt_date": F.max})


def daily_reach(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per brand and sale day, a mergeable sketch of the registers that sold the brand.

    Lines join every product row of the same hash; those without a register are left out.  Each
    register counts once a day before the sketches are made, so busy registers cost no more than others.
    """
    sold = lines.where("kkt_number IS NOT NULL").select("receipt_date", "kkt_number", "product_name_hash").distinct()
    return sales_with_brands(sold, products).groupBy("brand", F.col("receipt_date").alias("day")).agg(F.hll_sketch_agg("kkt_number", SKETCH_BITS).alias("registers"))


def add_to_reach(lines: DataFrame, products: DataFrame, root: str, batch: int) -> None:
    """Add a numbered batch of lines to the summaries of their days below ``root``; adding it again changes nothing."""
    _summaries(root).write(daily_reach(lines, products), batch)
    _last_day(root).write(lines.select("receipt_date"), batch)


def rolling_reach(spark: SparkSession, root: str, days: int) -> DataFrame:
    """Estimated registers per brand in the ``days`` days up to each day, from the stored summaries alone.

    There is a row for every day whose window holds a sale of the brand, up to the last sale day of any
    line.  A register that sold on several days counts once.  A task holds the summaries of one brand,
    which are as many as there are days.
    """
    summaries, last = _summaries(root).read(spark), _last_day(root).read(spark).first()[0]
    shown = F.sequence("day", F.least(F.date_add("day", days - 1), F.lit(last).cast("date")))
    calendar = summaries.select("brand", F.explode(shown).alias("day")).distinct()
    own = summaries.select(F.col("brand").alias("_brand"), F.col("day").alias("_day"), "registers")
    filled = calendar.join(own, F.col("brand").eqNullSafe(F.col("_brand")) & (F.col("day") == F.col("_day")), "left")
    window = Window.partitionBy("brand").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return filled.select("brand", "day", F.hll_sketch_estimate(F.hll_union_agg("registers").over(window)).alias("registers"))
