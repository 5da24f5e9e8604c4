"""Brand analytics built on the report's line semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillshare.functions.columns import EXACT_SUM, rounded_from_partials, share
from tillshare.functions.dates import Period
from tillshare.operators.registers import current_register_category
from tillshare.operators.sales import brand_partials, sales_in_period, sales_with_brands
from tillshare.session import checkpointed


def _branded(lines: DataFrame, products: DataFrame) -> DataFrame:
    return lines.join(products.select("product_name_hash", "brand"), "product_name_hash", "inner")


def brand_share_change(lines: DataFrame, products: DataFrame, prev: Period, curr: Period) -> DataFrame:
    """Brand totals and shares of two periods side by side, from one scan of the lines.

    Lines of both periods are tagged, totalled per (period, brand) and shared within the
    period; pivoting with a grouped aggregation keeps the NULL brand as its own row.
    """
    day = F.col("receipt_date")
    tag = F.when(day.between(F.lit(curr.first), F.lit(curr.last)), F.lit("curr")).when(
        day.between(F.lit(prev.first), F.lit(prev.last)), F.lit("prev")
    )
    both = lines.where(
        day.between(F.lit(prev.first), F.lit(prev.last)) | day.between(F.lit(curr.first), F.lit(curr.last))
    ).withColumn("period", tag)
    partial = brand_partials(both.select("period", "product_name_hash", "total_sum"), products, ["period"])
    totals = partial.select("period", "brand", F.round(F.col("total_sum"), 2).alias("total_sum"))
    shared = totals.withColumn("pct", share(F.col("total_sum"), F.sum("total_sum").over(Window.partitionBy("period"))))

    def pick(period: str, col: str) -> F.Column:
        return F.max(F.when(F.col("period") == period, F.col(col)))

    wide = shared.groupBy("brand").agg(
        pick("prev", "total_sum").alias("total_prev"),
        pick("prev", "pct").alias("pct_prev"),
        pick("curr", "total_sum").alias("total_curr"),
        pick("curr", "pct").alias("pct_curr"),
    )
    return wide.withColumn("pct_change", F.col("pct_curr") - F.col("pct_prev"))


def top_brands_per_region(region_report: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` best-selling brands of each region of a region report, with their rank.

    Ranking is by total descending (NULL totals last), ties by brand ascending with the
    NULL brand last.  Spark keeps only ``top`` rows per region before the window sort.
    """
    w = Window.partitionBy("region").orderBy(F.col("total_sum").desc_nulls_last(), F.col("brand").asc_nulls_last())
    ranked = region_report.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("region", "rank", "brand", "total_sum", "total_sum_pct")


def brand_share_by_category(lines: DataFrame, products: DataFrame, categories: DataFrame, period: Period) -> DataFrame:
    """Brand totals and shares per current register category.

    Lines are aggregated to (register, brand) before the register-keyed join (through the
    product join of :func:`brand_partials`), and the join
    is a left join so registers without category rows (and NULL registers) fall under NULL.
    """
    sold = sales_in_period(lines, period).select("kkt_number", "product_name_hash", "total_sum")
    partial = brand_partials(sold, products, ["kkt_number"])
    current = current_register_category(categories).select("kkt_number", "category")
    tagged = partial.join(current, "kkt_number", "left")
    totals = tagged.groupBy("category", "brand").agg(rounded_from_partials(F.col("total_sum")).alias("total_sum"))
    w = Window.partitionBy("category")
    return totals.withColumn("total_sum_pct", share(F.col("total_sum"), F.sum("total_sum").over(w))).select(
        "category", "brand", "total_sum", "total_sum_pct"
    )


def brand_daily_cumulative(lines: DataFrame, products: DataFrame, period: Period) -> DataFrame:
    """Per brand and sale day: the day's exact total and the running total through that day."""
    sold = sales_in_period(lines, period).select("receipt_date", "product_name_hash", "total_sum")
    partial = brand_partials(sold, products, ["receipt_date"])
    days = partial.select("brand", "receipt_date", F.col("total_sum").alias("day_total"))
    w = Window.partitionBy("brand").orderBy("receipt_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("cumulative_total", F.sum("day_total").over(w))


def brand_register_penetration(lines: DataFrame, products: DataFrame, period: Period) -> DataFrame:
    """Per brand: registers that sold it in the period, and their share of all selling registers.

    A selling register has at least one line of a listed product in the period.  Lines are first
    reduced to distinct (brand, register) pairs, so the busiest register contributes one row per
    brand; both counts then come from one aggregation, by brand and over all.
    """
    sold = _branded(sales_in_period(lines, period).select("kkt_number", "product_name_hash"), products)
    pairs = sold.where(F.col("kkt_number").isNotNull()).select("brand", "kkt_number").distinct()
    sets = [[F.col("brand")], []]
    counts = pairs.groupingSets(sets, "brand").agg(F.countDistinct("kkt_number").alias("registers"), F.grouping("brand").alias("over_all"))
    all_registers = F.max(F.when(F.col("over_all") == 1, F.col("registers"))).over(Window.partitionBy())
    share = counts.withColumn("penetration", F.col("registers") / all_registers)
    return share.where("over_all = 0").select("brand", "registers", "penetration")


def day_total_restatements(lines: DataFrame, products: DataFrame, period: Period, close_after_days: int = 4) -> DataFrame:
    """Per (day, brand): the total known when the day closed, the final total, and the change.

    A day closes ``close_after_days`` days after it starts (00:00 UTC); lines received
    later restate it.  Both totals come from one aggregation with a conditional sum.
    """
    sold = _branded(sales_in_period(lines, period).select("receipt_date", "product_name_hash", "total_sum", "received_at"), products)
    closes = F.unix_date(F.col("receipt_date")).cast("long") + F.lit(close_after_days)
    on_time = F.unix_micros(F.col("received_at")) < closes * F.lit(86_400_000_000)
    totals = sold.groupBy("receipt_date", "brand").agg(
        F.sum(F.when(on_time, F.col("total_sum"))).cast(EXACT_SUM).alias("total_at_close"),
        F.sum("total_sum").cast(EXACT_SUM).alias("total_final"),
        F.count(F.when(~on_time, F.lit(1))).alias("late_lines"),
    )
    change = F.coalesce(F.col("total_final"), F.lit(0)) - F.coalesce(F.col("total_at_close"), F.lit(0))
    return totals.withColumn("change", change.cast(EXACT_SUM))


def brand_change_drivers(lines: DataFrame, products: DataFrame, before: Period, after: Period) -> DataFrame:
    """Per brand, its sales in two periods and the parts of the change that different registers made.

    ``from_network``: registers that sold anything in only one of the periods.  ``from_listing``: registers
    present in both that carried the brand in only one.  ``from_same``: registers that carried it in
    both.  The parts add up to the change.  NULL is one register and one brand; amounts that are NULL count as
    0, but their lines still show that a brand was carried.

    Lines are summed per register and product first, so neither the busiest register nor a dominant
    product is ever gathered, and the register's own presence comes from the same sums.
    """
    day = F.col("receipt_date")
    in_after = (day >= F.lit(after.first)) & (day <= F.lit(after.last))
    both = lines.where(((day >= F.lit(before.first)) & (day <= F.lit(before.last))) | in_after)
    amount = F.coalesce("total_sum", F.lit(0))
    measures = {"sum_before": F.sum(F.when(~in_after, amount)), "sum_after": F.sum(F.when(in_after, amount))}
    sums = checkpointed(both.groupBy("kkt_number", "product_name_hash").agg(*(m.alias(n) for n, m in measures.items())))

    def seen(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("sum_before").alias("sum_before"), F.sum("sum_after").alias("sum_after"))

    in_both = F.col("sum_before").isNotNull() & F.col("sum_after").isNotNull()
    stayed = seen(sums, "kkt_number").select(F.col("kkt_number").alias("_register"), in_both.alias("_stayed"))
    carried = seen(sales_with_brands(sums, products), "kkt_number", "brand")
    carried = carried.join(stayed, F.col("kkt_number").eqNullSafe(F.col("_register")))
    driver = F.when(~F.col("_stayed"), "network").when(~in_both, "listing").otherwise("same")
    before_sum, after_sum = F.coalesce("sum_before", F.lit(0)), F.coalesce("sum_after", F.lit(0))
    parts = [F.coalesce(F.sum(F.when(driver == d, after_sum - before_sum)), F.lit(0)).cast(EXACT_SUM).alias(f"from_{d}") for d in ("network", "listing", "same")]
    return carried.groupBy("brand").agg(F.sum(before_sum).cast(EXACT_SUM).alias("sum_before"), F.sum(after_sum).cast(EXACT_SUM).alias("sum_after"), *parts)
