"""Register dimension: categories, activity, active pairs and chain channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillshare.functions.dates import Period

CHAIN_SHOP_SUM = 3


def activity_overlap(activity: DataFrame, period: Period) -> DataFrame:
    """Activity intervals overlapping the closed period; a NULL bound never qualifies."""
    return activity.where(
        (F.col("receipt_date_max") >= F.lit(period.first)) & (F.col("receipt_date_min") <= F.lit(period.last))
    )


def category_in_list(categories: DataFrame, items: list[str]) -> DataFrame:
    """Category rows whose category equals an item exactly; an empty list gives no rows."""
    if not items:
        return categories.where(F.lit(False))
    return categories.where(F.col("category").isin(list(items)))


def latest_matching_category(categories: DataFrame, items: list[str]) -> DataFrame:
    """Per register, its newest row among rows whose category is in ``items``.

    A grouped maximum of (version, category) finds it with a partial aggregation before
    the shuffle instead of sorting every register's rows.  Rows tied on version with the
    same category are equal, so either is the answer.
    """
    best = (
        category_in_list(categories, items)
        .groupBy("kkt_number")
        .agg(F.max(F.struct("version", "category")).alias("best"))
    )
    return best.select("kkt_number", F.col("best.category").alias("category"), F.col("best.version").alias("version"))


def current_register_category(categories: DataFrame) -> DataFrame:
    """Per register, the category of its highest version.

    When rows of that version disagree, the smallest non-NULL category in binary order
    wins; the category is NULL only when all of them are NULL.
    """
    per_version = categories.groupBy("kkt_number", "version").agg(F.min("category").alias("category"))
    best = per_version.groupBy("kkt_number").agg(F.max(F.struct("version", "category")).alias("best"))
    return best.select("kkt_number", F.col("best.category").alias("category"), F.col("best.version").alias("version"))


def active_registers(info: DataFrame, activity: DataFrame, period: Period) -> DataFrame:
    """Every (register row, overlapping activity row) pair; repeats on either side multiply."""
    overlap = activity_overlap(activity, period).select("kkt_number", "receipt_date_min", "receipt_date_max")
    pairs = info.select("kkt_number", "org_inn", "shop_id", "region").join(overlap, "kkt_number", "inner")
    return pairs.select("kkt_number", "org_inn", "shop_id", "region", "receipt_date_min", "receipt_date_max")


def _null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` treating NULL as equal to NULL, keeping the left key column."""
    r = right.withColumnRenamed(key, "__key")
    joined = left.join(r, left[key].eqNullSafe(r["__key"]), how)
    return joined.drop("__key")


def owner_shop_sums(pairs: DataFrame) -> DataFrame:
    """Per owner (NULL owners together), the sum of shop numbers over its active pairs."""
    return pairs.groupBy("org_inn").agg(F.sum("shop_id").alias("shop_sum"))


def channel_of(shop_sum) -> F.Column:
    return F.when(shop_sum >= CHAIN_SHOP_SUM, F.lit("chain")).otherwise(F.lit("nonchain"))


def register_channels(pairs: DataFrame) -> DataFrame:
    """Label each active pair 'chain' when its owner's summed shop numbers reach 3.

    The sum adds shop numbers, not distinct shops (one shop numbered 7 is a chain), over
    one term per active pair.  A NULL sum is 'nonchain'.  The owner sums are a grouped
    aggregation joined back, so the largest owner is pre-aggregated instead of landing in
    one window partition.
    """
    sums = owner_shop_sums(pairs)
    out = _null_safe_join(pairs, sums, "org_inn")
    return out.select("kkt_number", "org_inn", "shop_id", "region", channel_of(F.col("shop_sum")).alias("channel"))


def register_channels_distinct_shops(info: DataFrame, activity: DataFrame, period: Period) -> DataFrame:
    """Corrected channel: an owner is a chain when its active registers sit in 3+ distinct shops.

    Active registers are kkt_info rows with at least one overlapping activity row (a semi
    join, so activity repeats never multiply rows).  One row per distinct (kkt_number,
    org_inn).
    """
    overlap = activity_overlap(activity, period).select("kkt_number")
    active = info.join(overlap, "kkt_number", "left_semi")
    shops = active.groupBy("org_inn").agg(F.countDistinct("shop_id").alias("shops"))
    regs = active.select("kkt_number", "org_inn").distinct()
    out = _null_safe_join(regs, shops, "org_inn")
    return out.select("kkt_number", "org_inn", channel_of(F.col("shops")).alias("channel"))


def corrected_registers(info: DataFrame, activity: DataFrame, period: Period) -> DataFrame:
    """(kkt_number, region, channel) of active registers without activity fan-out.

    A kkt_info row is active when any of its register's activity intervals overlaps the
    period (a semi join, so several intervals never multiply it), exact repeats of a row
    count once, and the channel is 'chain' when the owner's active registers sit in at
    least 3 distinct shops.  A register listed in two regions still appears in both.
    """
    overlap = activity_overlap(activity, period).select("kkt_number")
    active = info.join(overlap, "kkt_number", "left_semi").select("kkt_number", "org_inn", "shop_id", "region").distinct()
    shops = active.groupBy("org_inn").agg(F.countDistinct("shop_id").alias("shops"))
    out = _null_safe_join(active, shops, "org_inn")
    return out.select("kkt_number", "region", channel_of(F.col("shops")).alias("channel")).distinct()


def registers_currently_in(categories: DataFrame, items: list[str]) -> DataFrame:
    """Registers whose current category (that of their highest version) is in ``items``."""
    current = current_register_category(categories)
    return category_in_list(current, items).select("kkt_number")


def organisation_chain_summary(pairs: DataFrame) -> DataFrame:
    """Per owner: active pairs, distinct registers, summed and distinct shops, channel."""
    agg = pairs.groupBy("org_inn").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("kkt_number").alias("registers"),
        F.sum("shop_id").alias("shop_sum"),
        F.countDistinct("shop_id").alias("shops"),
    )
    return agg.select("org_inn", "pairs", "registers", "shop_sum", "shops", channel_of(F.col("shop_sum")).alias("channel"))


def merge_activity_intervals(activity: DataFrame) -> DataFrame:
    """Merge each register's overlapping or adjacent intervals into maximal ones.

    Rows with a NULL bound or with the start after the end are ignored.  Intervals are
    ordered by start; a new island begins where the start lies more than one day after
    the latest end seen so far.  Both windows share one sort per register.
    """
    valid = activity.where(
        F.col("receipt_date_min").isNotNull()
        & F.col("receipt_date_max").isNotNull()
        & (F.col("receipt_date_min") <= F.col("receipt_date_max"))
    ).select("kkt_number", "receipt_date_min", "receipt_date_max")
    w = Window.partitionBy("kkt_number").orderBy("receipt_date_min", "receipt_date_max")
    prev_end = F.max("receipt_date_max").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = valid.withColumn(
        "starts",
        F.when(prev_end.isNull() | (F.col("receipt_date_min") > F.date_add(prev_end, 1)), 1).otherwise(0),
    )
    islands = starts.withColumn("island", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy("kkt_number", "island").agg(
        F.min("receipt_date_min").alias("receipt_date_min"), F.max("receipt_date_max").alias("receipt_date_max")
    )
    return merged.select("kkt_number", "receipt_date_min", "receipt_date_max")


def derive_register_activity(lines: DataFrame) -> DataFrame:
    """Per register with lines: first and last sale day and its line count."""
    return (
        lines.where(F.col("kkt_number").isNotNull())
        .groupBy("kkt_number")
        .agg(
            F.min("receipt_date").alias("receipt_date_min"),
            F.max("receipt_date").alias("receipt_date_max"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
