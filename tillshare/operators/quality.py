"""Data-quality checks: quarantine, deduplication, duplicate keys and label conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillshare import schemas
from tillshare.functions.columns import EXACT_SUM, day_start_micros, is_valid_hash, region_normal_form
from tillshare.functions.dates import Period
from tillshare.operators.registers import activity_overlap
from tillshare.operators.sales import sales_in_period

# Quarantine rules in the order they are tried; the first failing rule is the reason.
QUARANTINE_RULES = ("null_register", "bad_hash", "null_amount", "arrived_before_sale")


def quarantine_reason(lines: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a line fails, or NULL for a clean line."""
    before_sale = F.unix_micros(F.col("received_at")) < day_start_micros(F.col("receipt_date"))
    reason = (
        F.when(F.col("kkt_number").isNull(), F.lit("null_register"))
        .when(~F.coalesce(is_valid_hash(F.col("product_name_hash")), F.lit(False)), F.lit("bad_hash"))
        .when(F.col("total_sum").isNull(), F.lit("null_amount"))
        .when(F.coalesce(before_sale, F.lit(False)), F.lit("arrived_before_sale"))
    )
    return lines.withColumn("reason", reason)


def dedupe_receipt_lines(lines: DataFrame) -> DataFrame:
    """One row per line identity (NULL equal to NULL) with its earliest ``received_at``.

    Copies are rare, so lines are placed before they are grouped: grouping them where they are read would
    hold nearly every line of a task in memory, or spill it, to save little.
    """
    firsts = lines.repartition("kkt_number", "receipt_date").groupBy(*schemas.LINE_IDENTITY).agg(F.min("received_at").alias("received_at"))
    return firsts.select(*schemas.LINE_COLUMNS)


def _duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = whole.groupBy(key).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("rows") > 1).select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("key_value"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
    )


def duplicate_dimension_keys(info: DataFrame, activity: DataFrame, products: DataFrame) -> DataFrame:
    """Keys occurring in more than one row of a dimension, with total and distinct row counts."""
    return (
        _duplicate_keys(info, schemas.KKT_INFO, "kkt_number")
        .unionByName(_duplicate_keys(activity, schemas.KKT_ACTIVITY, "kkt_number"))
        .unionByName(_duplicate_keys(products, schemas.PRODUCT_BRANDS, "product_name_hash"))
    )


def unmapped_product_sales(lines: DataFrame, products: DataFrame, period: Period) -> DataFrame:
    """Per product sold in the period but absent from the brand list: lines, registers, amount.

    Lines are first aggregated per (product, register), so dominant products and the
    busiest register are combined before the anti join and the final shuffle.
    """
    sold = sales_in_period(lines, period)
    per_pair = sold.groupBy("product_name_hash", "kkt_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_sum").alias("total_sum")
    )
    listed = products.select("product_name_hash").distinct()
    unlisted = per_pair.join(listed, "product_name_hash", "left_anti")
    return unlisted.groupBy("product_name_hash").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count("kkt_number").alias("registers"),
        F.sum("total_sum").cast(EXACT_SUM).alias("total_sum"),
    )


def sales_outside_active_registers(lines: DataFrame, info: DataFrame, activity: DataFrame, period: Period) -> DataFrame:
    """Per register with period sales that region and channel reports lose, and why."""
    sold = sales_in_period(lines, period).where(F.col("kkt_number").isNotNull())
    per_kkt = sold.groupBy("kkt_number").agg(F.count(F.lit(1)).alias("lines"), F.sum("total_sum").alias("total_sum"))
    known = info.select("kkt_number").distinct().withColumn("known", F.lit(True))
    overlap = activity_overlap(activity, period).select("kkt_number")
    active = info.select("kkt_number").join(overlap, "kkt_number", "left_semi").distinct()
    lost = per_kkt.join(active, "kkt_number", "left_anti").join(known, "kkt_number", "left")
    return lost.select(
        "kkt_number",
        F.when(F.col("known").isNull(), F.lit("unknown_register")).otherwise(F.lit("inactive")).alias("reason"),
        F.col("lines").cast("bigint").alias("lines"),
        F.col("total_sum").cast(EXACT_SUM).alias("total_sum"),
    )


def product_mapping_conflicts(products: DataFrame) -> DataFrame:
    """Products listed with two or more different non-NULL brands."""
    agg = products.groupBy("product_name_hash").agg(
        F.array_sort(F.collect_set("brand")).alias("brands"), F.count(F.lit(1)).alias("rows")
    )
    return agg.where(F.size("brands") >= 2).select("product_name_hash", "brands", "rows")


def region_name_variants(info: DataFrame) -> DataFrame:
    """Normal region forms shared by two or more raw spellings, with the registers using them."""
    named = info.where(F.col("region").isNotNull()).withColumn("normal_region", region_normal_form(F.col("region")))
    agg = named.groupBy("normal_region").agg(
        F.array_sort(F.collect_set("region")).alias("variants"), F.countDistinct("kkt_number").alias("registers")
    )
    return agg.where(F.size("variants") >= 2).select("normal_region", "variants", "registers")


def register_category_conflicts(categories: DataFrame) -> DataFrame:
    """(register, version) pairs whose rows carry two or more categories, NULL counting as one."""
    agg = categories.groupBy("kkt_number", "version").agg(
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.max(F.col("category").isNull().cast("int")).alias("has_null"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.where(F.size("categories") + F.col("has_null") >= 2).select("kkt_number", "version", "categories", "rows")
