"""Single-operator jobs over a folder of input tables; each takes (spark, data_dir).

They expose each step of the report on its own, with the parameters a report of August
2019 (or the week of 2019-08-05) uses, so each step can be inspected and checked apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillshare import schemas
from tillshare.functions.dates import AUGUST_2019, Period
from tillshare.operators import metrics, registers, sales
from tillshare.sources.files import scan_table as _scan_table
from tillshare.sources.tables import read_table, table_path

WEEK = Period.of("2019-08-05", "2019-08-11")


def _t(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The receipt lines through the generic format-and-options reader."""
    return _scan_table(spark, "parquet", {"path": table_path(data_dir, schemas.RECEIPT_LINES)})


def sales_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines sold in the week 2019-08-05 to 2019-08-11."""
    return sales.sales_in_period(_t(spark, data_dir, schemas.RECEIPT_LINES), WEEK)


def activity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity intervals overlapping August 2019."""
    return registers.activity_overlap(_t(spark, data_dir, schemas.KKT_ACTIVITY), AUGUST_2019)


def category_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category rows whose category is FMCG or HoReCa, exactly."""
    return registers.category_in_list(_t(spark, data_dir, schemas.KKT_CATEGORIES), ["FMCG", "HoReCa"])


def latest_matching_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per register, its newest FMCG row."""
    return registers.latest_matching_category(_t(spark, data_dir, schemas.KKT_CATEGORIES), ["FMCG"])


def current_register_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per register, the category of its highest version."""
    return registers.current_register_category(_t(spark, data_dir, schemas.KKT_CATEGORIES))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines of registers that ever were FMCG."""
    return sales.sales_by_category(
        _t(spark, data_dir, schemas.RECEIPT_LINES), _t(spark, data_dir, schemas.KKT_CATEGORIES), ["FMCG"]
    )


def sales_with_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines with the brand of every matching product row."""
    return sales.sales_with_brands(_t(spark, data_dir, schemas.RECEIPT_LINES), _t(spark, data_dir, schemas.PRODUCT_BRANDS))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return registers.active_registers(
        _t(spark, data_dir, schemas.KKT_INFO), _t(spark, data_dir, schemas.KKT_ACTIVITY), AUGUST_2019
    )


def active_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows paired with their activity rows overlapping August 2019."""
    return _pairs(spark, data_dir)


def register_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain or non-chain label of every active pair of August 2019."""
    return registers.register_channels(_pairs(spark, data_dir))


def register_channels_distinct_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected channel from distinct shops of active registers, August 2019."""
    return registers.register_channels_distinct_shops(
        _t(spark, data_dir, schemas.KKT_INFO), _t(spark, data_dir, schemas.KKT_ACTIVITY), AUGUST_2019
    )


def organisation_chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, the facts that decide its channel in August 2019."""
    return registers.organisation_chain_summary(_pairs(spark, data_dir))


def sales_with_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """August 2019 lines with region and channel of every active pair of their register."""
    lines = sales.sales_in_period(_t(spark, data_dir, schemas.RECEIPT_LINES), AUGUST_2019)
    return sales.sales_with_registers(lines, registers.register_channels(_pairs(spark, data_dir)))


def _brand_totals(spark: SparkSession, data_dir: str, grain: list[str]) -> DataFrame:
    lines = _t(spark, data_dir, schemas.RECEIPT_LINES)
    return metrics.brand_totals(lines, _t(spark, data_dir, schemas.PRODUCT_BRANDS), grain)


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded total per brand over all lines."""
    return _brand_totals(spark, data_dir, [])


def share_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's share of its day's total, over all lines."""
    return metrics.with_share(_brand_totals(spark, data_dir, ["receipt_date"]), ["receipt_date", "brand"])


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's share of the grand total, over all lines."""
    return metrics.with_share(_brand_totals(spark, data_dir, []), ["brand"])


def merge_activity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal activity intervals per register."""
    return registers.merge_activity_intervals(_t(spark, data_dir, schemas.KKT_ACTIVITY))


SCAN_TABLE_SQL = "SELECT * FROM receipt_lines"

SALES_IN_PERIOD_SQL = "SELECT * FROM receipt_lines WHERE receipt_date BETWEEN DATE '2019-08-05' AND DATE '2019-08-11'"

ACTIVITY_OVERLAP_SQL = """SELECT * FROM kkt_activity
WHERE receipt_date_max >= DATE '2019-08-01' AND receipt_date_min <= DATE '2019-08-31'"""

CATEGORY_IN_LIST_SQL = "SELECT * FROM kkt_categories WHERE category IN ('FMCG', 'HoReCa')"

LATEST_MATCHING_CATEGORY_SQL = """SELECT kkt_number, 'FMCG' AS category, MAX(version) AS version
FROM kkt_categories WHERE category = 'FMCG' GROUP BY kkt_number"""

CURRENT_REGISTER_CATEGORY_SQL = """WITH top AS (SELECT kkt_number, MAX(version) AS version FROM kkt_categories GROUP BY kkt_number)
SELECT t.kkt_number, MIN(c.category) AS category, t.version
FROM top t JOIN kkt_categories c ON c.kkt_number = t.kkt_number AND c.version = t.version
GROUP BY t.kkt_number, t.version"""

SALES_BY_CATEGORY_SQL = """SELECT * FROM receipt_lines
WHERE kkt_number IN (SELECT kkt_number FROM kkt_categories WHERE category = 'FMCG')"""

SALES_WITH_BRANDS_SQL = """SELECT s.*, p.brand
FROM receipt_lines s JOIN product_brands p ON s.product_name_hash = p.product_name_hash"""

_PAIRS = """SELECT i.kkt_number, i.org_inn, i.shop_id, i.region, a.receipt_date_min, a.receipt_date_max
FROM kkt_info i JOIN kkt_activity a ON i.kkt_number = a.kkt_number
WHERE a.receipt_date_max >= DATE '2019-08-01' AND a.receipt_date_min <= DATE '2019-08-31'"""

ACTIVE_REGISTERS_SQL = _PAIRS

REGISTER_CHANNELS_SQL = f"""SELECT kkt_number, org_inn, shop_id, region,
       CASE WHEN SUM(shop_id) OVER (PARTITION BY org_inn) >= 3 THEN 'chain' ELSE 'nonchain' END AS channel
FROM ({_PAIRS}) pairs"""

SALES_WITH_REGISTERS_SQL = f"""SELECT s.kkt_number, s.receipt_date, s.product_name_hash, s.total_sum, r.region, r.channel
FROM receipt_lines s JOIN ({REGISTER_CHANNELS_SQL}) r ON s.kkt_number = r.kkt_number
WHERE s.receipt_date BETWEEN DATE '2019-08-01' AND DATE '2019-08-31'"""

REGISTER_CHANNELS_DISTINCT_SHOPS_SQL = """WITH active AS (
  SELECT * FROM kkt_info i WHERE EXISTS (
    SELECT 1 FROM kkt_activity a WHERE a.kkt_number = i.kkt_number
      AND a.receipt_date_max >= DATE '2019-08-01' AND a.receipt_date_min <= DATE '2019-08-31')
), shops AS (SELECT org_inn, COUNT(DISTINCT shop_id) AS shops FROM active GROUP BY org_inn)
SELECT DISTINCT a.kkt_number, a.org_inn, CASE WHEN s.shops >= 3 THEN 'chain' ELSE 'nonchain' END AS channel
FROM active a JOIN shops s ON a.org_inn IS NOT DISTINCT FROM s.org_inn"""

ORGANISATION_CHAIN_SUMMARY_SQL = f"""SELECT org_inn, COUNT(*) AS pairs, COUNT(DISTINCT kkt_number) AS registers,
       CAST(SUM(shop_id) AS BIGINT) AS shop_sum, COUNT(DISTINCT shop_id) AS shops,
       CASE WHEN SUM(shop_id) >= 3 THEN 'chain' ELSE 'nonchain' END AS channel
FROM ({_PAIRS}) pairs GROUP BY org_inn"""

MERGE_ACTIVITY_INTERVALS_SQL = """WITH v AS (
  SELECT DISTINCT kkt_number, receipt_date_min, receipt_date_max FROM kkt_activity
  WHERE receipt_date_min IS NOT NULL AND receipt_date_max IS NOT NULL AND receipt_date_min <= receipt_date_max
), marked AS (
  SELECT *, CASE WHEN MAX(receipt_date_max) OVER (PARTITION BY kkt_number ORDER BY receipt_date_min, receipt_date_max
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 1 DAY >= receipt_date_min
                 THEN 0 ELSE 1 END AS starts
  FROM v
), islands AS (
  SELECT *, SUM(starts) OVER (PARTITION BY kkt_number ORDER BY receipt_date_min, receipt_date_max
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM marked
)
SELECT kkt_number, MIN(receipt_date_min) AS receipt_date_min, MAX(receipt_date_max) AS receipt_date_max
FROM islands GROUP BY kkt_number, island"""
