"""Data-quality and receipt jobs over a folder of input tables; each takes (spark, data_dir).

Jobs that maintain tables (quarantine, deduplicated lines, derived activity) write them
under the session's shared folder and return the rows read back from what was written.
Each ``*_SQL`` constant states the job's result in standard SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshare import schemas
from tillshare.functions.columns import WHITE_SPACE_CLASS
from tillshare.functions.dates import AUGUST_2019
from tillshare.operators import baskets, quality, receipts, registers
from tillshare.session import work_path
from tillshare.sources.batches import BatchedTable, newest
from tillshare.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table)


QUARANTINE_RECEIPT_LINES_SQL = """SELECT * FROM (
  SELECT *, CASE
    WHEN kkt_number IS NULL THEN 'null_register'
    WHEN NOT coalesce(regexp_full_match(product_name_hash, '[0-9a-f]{32}'), false) THEN 'bad_hash'
    WHEN total_sum IS NULL THEN 'null_amount'
    WHEN epoch_us(received_at) < epoch_us(CAST(receipt_date AS TIMESTAMP)) THEN 'arrived_before_sale'
  END AS reason
  FROM receipt_lines
) WHERE reason IS NOT NULL"""


def split_quarantine(lines: DataFrame, root: str) -> None:
    """Write clean lines, quarantined lines with their reason, and the rows per reason as three tables.

    They are ``<root>/clean``, ``<root>/quarantined`` and ``<root>/reason_counts``, where clean
    lines count under a NULL reason.
    """
    checked = quality.quarantine_reason(lines)
    checked.where("reason IS NULL").select(*schemas.LINE_COLUMNS).write.parquet(f"{root}/clean")
    checked.where("reason IS NOT NULL").select(*schemas.LINE_COLUMNS, "reason").write.parquet(f"{root}/quarantined")
    checked.groupBy("reason").count().write.parquet(f"{root}/reason_counts")


def quarantine_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined receipt lines with the first rule each fails; clean lines are a table of their own."""
    root = work_path(spark, "quarantine")
    split_quarantine(_t(spark, data_dir, schemas.RECEIPT_LINES), root)
    return spark.read.parquet(f"{root}/quarantined")


DEDUPE_RECEIPT_LINES_SQL = """SELECT kkt_number, fiscal_doc_number, receipt_date, product_name_hash, total_sum,
       MIN(received_at) AS received_at
FROM receipt_lines
GROUP BY kkt_number, fiscal_doc_number, receipt_date, product_name_hash, total_sum"""


def dedupe_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines without repeated deliveries, written as a table and read back."""
    path = work_path(spark, "deduped")
    quality.dedupe_receipt_lines(_t(spark, data_dir, schemas.RECEIPT_LINES)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


DUPLICATE_DIMENSION_KEYS_SQL = """WITH whole AS (
  SELECT 'kkt_info' AS table_name, kkt_number AS key_value, COUNT(*) AS n
  FROM kkt_info GROUP BY kkt_number, org_inn, shop_id, region
  UNION ALL
  SELECT 'kkt_activity', kkt_number, COUNT(*)
  FROM kkt_activity GROUP BY kkt_number, receipt_date_min, receipt_date_max
  UNION ALL
  SELECT 'product_brands', product_name_hash, COUNT(*)
  FROM product_brands GROUP BY product_name_hash, product_name, brand
)
SELECT table_name, key_value, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows
FROM whole GROUP BY table_name, key_value HAVING SUM(n) > 1"""


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated in kkt_info, kkt_activity or product_brands."""
    return quality.duplicate_dimension_keys(
        _t(spark, data_dir, schemas.KKT_INFO),
        _t(spark, data_dir, schemas.KKT_ACTIVITY),
        _t(spark, data_dir, schemas.PRODUCT_BRANDS),
    )


UNMAPPED_PRODUCT_SALES_SQL = """SELECT product_name_hash, COUNT(*) AS lines, COUNT(DISTINCT kkt_number) AS registers,
       CAST(SUM(total_sum) AS DECIMAL(28,2)) AS total_sum
FROM receipt_lines s
WHERE receipt_date BETWEEN DATE '2019-08-01' AND DATE '2019-08-31'
  AND NOT EXISTS (SELECT 1 FROM product_brands p WHERE p.product_name_hash = s.product_name_hash)
GROUP BY product_name_hash"""


def unmapped_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """August 2019 sales of products missing from the brand list."""
    return quality.unmapped_product_sales(
        _t(spark, data_dir, schemas.RECEIPT_LINES), _t(spark, data_dir, schemas.PRODUCT_BRANDS), AUGUST_2019
    )


SALES_OUTSIDE_ACTIVE_REGISTERS_SQL = """WITH l AS (
  SELECT kkt_number, COUNT(*) AS lines, SUM(total_sum) AS total_sum FROM receipt_lines
  WHERE receipt_date BETWEEN DATE '2019-08-01' AND DATE '2019-08-31' AND kkt_number IS NOT NULL
  GROUP BY kkt_number
), known AS (SELECT DISTINCT kkt_number FROM kkt_info),
active AS (
  SELECT DISTINCT i.kkt_number FROM kkt_info i JOIN kkt_activity a ON i.kkt_number = a.kkt_number
  WHERE a.receipt_date_max >= DATE '2019-08-01' AND a.receipt_date_min <= DATE '2019-08-31'
)
SELECT l.kkt_number, CASE WHEN k.kkt_number IS NULL THEN 'unknown_register' ELSE 'inactive' END AS reason,
       l.lines, CAST(l.total_sum AS DECIMAL(28,2)) AS total_sum
FROM l LEFT JOIN known k ON l.kkt_number = k.kkt_number LEFT JOIN active a ON l.kkt_number = a.kkt_number
WHERE a.kkt_number IS NULL"""


def sales_outside_active_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """August 2019 sales lost by region and channel reports, per register and reason."""
    return quality.sales_outside_active_registers(
        _t(spark, data_dir, schemas.RECEIPT_LINES),
        _t(spark, data_dir, schemas.KKT_INFO),
        _t(spark, data_dir, schemas.KKT_ACTIVITY),
        AUGUST_2019,
    )


PRODUCT_MAPPING_CONFLICTS_SQL = """SELECT product_name_hash,
       list_sort(list_distinct(list(brand) FILTER (WHERE brand IS NOT NULL))) AS brands, COUNT(*) AS rows
FROM product_brands GROUP BY product_name_hash HAVING COUNT(DISTINCT brand) >= 2"""


def product_mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed under more than one brand."""
    return quality.product_mapping_conflicts(_t(spark, data_dir, schemas.PRODUCT_BRANDS))


_NORMAL_REGION = (
    f"replace(lower(regexp_replace(region, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')), 'ё', 'е')"
)

REGION_NAME_VARIANTS_SQL = f"""SELECT normal_region, list_sort(list_distinct(list(region))) AS variants,
       COUNT(DISTINCT kkt_number) AS registers
FROM (SELECT region, kkt_number, {_NORMAL_REGION} AS normal_region FROM kkt_info WHERE region IS NOT NULL)
GROUP BY normal_region HAVING COUNT(DISTINCT region) >= 2"""


def region_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region spellings that differ only in case, surrounding space or the letter yo."""
    return quality.region_name_variants(_t(spark, data_dir, schemas.KKT_INFO))


REGISTER_CATEGORY_CONFLICTS_SQL = """SELECT kkt_number, version,
       list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))) AS categories,
       COUNT(*) AS rows
FROM kkt_categories GROUP BY kkt_number, version
HAVING COUNT(DISTINCT category) + MAX(CASE WHEN category IS NULL THEN 1 ELSE 0 END) >= 2"""


def register_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(register, version) pairs holding different categories."""
    return quality.register_category_conflicts(_t(spark, data_dir, schemas.KKT_CATEGORIES))


RECEIPT_TOTALS_SQL = """SELECT kkt_number, fiscal_doc_number, MIN(receipt_date) AS receipt_date, COUNT(*) AS lines,
       CAST(SUM(total_sum) AS DECIMAL(28,2)) AS total_sum, MIN(received_at) AS first_received_at
FROM receipt_lines GROUP BY kkt_number, fiscal_doc_number"""


def receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole receipts rebuilt from their lines."""
    return receipts.receipt_totals(_t(spark, data_dir, schemas.RECEIPT_LINES))


REGISTER_DAILY_TURNOVER_SQL = """SELECT kkt_number, receipt_date, COUNT(DISTINCT fiscal_doc_number) AS receipts,
       COUNT(*) AS lines, CAST(SUM(total_sum) AS DECIMAL(28,2)) AS total_sum,
       COUNT(*) FILTER (WHERE total_sum < 0) AS returns
FROM receipt_lines GROUP BY kkt_number, receipt_date"""


def register_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts, lines, amount and returns per register and day."""
    return receipts.register_daily_turnover(_t(spark, data_dir, schemas.RECEIPT_LINES))


REGISTER_SALES_ANOMALIES_SQL = """WITH d AS (
  SELECT kkt_number, receipt_date, CAST(SUM(total_sum) AS DECIMAL(28,2)) AS turnover FROM receipt_lines
  WHERE kkt_number IS NOT NULL GROUP BY kkt_number, receipt_date HAVING COUNT(total_sum) > 0
), s AS (
  SELECT kkt_number, AVG(CAST(turnover AS DOUBLE)) AS m, STDDEV_POP(CAST(turnover AS DOUBLE)) AS sd, COUNT(*) AS n
  FROM d GROUP BY kkt_number
)
SELECT d.kkt_number, d.receipt_date, d.turnover, s.m AS mean_turnover, (CAST(d.turnover AS DOUBLE) - s.m) / s.sd AS z
FROM d JOIN s ON d.kkt_number = s.kkt_number
WHERE s.n >= 10 AND s.sd > 0 AND abs(CAST(d.turnover AS DOUBLE) - s.m) > 3 * s.sd"""


def register_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register-days with turnover more than three standard deviations from the register's mean."""
    return receipts.register_sales_anomalies(_t(spark, data_dir, schemas.RECEIPT_LINES))


DERIVE_REGISTER_ACTIVITY_SQL = """SELECT kkt_number, MIN(receipt_date) AS receipt_date_min, MAX(receipt_date) AS receipt_date_max,
       COUNT(*) AS lines
FROM receipt_lines WHERE kkt_number IS NOT NULL GROUP BY kkt_number"""

def derive_register_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity intervals recomputed from the lines and upserted by register."""
    derived = registers.derive_register_activity(_t(spark, data_dir, schemas.RECEIPT_LINES))
    columns = [c for c in derived.columns if c != "kkt_number"]
    table = BatchedTable(work_path(spark, "activity"), ["kkt_number"], dict.fromkeys(columns, newest))
    table.write(derived, 0)
    return table.read(spark)


MISSING_RECEIPTS_SQL = """WITH receipts AS (
  SELECT kkt_number, fiscal_doc_number, MIN(receipt_date) AS day
  FROM receipt_lines WHERE kkt_number IS NOT NULL GROUP BY kkt_number, fiscal_doc_number
), neighbours AS (
  SELECT *, LEAD(fiscal_doc_number) OVER w AS next_number, LEAD(day) OVER w AS next_day
  FROM receipts WINDOW w AS (PARTITION BY kkt_number ORDER BY fiscal_doc_number)
)
SELECT kkt_number, fiscal_doc_number + 1 AS first_missing, next_number - 1 AS last_missing,
       day AS date_before, next_day AS date_after
FROM neighbours WHERE next_number > fiscal_doc_number + 1"""


def missing_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts that registers issued but never delivered, as gaps in their receipt numbers."""
    return baskets.missing_receipts(_t(spark, data_dir, schemas.RECEIPT_LINES))
