"""Reference SQL of the report shapes, for checking the DataFrame plans on another engine.

The statements use only standard SQL over tables named as the inputs, so any engine that
reads the Parquet files as views can run them.  Measures are cast to the report's decimal
types; the share is computed through DECIMAL(38,9) so engines that divide decimals as
doubles round like Spark.
"""

from __future__ import annotations

from tillshare.functions.columns import WHITE_SPACE_CLASS

REGISTERS_CTE = """registers AS (
  SELECT i.kkt_number, {region} AS region,
         CASE WHEN SUM(i.shop_id) OVER (PARTITION BY i.org_inn) >= 3 THEN 'chain' ELSE 'nonchain' END AS channel
  FROM kkt_info i JOIN kkt_activity a ON i.kkt_number = a.kkt_number
  WHERE a.receipt_date_max >= DATE '{first}' AND a.receipt_date_min <= DATE '{last}'
)"""


def report_sql(
    keys: list[str],
    first: str,
    last: str,
    categories: list[str] | None,
    lines: str = "receipt_lines",
    region: str = "i.region",
    ctes: tuple[str, ...] = (),
) -> str:
    """SQL of one report shape: ``keys`` in report order, brand last.

    ``lines`` names the line table, ``region`` the region expression over ``kkt_info i``,
    and ``ctes`` adds common table expressions in front.
    """
    registers = "region" in keys or "channel" in keys
    cols = ", ".join(keys)
    group = ", ".join(("s." if k == "receipt_date" else "") + k for k in keys)
    parts = [k for k in keys if k != "brand"]
    over = f"PARTITION BY {', '.join(parts)}" if parts else ""
    extra = list(ctes)
    ctes = extra + ([REGISTERS_CTE.format(first=first, last=last, region=region)] if registers else [])
    where = [f"s.receipt_date BETWEEN DATE '{first}' AND DATE '{last}'"]
    if categories is not None:
        items = ", ".join("'" + c.replace("'", "''") + "'" for c in categories) or "NULL"
        where.append(f"s.kkt_number IN (SELECT kkt_number FROM kkt_categories WHERE category IN ({items}))")
    join_regs = "JOIN registers r ON s.kkt_number = r.kkt_number" if registers else ""
    ctes.append(
        f"""totals AS (
  SELECT {group}, ROUND(SUM(s.total_sum), 2) AS total_sum
  FROM {lines} s JOIN product_brands p ON s.product_name_hash = p.product_name_hash
  {join_regs}
  WHERE {' AND '.join(where)}
  GROUP BY {group}
)"""
    )
    return f"""WITH {', '.join(ctes)}
SELECT {cols}, CAST(total_sum AS DECIMAL(29,2)) AS total_sum,
       CAST(ROUND(CAST(total_sum / NULLIF(SUM(total_sum) OVER ({over}), 0) AS DECIMAL(38,9)), 2) AS DECIMAL(32,2))
         AS total_sum_pct
FROM totals"""


_AUG = ("2019-08-01", "2019-08-31")
_FMCG = ["FMCG"]

REPORT_BRAND_SQL = report_sql(["brand"], *_AUG, None)
REPORT_DATE_SQL = report_sql(["receipt_date", "brand"], *_AUG, None)
REPORT_REGION_SQL = report_sql(["region", "brand"], *_AUG, None)
REPORT_CHANNEL_SQL = report_sql(["channel", "brand"], *_AUG, None)
REPORT_DATE_REGION_SQL = report_sql(["receipt_date", "region", "brand"], *_AUG, None)
REPORT_DATE_CHANNEL_SQL = report_sql(["receipt_date", "channel", "brand"], *_AUG, None)
REPORT_REGION_CHANNEL_SQL = report_sql(["region", "channel", "brand"], *_AUG, None)
REPORT_DATE_REGION_CHANNEL_SQL = report_sql(["receipt_date", "region", "channel", "brand"], *_AUG, None)
REPORT_BRAND_CATEGORY_SQL = report_sql(["brand"], *_AUG, _FMCG)
REPORT_DATE_CATEGORY_SQL = report_sql(["receipt_date", "brand"], *_AUG, _FMCG)
REPORT_REGION_CATEGORY_SQL = report_sql(["region", "brand"], *_AUG, _FMCG)
REPORT_CHANNEL_CATEGORY_SQL = report_sql(["channel", "brand"], *_AUG, _FMCG)
REPORT_DATE_REGION_CATEGORY_SQL = report_sql(["receipt_date", "region", "brand"], *_AUG, _FMCG)
REPORT_DATE_CHANNEL_CATEGORY_SQL = report_sql(["receipt_date", "channel", "brand"], *_AUG, _FMCG)
REPORT_REGION_CHANNEL_CATEGORY_SQL = report_sql(["region", "channel", "brand"], *_AUG, _FMCG)
REPORT_DATE_REGION_CHANNEL_CATEGORY_SQL = report_sql(["receipt_date", "region", "channel", "brand"], *_AUG, _FMCG)

# The entry-point example: the week of 2019-08-05, categories text 'FMCG,', by region.
GENERATED_REPORT_SQL = report_sql(["region", "brand"], "2019-08-05", "2019-08-11", _FMCG)

# The report read from the day-partitioned snapshot equals the brand report of August 2019.
REPORT_FROM_SNAPSHOT_SQL = REPORT_BRAND_SQL

SALES_TOTALS_SQL = """SELECT p.brand, CAST(ROUND(SUM(s.total_sum), 2) AS DECIMAL(29,2)) AS total_sum
FROM receipt_lines s JOIN product_brands p ON s.product_name_hash = p.product_name_hash
GROUP BY p.brand"""

SHARE_WITHIN_GROUP_SQL = """WITH totals AS (
  SELECT s.receipt_date, p.brand, ROUND(SUM(s.total_sum), 2) AS total_sum
  FROM receipt_lines s JOIN product_brands p ON s.product_name_hash = p.product_name_hash
  GROUP BY s.receipt_date, p.brand
)
SELECT receipt_date, brand, CAST(total_sum AS DECIMAL(29,2)) AS total_sum,
       CAST(ROUND(CAST(total_sum / NULLIF(SUM(total_sum) OVER (PARTITION BY receipt_date), 0) AS DECIMAL(38,9)), 2)
            AS DECIMAL(32,2)) AS total_sum_pct
FROM totals"""

SHARE_OF_TOTAL_SQL = """WITH totals AS (
  SELECT p.brand, ROUND(SUM(s.total_sum), 2) AS total_sum
  FROM receipt_lines s JOIN product_brands p ON s.product_name_hash = p.product_name_hash
  GROUP BY p.brand
)
SELECT brand, CAST(total_sum AS DECIMAL(29,2)) AS total_sum,
       CAST(ROUND(CAST(total_sum / NULLIF(SUM(total_sum) OVER (), 0) AS DECIMAL(38,9)), 2) AS DECIMAL(32,2))
         AS total_sum_pct
FROM totals"""

# Regions in normal form: surrounding white space trimmed, lower case, yo written as ye.
NORMAL_REGION_SQL = (
    f"replace(lower(regexp_replace(i.region, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')), 'ё', 'е')"
)
REPORT_REGION_NORMALISED_SQL = report_sql(["region", "brand"], *_AUG, None, region=NORMAL_REGION_SQL)

DEDUPLICATED_LINES_CTE = """deduplicated AS (
  SELECT kkt_number, fiscal_doc_number, receipt_date, product_name_hash, total_sum, MIN(received_at) AS received_at
  FROM receipt_lines GROUP BY kkt_number, fiscal_doc_number, receipt_date, product_name_hash, total_sum
)"""
REPORT_BRAND_DEDUPLICATED_SQL = report_sql(["brand"], *_AUG, None, lines="deduplicated", ctes=(DEDUPLICATED_LINES_CTE,))

REPORT_REGION_CHANNEL_CORRECTED_SQL = """WITH active AS (
  SELECT DISTINCT i.kkt_number, i.org_inn, i.shop_id, i.region FROM kkt_info i
  WHERE EXISTS (SELECT 1 FROM kkt_activity a WHERE a.kkt_number = i.kkt_number
                AND a.receipt_date_max >= DATE '2019-08-01' AND a.receipt_date_min <= DATE '2019-08-31')
), shops AS (SELECT org_inn, COUNT(DISTINCT shop_id) AS shops FROM active GROUP BY org_inn),
registers AS (
  SELECT DISTINCT a.kkt_number, a.region, CASE WHEN s.shops >= 3 THEN 'chain' ELSE 'nonchain' END AS channel
  FROM active a JOIN shops s ON a.org_inn IS NOT DISTINCT FROM s.org_inn
), top AS (SELECT kkt_number, MAX(version) AS version FROM kkt_categories GROUP BY kkt_number),
current_category AS (
  SELECT t.kkt_number, MIN(c.category) AS category
  FROM top t JOIN kkt_categories c ON c.kkt_number = t.kkt_number AND c.version = t.version GROUP BY t.kkt_number
), totals AS (
  SELECT r.region, r.channel, p.brand, ROUND(SUM(s.total_sum), 2) AS total_sum
  FROM receipt_lines s JOIN product_brands p ON s.product_name_hash = p.product_name_hash
  JOIN registers r ON s.kkt_number = r.kkt_number
  WHERE s.receipt_date BETWEEN DATE '2019-08-01' AND DATE '2019-08-31'
    AND s.kkt_number IN (SELECT kkt_number FROM current_category WHERE category IN ('FMCG'))
  GROUP BY r.region, r.channel, p.brand
)
SELECT region, channel, brand, CAST(total_sum AS DECIMAL(29,2)) AS total_sum,
       CAST(ROUND(CAST(total_sum / NULLIF(SUM(total_sum) OVER (PARTITION BY region, channel), 0) AS DECIMAL(38,9)), 2)
            AS DECIMAL(32,2)) AS total_sum_pct
FROM totals"""
