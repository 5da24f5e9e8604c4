"""Analytics, estimate and model jobs over a folder of input tables; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshare import schemas
from tillshare.functions.columns import WHITE_SPACE_CLASS
from tillshare.functions.dates import AUGUST_2019, JULY_2019, Period
from tillshare.operators import analytics, baskets, estimates, latency, models, names, reach, shifts
from tillshare.operators.sales import sales_with_brands
from tillshare.plans.report import ReportSpec, build_report
from tillshare.session import work_path
from tillshare.sources.tables import Inputs, read_table

YEAR_2019 = Period.of("2019-01-01", "2019-12-31")


def _t(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table)


def _lines_products(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, data_dir, schemas.RECEIPT_LINES), _t(spark, data_dir, schemas.PRODUCT_BRANDS)


def _brand_period_sql(name: str, first: str, last: str) -> str:
    return f"""{name} AS (
  SELECT brand, total_sum,
         CAST(ROUND(CAST(total_sum / NULLIF(SUM(total_sum) OVER (), 0) AS DECIMAL(38,9)), 2) AS DECIMAL(32,2)) AS pct
  FROM (SELECT p.brand, CAST(ROUND(SUM(s.total_sum), 2) AS DECIMAL(29,2)) AS total_sum
        FROM receipt_lines s JOIN product_brands p ON s.product_name_hash = p.product_name_hash
        WHERE s.receipt_date BETWEEN DATE '{first}' AND DATE '{last}' GROUP BY p.brand) t
)"""


BRAND_SHARE_CHANGE_SQL = f"""WITH {_brand_period_sql('prev', '2019-07-01', '2019-07-31')},
{_brand_period_sql('curr', '2019-08-01', '2019-08-31')}
SELECT coalesce(c.brand, p.brand) AS brand, p.total_sum AS total_prev, p.pct AS pct_prev,
       c.total_sum AS total_curr, c.pct AS pct_curr, CAST(c.pct - p.pct AS DECIMAL(33,2)) AS pct_change
FROM curr c FULL OUTER JOIN prev p ON c.brand IS NOT DISTINCT FROM p.brand"""


def brand_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand totals and shares of August 2019 next to July 2019."""
    lines, products = _lines_products(spark, data_dir)
    return analytics.brand_share_change(lines, products, JULY_2019, AUGUST_2019)


def top_brands_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling brands of each region in August 2019."""
    region_report = build_report(Inputs(spark, data_dir), ReportSpec(AUGUST_2019, by_region=True))
    return analytics.top_brands_per_region(region_report, 3)


BRAND_SHARE_BY_CATEGORY_SQL = """WITH top AS (SELECT kkt_number, MAX(version) AS version FROM kkt_categories GROUP BY kkt_number),
current_category AS (
  SELECT t.kkt_number, MIN(c.category) AS category
  FROM top t JOIN kkt_categories c ON c.kkt_number = t.kkt_number AND c.version = t.version GROUP BY t.kkt_number
), totals AS (
  SELECT cc.category, p.brand, ROUND(SUM(s.total_sum), 2) AS total_sum
  FROM receipt_lines s JOIN product_brands p ON s.product_name_hash = p.product_name_hash
  LEFT JOIN current_category cc ON s.kkt_number = cc.kkt_number
  WHERE s.receipt_date BETWEEN DATE '2019-08-01' AND DATE '2019-08-31'
  GROUP BY cc.category, p.brand
)
SELECT category, brand, CAST(total_sum AS DECIMAL(29,2)) AS total_sum,
       CAST(ROUND(CAST(total_sum / NULLIF(SUM(total_sum) OVER (PARTITION BY category), 0) AS DECIMAL(38,9)), 2)
            AS DECIMAL(32,2)) AS total_sum_pct
FROM totals"""


def brand_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand totals and shares per current register category, August 2019."""
    lines, products = _lines_products(spark, data_dir)
    return analytics.brand_share_by_category(lines, products, _t(spark, data_dir, schemas.KKT_CATEGORIES), AUGUST_2019)


BRAND_DAILY_CUMULATIVE_SQL = """WITH days AS (
  SELECT p.brand, s.receipt_date, CAST(SUM(s.total_sum) AS DECIMAL(28,2)) AS day_total
  FROM receipt_lines s JOIN product_brands p ON s.product_name_hash = p.product_name_hash
  WHERE s.receipt_date BETWEEN DATE '2019-08-01' AND DATE '2019-08-31'
  GROUP BY p.brand, s.receipt_date
)
SELECT brand, receipt_date, day_total,
       CAST(SUM(day_total) OVER (PARTITION BY brand ORDER BY receipt_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_total
FROM days"""


def brand_daily_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's running total by day through August 2019."""
    lines, products = _lines_products(spark, data_dir)
    return analytics.brand_daily_cumulative(lines, products, AUGUST_2019)


def approx_distinct_registers_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct registers selling each brand in 2019."""
    lines, products = _lines_products(spark, data_dir)
    in_year = lines.where(F.col("receipt_date").between(F.lit(YEAR_2019.first), F.lit(YEAR_2019.last)))
    return estimates.approx_distinct_registers_per_brand(in_year, products)


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of line amounts per brand."""
    lines, products = _lines_products(spark, data_dir)
    return estimates.approx_amount_quantiles(sales_with_brands(lines, products))


def sampled_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand shares estimated from a 10 % Bernoulli sample of the lines."""
    lines, products = _lines_products(spark, data_dir)
    return estimates.sampled_share(lines, products, 0.1)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most sold products by estimated line count, from bounded summaries."""
    lines = _t(spark, data_dir, schemas.RECEIPT_LINES)
    return estimates.heavy_hitters(lines, "product_name_hash", top=50)


def forecast_brand_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's daily sales forecast for the 31 days after the last sale day in the data."""
    lines, products = _lines_products(spark, data_dir)
    last_day = lines.agg(F.max("receipt_date")).first()[0]
    series = models.daily_brand_series(sales_with_brands(lines, products))
    return models.forecast_daily(series, last_day, horizon=31)


HOLDOUT_PERCENT = 20


def holdout_flag(hash_col: F.Column) -> F.Column:
    """True for the hashes held out from training: a fixed 20 % slice chosen by hash value."""
    return F.pmod(F.xxhash64(hash_col), F.lit(100)) < HOLDOUT_PERCENT


def brand_suggestions(spark: SparkSession, products: DataFrame, root: str) -> tuple[DataFrame, float | None]:
    """Suggest brands for unlabelled products, after measuring accuracy on a holdout.

    Writes the holdout accuracy to ``<root>/metrics`` and the suggestions to the review
    table ``<root>/suggestions``; ``product_brands`` itself is never written.  Returns the
    suggestions read back and the holdout exact-match rate.
    """
    labelled = products.where(F.col("brand").isNotNull())
    targets = products.groupBy("product_name_hash").agg(F.count("brand").alias("labels")).where("labels = 0")
    targets = products.join(targets.select("product_name_hash"), "product_name_hash", "left_semi")
    brands_per_hash = labelled.groupBy("product_name_hash").agg(
        F.countDistinct("brand").alias("n_brands"), F.max("brand").alias("label")
    )
    held = labelled.where(holdout_flag(F.col("product_name_hash")))
    train = labelled.where(~holdout_flag(F.col("product_name_hash")))
    prior = train.groupBy("brand").count().orderBy(F.col("count").desc(), F.col("brand")).first()
    fallback = prior["brand"] if prior else None
    held_pred = models.predict_brands(train, held, fallback)
    scored = held_pred.join(brands_per_hash.where("n_brands = 1"), "product_name_hash")
    metrics = scored.agg(
        F.count(F.lit(1)).alias("holdout_products"),
        F.avg((F.col("brand_pred") == F.col("label")).cast("double")).alias("exact_match_rate"),
    )
    metrics.write.mode("errorifexists").parquet(f"{root}/metrics")
    rate = spark.read.parquet(f"{root}/metrics").first()["exact_match_rate"]
    full_prior = labelled.groupBy("brand").count().orderBy(F.col("count").desc(), F.col("brand")).first()
    suggestions = models.predict_brands(labelled, targets, full_prior["brand"] if full_prior else None)
    suggestions.write.mode("errorifexists").parquet(f"{root}/suggestions")
    return spark.read.parquet(f"{root}/suggestions"), rate


def predict_unmapped_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand suggestions for listed products without a brand label, for review."""
    suggestions, _ = brand_suggestions(spark, _t(spark, data_dir, schemas.PRODUCT_BRANDS), work_path(spark, "brand_model"))
    return suggestions


TOP_BRANDS_PER_REGION_SQL = """WITH registers AS (
  SELECT i.kkt_number, i.region
  FROM kkt_info i JOIN kkt_activity a ON i.kkt_number = a.kkt_number
  WHERE a.receipt_date_max >= DATE '2019-08-01' AND a.receipt_date_min <= DATE '2019-08-31'
), totals AS (
  SELECT r.region, p.brand, ROUND(SUM(s.total_sum), 2) AS total_sum
  FROM receipt_lines s JOIN product_brands p ON s.product_name_hash = p.product_name_hash
  JOIN registers r ON s.kkt_number = r.kkt_number
  WHERE s.receipt_date BETWEEN DATE '2019-08-01' AND DATE '2019-08-31'
  GROUP BY r.region, p.brand
), shared AS (
  SELECT region, brand, CAST(total_sum AS DECIMAL(29,2)) AS total_sum,
         CAST(ROUND(CAST(total_sum / NULLIF(SUM(total_sum) OVER (PARTITION BY region), 0) AS DECIMAL(38,9)), 2)
              AS DECIMAL(32,2)) AS total_sum_pct
  FROM totals
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY region ORDER BY total_sum DESC NULLS LAST, brand ASC NULLS LAST)
                 AS INTEGER) AS rank
  FROM shared
)
SELECT region, rank, brand, total_sum, total_sum_pct FROM ranked WHERE rank <= 3"""


BRAND_REGISTER_PENETRATION_SQL = """WITH pairs AS (
  SELECT DISTINCT p.brand, s.kkt_number
  FROM receipt_lines s JOIN product_brands p ON s.product_name_hash = p.product_name_hash
  WHERE s.receipt_date BETWEEN DATE '2019-08-01' AND DATE '2019-08-31' AND s.kkt_number IS NOT NULL
)
SELECT brand, COUNT(*) AS registers,
       COUNT(*) / (SELECT COUNT(DISTINCT kkt_number) FROM pairs)::DOUBLE AS penetration
FROM pairs GROUP BY brand"""


def brand_register_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand, registers that sold it in August 2019 and their share of selling registers."""
    lines, products = _lines_products(spark, data_dir)
    return analytics.brand_register_penetration(lines, products, AUGUST_2019)


DAY_TOTAL_RESTATEMENTS_SQL = """WITH t AS (
  SELECT s.receipt_date, p.brand,
         CAST(SUM(s.total_sum) FILTER (WHERE epoch_us(s.received_at)
              < epoch_us(CAST(s.receipt_date AS TIMESTAMP)) + 4 * 86400000000) AS DECIMAL(28,2)) AS total_at_close,
         CAST(SUM(s.total_sum) AS DECIMAL(28,2)) AS total_final,
         COUNT(*) FILTER (WHERE epoch_us(s.received_at)
              >= epoch_us(CAST(s.receipt_date AS TIMESTAMP)) + 4 * 86400000000) AS late_lines
  FROM receipt_lines s JOIN product_brands p ON s.product_name_hash = p.product_name_hash
  WHERE s.receipt_date BETWEEN DATE '2019-08-01' AND DATE '2019-08-31'
  GROUP BY s.receipt_date, p.brand
)
SELECT *, CAST(coalesce(total_final, 0) - coalesce(total_at_close, 0) AS DECIMAL(28,2)) AS change FROM t"""


def day_total_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much lines received after each August 2019 day closed changed its brand totals."""
    lines, products = _lines_products(spark, data_dir)
    return analytics.day_total_restatements(lines, products, AUGUST_2019)


BRANDS_BOUGHT_TOGETHER_SQL = """WITH sold AS (
  SELECT DISTINCT s.kkt_number, s.fiscal_doc_number, p.brand
  FROM receipt_lines s JOIN product_brands p ON s.product_name_hash = p.product_name_hash
  WHERE s.kkt_number IS NOT NULL AND p.brand IS NOT NULL
), single AS (SELECT brand, COUNT(*) AS receipts FROM sold GROUP BY brand),
met AS (
  SELECT a.brand AS brand_a, b.brand AS brand_b, COUNT(*) AS receipts_both
  FROM sold a JOIN sold b ON a.kkt_number = b.kkt_number AND a.fiscal_doc_number = b.fiscal_doc_number AND a.brand < b.brand
  GROUP BY a.brand, b.brand
)
SELECT m.brand_a, m.brand_b, m.receipts_both, a.receipts AS receipts_a, b.receipts AS receipts_b,
       m.receipts_both * (SELECT COUNT(*) FROM (SELECT DISTINCT kkt_number, fiscal_doc_number FROM sold))::DOUBLE
         / (a.receipts::DOUBLE * b.receipts) AS lift
FROM met m JOIN single a ON a.brand = m.brand_a JOIN single b ON b.brand = m.brand_b"""


def brands_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of brands bought on the same receipt, and how much more often than by chance."""
    return baskets.brands_bought_together(baskets.brand_baskets(*_lines_products(spark, data_dir)))


JUNE_2020 = Period.month(2020, 6)
FIRST_QUARTER_2020 = Period.of("2020-01-01", "2020-03-31")

NOWCAST_BRAND_SALES_SQL = """WITH known AS (
  SELECT *, CAST(floor((epoch_us(received_at) - epoch_us(CAST(receipt_date AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS delay
  FROM receipt_lines WHERE epoch_us(received_at) < epoch_us(TIMESTAMP '2020-07-01')
), learnt AS (SELECT delay FROM known WHERE receipt_date BETWEEN DATE '2020-01-01' AND DATE '2020-03-31'),
factors AS (
  SELECT age, coalesce((SELECT count(*) FROM learnt)::DOUBLE / nullif((SELECT count(*) FROM learnt WHERE delay < age), 0), 1) AS factor
  FROM range(1, 31) ages(age)
), totals AS (
  SELECT p.brand, CAST(sum(s.total_sum) AS DECIMAL(28,2)) AS known_sum, sum(s.total_sum::DOUBLE * f.factor) AS expected_sum
  FROM known s JOIN product_brands p ON s.product_name_hash = p.product_name_hash
  JOIN factors f ON f.age = DATE '2020-07-01' - s.receipt_date
  WHERE s.receipt_date BETWEEN DATE '2020-06-01' AND DATE '2020-06-30' GROUP BY p.brand
)
SELECT *, expected_sum / nullif(sum(expected_sum) OVER (), 0) AS expected_share FROM totals"""


def nowcast_brand_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand sales of June 2020 as known on 1 July, raised by what usually still arrives late."""
    lines, products = _lines_products(spark, data_dir)
    return latency.nowcast_brands(lines, products, JUNE_2020, FIRST_QUARTER_2020)


BRAND_CHANGE_DRIVERS_SQL = """WITH l AS (
  SELECT *, year(receipt_date) = 2020 AS later, coalesce(kkt_number, '') || (kkt_number IS NULL) AS register
  FROM receipt_lines WHERE year(receipt_date) IN (2019, 2020)
), present AS (SELECT register, count(DISTINCT later) = 2 AS stayed FROM l GROUP BY register),
carried AS (
  SELECT p.brand, l.register, count(DISTINCT l.later) = 2 AS kept,
         coalesce(sum(total_sum) FILTER (WHERE NOT later), 0) AS s19, coalesce(sum(total_sum) FILTER (WHERE later), 0) AS s20
  FROM l JOIN product_brands p ON l.product_name_hash = p.product_name_hash GROUP BY p.brand, l.register
)
SELECT brand, CAST(sum(s19) AS DECIMAL(28,2)) AS sum_2019, CAST(sum(s20) AS DECIMAL(28,2)) AS sum_2020,
       CAST(coalesce(sum(s20 - s19) FILTER (WHERE NOT stayed), 0) AS DECIMAL(28,2)) AS from_network,
       CAST(coalesce(sum(s20 - s19) FILTER (WHERE stayed AND NOT kept), 0) AS DECIMAL(28,2)) AS from_listing,
       CAST(coalesce(sum(s20 - s19) FILTER (WHERE kept), 0) AS DECIMAL(28,2)) AS from_same
FROM carried JOIN present USING (register) GROUP BY brand"""


def brand_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's change in sales from 2019 to 2020, split by what happened at the registers."""
    lines, products = _lines_products(spark, data_dir)
    return analytics.brand_change_drivers(lines, products, YEAR_2019, Period.of("2020-01-01", "2020-12-31")).withColumnsRenamed({"sum_before": "sum_2019", "sum_after": "sum_2020"})


def brand_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the daily brand forecast for December 2020, against repeating the week before."""
    return models.forecast_accuracy(*_lines_products(spark, data_dir), Period.month(2020, 12))


def rolling_register_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers that sold each brand in the 28 days up to each day, from summaries stored per day."""
    root = work_path(spark, "reach")
    reach.add_to_reach(*_lines_products(spark, data_dir), root, 0)
    return reach.rolling_reach(spark, root, days=28)


def register_turnover_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a register's usual daily turnover changed for good."""
    return shifts.turnover_shifts(_t(spark, data_dir, schemas.RECEIPT_LINES))


SIMILAR_PRODUCT_NAMES_SQL = f"""WITH names AS (SELECT DISTINCT product_name AS name FROM product_brands),
words AS (
  SELECT name, list_distinct(list_filter(regexp_split_to_array(lower(name), '{WHITE_SPACE_CLASS}+'), lambda w: w <> '')) AS words
  FROM names
), pairs AS (
  SELECT a.name AS name_a, b.name AS name_b, len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS total
  FROM words a JOIN words b ON a.name < b.name WHERE len(a.words) > 0 AND len(b.words) > 0
)
SELECT name_a, name_b, shared::DOUBLE / (total - shared) AS similarity FROM pairs WHERE 5 * shared >= 3 * (total - shared)"""


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed products whose names share at least three fifths of their words."""
    return names.similar_names(_t(spark, data_dir, schemas.PRODUCT_BRANDS), shared=3, of=5)
