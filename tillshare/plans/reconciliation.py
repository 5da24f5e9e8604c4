"""Where a regional category report loses and multiplies sales, step by step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshare.functions.columns import EXACT_SUM
from tillshare.functions.dates import AUGUST_2019, Period
from tillshare.operators.registers import activity_overlap
from tillshare.operators.sales import registers_in_categories
from tillshare.sources.tables import Inputs

STEPS = ("period", "category", "brand", "register")


def _matches(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Per key, how many rows a join with ``rows`` finds."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def reconcile_report(inputs: Inputs, period: Period, categories: list[str]) -> DataFrame:
    """Four rows, one per step of the report: lines and amounts after it, lost by it and added by it.

    The steps are the report's own: the period, the registers ever in ``categories``, every product row
    of the same hash, and every active pair of the same register.  ``lines_lost`` had no match;
    ``lines_added`` are the copies beyond each first match.

    Joined rows are never written out.  Lines are summed per register and product, meet the number of
    matches of each key, and the products of these numbers say how many rows every join makes.
    """
    day = F.col("receipt_date")
    inside = F.coalesce((day >= F.lit(period.first)) & (day <= F.lit(period.last)), F.lit(False))
    sold = inputs.lines.select(
        inside.alias("inside"), F.when(inside, F.col("kkt_number")).alias("kkt_number"), F.when(inside, F.col("product_name_hash")).alias("product_name_hash"), "total_sum"
    )
    sold = sold.groupBy("inside", "kkt_number", "product_name_hash").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("total_sum"), F.lit(0)).alias("amount"))

    pairs = _matches(inputs.info, "kkt_number", "rows").join(_matches(activity_overlap(inputs.activity, period), "kkt_number", "intervals"), "kkt_number")
    matched = (
        sold.join(registers_in_categories(inputs.categories, categories).withColumn("listed", F.lit(1)), "kkt_number", "left")
        .join(_matches(inputs.products, "product_name_hash", "brands"), "product_name_hash", "left")
        .join(pairs.select("kkt_number", (F.col("rows") * F.col("intervals")).alias("registers")), "kkt_number", "left")
    )

    # Rows that each line has become before a step, and how many each of those becomes in it.
    found = [F.col("inside").cast("long"), *(F.coalesce(c, F.lit(0)).cast("long") for c in ("listed", "brands", "registers"))]
    before, sums = F.lit(1).cast("long"), []
    for step, matches in zip(STEPS, found):
        parts = {"": matches, "_lost": (matches == 0).cast("long"), "_added": F.greatest(matches - 1, F.lit(0))}
        sums += [total.alias(f"{step}{part}_{measure}") for part, times in parts.items() for measure, total in _measures(before * times).items()]
        before = before * matches
    totals = matched.agg(*sums)

    def row(number: int, step: str) -> Column:
        taken = [F.col(f"{step}{part}_{measure}") for part in ("", "_lost", "_added") for measure in ("lines", "sum")]
        names = ["lines", "total_sum", "lines_lost", "sum_lost", "lines_added", "sum_added"]
        return F.struct(F.lit(number).alias("step_no"), F.lit(step).alias("step"), *(c.alias(n) for c, n in zip(taken, names)))

    return totals.select(F.inline(F.array(*[row(i + 1, step) for i, step in enumerate(STEPS)])))


def _measures(times: Column) -> dict[str, Column]:
    """Lines and amount of all rows when each is taken ``times`` times; 0 if there are none."""
    amount = F.col("amount") * times.cast("decimal(10,0)")
    return {"lines": F.coalesce(F.sum(F.col("n") * times), F.lit(0)), "sum": F.coalesce(F.sum(amount), F.lit(0)).cast(EXACT_SUM)}


REPORT_RECONCILIATION_SQL = """WITH l AS (SELECT row_number() OVER () AS id, * FROM receipt_lines),
inside AS (SELECT * FROM l WHERE receipt_date BETWEEN DATE '2019-08-01' AND DATE '2019-08-31'),
listed AS (SELECT * FROM inside WHERE kkt_number IN (SELECT kkt_number FROM kkt_categories WHERE category = 'FMCG')),
branded AS (SELECT s.*, row_number() OVER (PARTITION BY s.id) AS copy, row_number() OVER () AS branded_id
            FROM listed s JOIN product_brands p ON s.product_name_hash = p.product_name_hash),
placed AS (SELECT b.*, row_number() OVER (PARTITION BY branded_id) AS pair
           FROM branded b JOIN kkt_info i ON b.kkt_number = i.kkt_number JOIN kkt_activity a ON b.kkt_number = a.kkt_number
           WHERE a.receipt_date_max >= DATE '2019-08-01' AND a.receipt_date_min <= DATE '2019-08-31'),
steps AS (
  SELECT 1 AS step_no, 'period' AS step, (SELECT count(*) FROM l) AS before, (SELECT sum(total_sum) FROM l) AS sum_before,
         count(*) AS lines, sum(total_sum) AS total_sum, 0 AS added, 0 AS sum_added FROM inside
  UNION ALL SELECT 2, 'category', (SELECT count(*) FROM inside), (SELECT sum(total_sum) FROM inside), count(*), sum(total_sum), 0, 0 FROM listed
  UNION ALL SELECT 3, 'brand', (SELECT count(*) FROM listed), (SELECT sum(total_sum) FROM listed), count(*), sum(total_sum),
         count(*) FILTER (WHERE copy > 1), sum(total_sum) FILTER (WHERE copy > 1) FROM branded
  UNION ALL SELECT 4, 'register', (SELECT count(*) FROM branded), (SELECT sum(total_sum) FROM branded), count(*), sum(total_sum),
         count(*) FILTER (WHERE pair > 1), sum(total_sum) FILTER (WHERE pair > 1) FROM placed
)
SELECT step_no, step, lines, CAST(coalesce(total_sum, 0) AS DECIMAL(28,2)) AS total_sum,
       CAST(before + added - lines AS BIGINT) AS lines_lost,
       CAST(coalesce(sum_before, 0) + coalesce(sum_added, 0) - coalesce(total_sum, 0) AS DECIMAL(28,2)) AS sum_lost,
       CAST(added AS BIGINT) AS lines_added, CAST(coalesce(sum_added, 0) AS DECIMAL(28,2)) AS sum_added
FROM steps"""


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the August 2019 report of FMCG registers by region does not add up to all sales."""
    return reconcile_report(Inputs(spark, data_dir), AUGUST_2019, ["FMCG"])
