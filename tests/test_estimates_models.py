import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tillshare import schemas
from tillshare.operators import estimates, models
from tillshare.operators.sales import sales_with_brands
from tillshare.plans.analytics_jobs import brand_suggestions
from tillshare.sources.tables import read_table


def test_heavy_hitters_find_every_frequent_value_within_the_bound(spark):
    # Made-up skewed column: value i occurs 1000 // (i + 1) times, spread over 8 partitions.
    rows = [(f"v{i}",) for i in range(300) for _ in range(1000 // (i + 1))]
    df = spark.createDataFrame(rows, "product_name_hash string").repartition(8)
    n = len(rows)
    exact = {}
    for (v,) in rows:
        exact[v] = exact.get(v, 0) + 1
    got = {r.product_name_hash: r.lines_est for r in estimates.heavy_hitters(df, "product_name_hash", top=50, tracked=512).collect()}
    assert len(got) <= 50
    for v, c in exact.items():
        if c > 0.01 * n:
            assert v in got
    for v, est in got.items():
        assert abs(est - exact[v]) <= 0.01 * n


def test_distinct_registers_and_quantiles_within_their_bounds(spark, sf01):
    lines = read_table(spark, sf01, schemas.RECEIPT_LINES)
    branded = sales_with_brands(lines, read_table(spark, sf01, schemas.PRODUCT_BRANDS)).cache()
    exact = {r.brand: r.n for r in branded.where("kkt_number IS NOT NULL").groupBy("brand").agg(F.countDistinct("kkt_number").alias("n")).collect()}
    est = {r.brand: r.registers for r in estimates.approx_distinct_registers(branded).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[b] - exact[b]) <= 0.05 * exact[b] for b in exact)
    amounts = {}
    for r in branded.where("total_sum IS NOT NULL").select("brand", F.col("total_sum").cast("double").alias("a")).collect():
        amounts.setdefault(r.brand, []).append(r.a)
    for r in estimates.approx_amount_quantiles(branded).collect():
        a = np.sort(amounts[r.brand])
        n = len(a)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = np.searchsorted(a, v, "left"), np.searchsorted(a, v, "right") - 1
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n - 1


def test_sampled_share_keeps_about_a_tenth_of_lines(spark, sf01):
    lines = read_table(spark, sf01, schemas.RECEIPT_LINES)
    kept = lines.sample(False, 0.1, 42).count()
    assert abs(kept - 0.1 * lines.count()) < 4 * np.sqrt(lines.count() * 0.09)
    shares = estimates.sampled_share(lines, read_table(spark, sf01, schemas.PRODUCT_BRANDS)).collect()
    assert abs(sum(r.share_est for r in shares if r.share_est is not None) - 1) < 1e-9


def test_forecast_beats_a_recent_mean_on_a_held_out_month(spark, sf01):
    lines = read_table(spark, sf01, schemas.RECEIPT_LINES)
    series = models.daily_brand_series(sales_with_brands(lines, read_table(spark, sf01, schemas.PRODUCT_BRANDS))).cache()
    end = dt.date(2020, 11, 30)
    fc = {(r.brand, r.receipt_date): r.forecast_total for r in models.forecast_daily(series, end, 31).collect()}
    hist = {}
    actual = {}
    for r in series.collect():
        if end - dt.timedelta(days=28) < r.receipt_date <= end:
            hist[r.brand] = hist.get(r.brand, 0.0) + r.total
        if end < r.receipt_date <= end + dt.timedelta(days=31):
            actual[(r.brand, r.receipt_date)] = r.total
    brands = {b for b, _ in fc}
    days = [end + dt.timedelta(days=i) for i in range(1, 32)]
    model_err = np.mean([abs(fc[(b, d)] - actual.get((b, d), 0.0)) for b in brands for d in days])
    base_err = np.mean([abs(hist.get(b, 0.0) / 28 - actual.get((b, d), 0.0)) for b in brands for d in days])
    assert len(fc) == 31 * len(brands)
    assert model_err < base_err


def test_brand_suggestions_meet_the_holdout_accuracy(spark, sf01, scratch):
    products = read_table(spark, sf01, schemas.PRODUCT_BRANDS)
    suggestions, rate = brand_suggestions(spark, products, scratch)
    assert rate >= 0.9
    targets = products.groupBy("product_name_hash").agg(F.count("brand").alias("n")).where("n = 0")
    assert suggestions.count() == targets.count() == suggestions.select("product_name_hash").distinct().count()
    labels = {r.brand for r in products.where("brand IS NOT NULL").select("brand").distinct().collect()}
    assert {r.brand_pred for r in suggestions.collect()} <= labels


def test_sampled_shares_of_large_brands_are_within_ten_percent(spark, data_root):
    sf = f"{data_root}/sf0.1"
    lines = read_table(spark, sf, schemas.RECEIPT_LINES)
    products = read_table(spark, sf, schemas.PRODUCT_BRANDS)
    exact_sums = {
        r.brand: r.s
        for r in sales_with_brands(lines, products).groupBy("brand").agg(F.sum(F.col("total_sum").cast("double")).alias("s")).collect()
    }
    total = sum(v for v in exact_sums.values() if v is not None)
    large = {b: v / total for b, v in exact_sums.items() if v is not None and v / total >= 0.05}
    est = {r.brand: r.share_est for r in estimates.sampled_share(lines, products, 0.1).collect()}
    assert large
    for b, s in large.items():
        assert abs(est[b] - s) <= 0.1 * s


def test_distinct_registers_are_the_same_through_either_product_join(spark, sf01):
    lines = read_table(spark, sf01, schemas.RECEIPT_LINES)
    products = read_table(spark, sf01, schemas.PRODUCT_BRANDS)
    small = sorted(tuple(r) for r in estimates.approx_distinct_registers_per_brand(lines, products).collect() if r.brand)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    large = sorted(tuple(r) for r in estimates.approx_distinct_registers_per_brand(lines, products).collect() if r.brand)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [b for b, _ in small] == [b for b, _ in large]
    assert all(abs(a - b) <= 0.05 * max(a, b) for (_, a), (_, b) in zip(small, large))


def test_brands_named_by_words_with_digits_and_old_brands(spark):
    # Made-up products and sales.
    named = spark.createDataFrame([("h1", "7UP 1л", "7UP"), ("h2", "7UP 2л", "7UP"), ("h3", "Кола 1л", "Кола"), ("h4", "Кола 2л", "Кола")], "product_name_hash string, product_name string, brand string")
    new = spark.createDataFrame([("n1", "7UP 1л")], "product_name_hash string, product_name string")
    assert models.predict_brands(named, new, "Кола").first().brand_pred == "7UP"
    series = spark.createDataFrame([("old", dt.date(2019, 1, 5), 10.0), ("new", dt.date(2020, 12, 30), 5.0)], "brand string, receipt_date date, total double")
    assert models.forecast_daily(series, dt.date(2020, 12, 31)).groupBy("brand").count().where("count = 31").count() == 2
