"""Laws of the report that must hold on any input."""

from decimal import Decimal

from pyspark.sql import functions as F

from tillshare.functions.dates import AUGUST_2019
from tillshare.plans.report import ReportSpec, build_report
from tillshare.sources.tables import Inputs, read_table


def _totals(df, *keys):
    return {tuple(r[k] for k in keys): r.total_sum for r in df.collect()}


def test_day_totals_add_up_to_brand_totals(spark, odd):
    by_day = build_report(Inputs(spark, odd), ReportSpec(AUGUST_2019, by_date=True))
    summed = by_day.groupBy("brand").agg(F.sum("total_sum").alias("total_sum"))
    brands = build_report(Inputs(spark, odd), ReportSpec(AUGUST_2019))
    assert _totals(summed, "brand") == {k: v for k, v in _totals(brands, "brand").items()}


def test_repeated_category_rows_change_nothing(spark, odd):
    base = Inputs(spark, odd)
    doubled = Inputs(spark, odd, kkt_categories=read_table(spark, odd, "kkt_categories").unionAll(read_table(spark, odd, "kkt_categories")))
    spec = ReportSpec(AUGUST_2019, ("FMCG",), by_region=True)
    assert sorted(map(tuple, build_report(base, spec).collect()), key=repr) == sorted(
        map(tuple, build_report(doubled, spec).collect()), key=repr
    )


def test_duplicating_every_product_row_doubles_totals_and_keeps_shares(spark, odd):
    products = read_table(spark, odd, "product_brands")
    spec = ReportSpec(AUGUST_2019, by_channel=True)
    once = {(r.channel, r.brand): (r.total_sum, r.total_sum_pct) for r in build_report(Inputs(spark, odd), spec).collect()}
    twice_inputs = Inputs(spark, odd, product_brands=products.unionAll(products))
    twice = {(r.channel, r.brand): (r.total_sum, r.total_sum_pct) for r in build_report(twice_inputs, spec).collect()}
    assert once.keys() == twice.keys()
    for k, (t, p) in once.items():
        assert twice[k][0] == (None if t is None else t * 2)
        assert twice[k][1] == p


def test_positive_shares_sum_to_one_within_rounding(spark, odd):
    lines = read_table(spark, odd, "receipt_lines").where(F.col("total_sum") > 0)
    out = build_report(Inputs(spark, odd, receipt_lines=lines), ReportSpec(AUGUST_2019, by_region=True)).collect()
    groups = {}
    for r in out:
        groups.setdefault(r.region, []).append(r.total_sum_pct)
    for shares in groups.values():
        assert abs(sum(shares) - Decimal(1)) <= Decimal("0.005") * len(shares)


def test_adjacent_periods_union_to_the_covering_period(spark, odd):
    from tillshare.functions.dates import Period
    from tillshare.operators.sales import sales_in_period

    lines = read_table(spark, odd, "receipt_lines")
    first, second = Period.of("2019-08-01", "2019-08-10"), Period.of("2019-08-11", "2019-08-31")
    union = sales_in_period(lines, first).unionAll(sales_in_period(lines, second))
    whole = sales_in_period(lines, AUGUST_2019)
    assert union.exceptAll(whole).count() == 0 and whole.exceptAll(union).count() == 0


def test_duplicating_products_doubles_the_branded_lines(spark, odd):
    from tillshare.operators.sales import sales_with_brands

    lines = read_table(spark, odd, "receipt_lines")
    products = read_table(spark, odd, "product_brands")
    once = sales_with_brands(lines, products)
    twice = sales_with_brands(lines, products.unionAll(products))
    assert twice.exceptAll(once.unionAll(once)).count() == 0 and once.unionAll(once).exceptAll(twice).count() == 0
