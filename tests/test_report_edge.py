import datetime as dt
import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import edge_inputs
from tillshare.functions.dates import Period
from tillshare.operators.metrics import with_share
from tillshare.plans.report import ReportSpec, build_report
from tillshare.plans.report_jobs import all_report_shapes
from tillshare.schemas import conform
from tillshare.sources.tables import Inputs

WEEK = ("2019-08-05", "2019-08-11")


def rows(df):
    return [tuple(r) for r in df.collect()]


def dec(x):
    return None if x is None else Decimal(x)


def test_e1_brand_report(spark):
    out = build_report(edge_inputs(spark), ReportSpec.parse(*WEEK))
    assert rows(out) == [("alpha", dec("68.00"), dec("0.39")), ("beta", dec("106.00"), dec("0.61"))]


def test_e2_region_and_channel(spark):
    out = build_report(edge_inputs(spark), ReportSpec.parse(*WEEK, region=True, channel=True))
    assert rows(out) == [
        (None, "nonchain", "alpha", dec("6.00"), dec("1.00")),
        ("North", "chain", "alpha", dec("30.00"), dec("0.30")),
        ("North", "chain", "beta", dec("70.00"), dec("0.70")),
        ("South", "chain", "alpha", dec("5.00"), None),
        ("South", "chain", "beta", dec("-5.00"), None),
        ("South", "nonchain", "alpha", dec("30.00"), dec("1.00")),
        ("South", "nonchain", "beta", None, None),
    ]


def test_e3_region_with_category(spark):
    out = build_report(edge_inputs(spark), ReportSpec.parse(*WEEK, categories="FMCG", region=True))
    assert rows(out) == [("North", "alpha", dec("30.00"), dec("0.30")), ("North", "beta", dec("70.00"), dec("0.70"))]


def test_report_types(spark):
    out = build_report(edge_inputs(spark), ReportSpec.parse(*WEEK, receipt_date=True, region=True, channel=True))
    assert out.schema.simpleString() == (
        "struct<receipt_date:date,region:string,channel:string,brand:string,"
        "total_sum:decimal(29,2),total_sum_pct:decimal(32,2)>"
    )


@pytest.mark.parametrize("a, b, pa, pb", [("10.00", "70.00", "0.13", "0.88"), ("57.00", "143.00", "0.29", "0.72")])
def test_shares_round_half_away_from_zero_from_rounded_totals(spark, a, b, pa, pb):
    totals = spark.createDataFrame([("x", Decimal(a)), ("y", Decimal(b))], "brand string, total_sum decimal(29,2)")
    assert [r.total_sum_pct for r in with_share(totals, ["brand"]).orderBy("brand").collect()] == [dec(pa), dec(pb)]


def test_zero_and_null_group_totals_give_null_shares(spark):
    totals = spark.createDataFrame(
        [("d1", "x", Decimal("5")), ("d1", "y", Decimal("-5")), ("d2", "x", None)],
        "receipt_date string, brand string, total_sum decimal(29,2)",
    )
    out = with_share(totals, ["receipt_date", "brand"]).collect()
    assert all(r.total_sum_pct is None for r in out)


def test_channel_counts_shop_numbers_not_shops(spark):
    # k4 alone in owner B with shop number 7 is a chain; owner C is not, because k6 is inactive.
    out = build_report(edge_inputs(spark), ReportSpec.parse(*WEEK, channel=True))
    got = {(r.channel, r.brand): r.total_sum for r in out.collect()}
    assert got[("chain", "alpha")] == dec("35.00")  # k1 10 + k3 5 + k4 20
    assert got[("nonchain", "alpha")] == dec("36.00")  # k5 30 + k7 3 twice


def test_category_filter_matches_any_version_and_never_multiplies(spark):
    out = build_report(edge_inputs(spark), ReportSpec.parse(*WEEK, categories="FMCG"))
    assert rows(out) == [("alpha", dec("30.00"), dec("0.30")), ("beta", dec("70.00"), dec("0.70"))]


@pytest.mark.parametrize("text, n", [("FMCG,", 2), (",", 0), ("fmcg", 1), ("FMCG ", 0), ("Pharma,FMCG", 2)])
def test_category_text_is_split_without_trimming(spark, text, n):
    out = build_report(edge_inputs(spark), ReportSpec.parse(*WEEK, categories=text))
    assert out.count() == n


def test_bounds_are_inclusive_and_reversed_bounds_are_empty(spark):
    inputs = edge_inputs(spark)
    one_day = build_report(inputs, ReportSpec.parse("2019-08-05", "2019-08-05"))
    assert rows(one_day) == [("alpha", dec("10.00"), dec("1.00"))]
    assert build_report(inputs, ReportSpec.parse("2019-08-11", "2019-08-05")).count() == 0


def test_malformed_bounds_fail_before_any_data_is_read(spark):
    inputs = Inputs(spark, "/nonexistent-folder")
    with pytest.raises(ValueError):
        ReportSpec.parse("2019-08-5", "2019-08-11")
    assert inputs.opened == []


def test_only_needed_inputs_are_opened(spark, sf001):
    for spec, expected in [
        (ReportSpec.parse(*WEEK), ["receipt_lines", "product_brands"]),
        (ReportSpec.parse(*WEEK, categories="FMCG"), ["receipt_lines", "kkt_categories", "product_brands"]),
        (ReportSpec.parse(*WEEK, region=True), ["receipt_lines", "product_brands", "kkt_info", "kkt_activity"]),
    ]:
        inputs = Inputs(spark, sf001)
        build_report(inputs, spec)
        assert sorted(inputs.opened) == sorted(expected)


def test_rows_are_sorted_with_nulls_first_in_binary_order(spark):
    out = build_report(edge_inputs(spark), ReportSpec.parse(*WEEK, region=True))
    regions = [r.region for r in out.collect()]
    assert regions[0] is None and regions[1:] == sorted(regions[1:])
    brands = spark.createDataFrame([("b", Decimal(1)), ("B", Decimal(1)), ("a", Decimal(1)), (None, Decimal(1))], "brand string, total_sum decimal(18,2)")
    lines = brands.select(
        F.lit("k").alias("kkt_number"), F.lit(1).cast("bigint").alias("fiscal_doc_number"),
        F.lit(dt.date(2019, 8, 6)).alias("receipt_date"), F.col("brand").alias("product_name_hash"), "total_sum",
        F.current_timestamp().alias("received_at"),
    ).where(F.col("product_name_hash").isNotNull())
    products = brands.select(F.col("brand").alias("product_name_hash"), F.lit("n").alias("product_name"), "brand")
    out = build_report(Inputs(spark, receipt_lines=lines, product_brands=products), ReportSpec.parse(*WEEK))
    assert [r.brand for r in out.collect()] == ["B", "a", "b"]


def test_all_shapes_equal_the_single_reports(spark):
    inputs = edge_inputs(spark)
    period = Period.of(*WEEK)
    every = all_report_shapes(inputs, period, ("FMCG",))
    for cat in (None, ("FMCG",)):
        for d in (False, True):
            for r in (False, True):
                for c in (False, True):
                    spec = ReportSpec(period, cat, d, r, c)
                    single = rows(build_report(edge_inputs(spark), spec))
                    part = every.where(F.col("shape") == spec.name).select(*spec.keys, "total_sum", "total_sum_pct")
                    assert sorted(rows(part), key=repr) == sorted(single, key=repr), spec.name


E2_CSV = """region,channel,brand,total_sum,total_sum_pct
,nonchain,alpha,6.00,1.00
North,chain,alpha,30.00,0.30
North,chain,beta,70.00,0.70
South,chain,alpha,5.00,
South,chain,beta,-5.00,
South,nonchain,alpha,30.00,1.00
South,nonchain,beta,,
"""


def test_written_report_text_equals_the_golden_file(spark, scratch):
    import glob

    from tillshare.plans.report import generate_report

    clock = dt.datetime(2019, 9, 1, 8, 0, 0)
    report, location = generate_report(edge_inputs(spark), scratch, *WEEK, region=True, channel=True, clock=clock)
    assert location.endswith("/01-09-2019_08-00-00/report")
    parts = sorted(glob.glob(f"{location}/part-*.csv"))
    body = []
    for p in parts:
        lines = open(p, encoding="utf-8").read().splitlines()
        assert lines[0] == "region,channel,brand,total_sum,total_sum_pct"
        body += lines[1:]
    assert "\n".join(["region,channel,brand,total_sum,total_sum_pct", *body]) + "\n" == E2_CSV
    assert len(report.collect()) == 7


def test_chain_threshold_and_null_owners(spark):
    from tillshare.operators.registers import register_channels

    pairs = spark.createDataFrame(
        [
            ("a1", "A", 1, "N"), ("a2", "A", 2, "N"),  # sum 3: chain
            ("b1", "B", 2, "N"), ("b2", "B", None, "N"),  # sum 2, NULL adds nothing: nonchain
            ("n1", None, 1, "S"), ("n2", None, 2, "S"),  # NULL owners pool: sum 3, chain
            ("c1", "C", None, "S"),  # NULL sum: nonchain
            ("d1", "D", 1, "S"), ("d1", "D", 1, "S"), ("d1", "D", 1, "S"),  # one register, three pairs: chain
        ],
        "kkt_number string, org_inn string, shop_id bigint, region string",
    )
    got = {(r.kkt_number, r.channel) for r in register_channels(pairs).collect()}
    assert got == {
        ("a1", "chain"), ("a2", "chain"), ("b1", "nonchain"), ("b2", "nonchain"),
        ("n1", "chain"), ("n2", "chain"), ("c1", "nonchain"), ("d1", "chain"),
    }


def test_all_shapes_equal_the_single_reports_on_tables(spark, sf001):
    from tillshare.functions.dates import AUGUST_2019

    every = all_report_shapes(Inputs(spark, sf001), AUGUST_2019, ("FMCG",)).collect()
    by_shape = {}
    for r in every:
        by_shape.setdefault(r.shape, []).append(r)
    assert len(by_shape) == 16
    for cat in (None, ("FMCG",)):
        for d in (False, True):
            for reg in (False, True):
                for c in (False, True):
                    spec = ReportSpec(AUGUST_2019, cat, d, reg, c)
                    single = rows(build_report(Inputs(spark, sf001), spec))
                    part = [tuple(r[k] for k in [*spec.keys, "total_sum", "total_sum_pct"]) for r in by_shape[spec.name]]
                    assert sorted(part, key=repr) == sorted(single, key=repr), spec.name


def test_reports_are_the_same_through_every_kind_of_join(spark, odd):
    specs = [ReportSpec(Period.month(2019, 8), None, True, False, False), ReportSpec(Period.month(2019, 8), ("FMCG",), True, True, True)]
    import re

    per_product = re.compile(r"Aggregate \[[^\]]*product_name_hash")

    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    small = []
    for s in specs:
        df = build_report(Inputs(spark, odd), s)
        assert bool(per_product.search(plan(df))) != s.needs_registers
        small.append(sorted(rows(df), key=repr))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled = [sorted(rows(build_report(Inputs(spark, odd), s)), key=repr) for s in specs]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert shuffled == small
    every = all_report_shapes(Inputs(spark, odd), Period.month(2019, 8))
    assert every.where(F.col("shape") == "report_date").count() == len(small[0])


def test_every_shape_is_written_as_its_own_report(spark, sf001, scratch):
    import glob

    from tillshare.functions.dates import AUGUST_2019
    from tillshare.plans.report_jobs import all_shape_specs, write_all_shapes

    specs = all_shape_specs(AUGUST_2019)
    shapes = all_report_shapes(Inputs(spark, sf001), AUGUST_2019).checkpoint()
    write_all_shapes(shapes, specs, scratch, dt.datetime(2019, 9, 1, 0, 0, 0))
    for spec in specs:
        parts = sorted(glob.glob(f"{scratch}/{spec.name}/01-09-2019_00-00-00/report/part-*.csv"))
        header = open(parts[0], encoding="utf-8").readline().strip()
        assert header == ",".join([*spec.keys, "total_sum", "total_sum_pct"])


def test_corrected_rules_on_the_edge_fixture(spark):
    # k1 left FMCG (current HoReCa) and drops out; k7 counts once despite two intervals;
    # owner A (k1..k3, shops 1, 2, 3) stays a chain, owner B (one shop numbered 7) does not.
    region_channel = ReportSpec(Period.of(*WEEK), None, False, True, True, corrected=True)
    got = {(r.region, r.channel, r.brand): r.total_sum for r in build_report(edge_inputs(spark), region_channel).collect()}
    assert got[(None, "nonchain", "alpha")] == dec("3.00")
    assert got[("North", "nonchain", "alpha")] == dec("20.00")
    assert got[("North", "chain", "alpha")] == dec("10.00")
    fmcg = ReportSpec(Period.of(*WEEK), ("FMCG",), False, True, False, corrected=True)
    assert rows(build_report(edge_inputs(spark), fmcg)) == [("North", "alpha", dec("20.00"), dec("0.22")), ("North", "beta", dec("70.00"), dec("0.78"))]


def test_empty_multi_key_report_writes_a_header_only_file(spark, scratch):
    import glob

    from tillshare.plans.report import generate_report

    report, location = generate_report(edge_inputs(spark), scratch, "2019-08-11", "2019-08-05", receipt_date=True, region=True)
    assert report.count() == 0
    texts = [open(p, encoding="utf-8").read() for p in glob.glob(f"{location}/part-*")]
    assert texts and all(t == "receipt_date,region,brand,total_sum,total_sum_pct\n" for t in texts)


def test_amounts_round_once_after_the_last_sum(spark):
    # Made-up sales: ten registers, each with less than half a kopeck.
    from decimal import Decimal

    day = dt.date(2019, 8, 5)
    keys = [f"r{i}" for i in range(10)]
    lines = spark.createDataFrame([(k, 1, day, "h", Decimal("0.0049"), None) for k in keys], "kkt_number string, fiscal_doc_number long, receipt_date date, product_name_hash string, total_sum decimal(18,4), received_at timestamp")
    tables = {
        "product_brands": spark.createDataFrame([("h", "n", "b")], "product_name_hash string, product_name string, brand string"),
        "kkt_info": spark.createDataFrame([(k, "o", 1, "North") for k in keys], "kkt_number string, org_inn string, shop_id long, region string"),
        "kkt_activity": spark.createDataFrame([(k, day, day) for k in keys], "kkt_number string, receipt_date_min date, receipt_date_max date"),
    }
    as_doubles = conform(lines.withColumn("total_sum", lines["total_sum"].cast("double")), "receipt_lines")
    for some, by_region in itertools.product((lines, as_doubles), (False, True)):
        report = build_report(Inputs(spark, receipt_lines=some, **tables), ReportSpec(Period.month(2019, 8), by_region=by_region))
        assert report.first().total_sum == Decimal("0.05")
        assert "shop_id" not in report._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]
