"""Receipt gaps, baskets and report reconciliation against plain Python, on rows made up for the tests."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest

from tests.conftest import EDGE_SALES, edge_inputs
from tillshare import schemas
from tillshare.functions.dates import Period
from tillshare.operators.baskets import brand_baskets, brands_bought_together, missing_receipts
from tillshare.operators.latency import arrival_factors
from tillshare.plans.reconciliation import STEPS, reconcile_report
from tillshare.plans.report import ReportSpec, build_report
from tillshare.sources.tables import Inputs

RANDOM = random.Random(6)
DAY = dt.date(2020, 1, 1)


def lines(spark, rows):
    """Receipt lines from (register, receipt, days after the first, product)."""
    at = dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(k, n, DAY + dt.timedelta(days=d), h, Decimal(1), at) for k, n, d, h in rows], schemas.SCHEMAS[schemas.RECEIPT_LINES])


@pytest.mark.parametrize("numbers_at_once", [1_000_000, 10, 1])
def test_gaps_do_not_depend_on_how_registers_are_cut(spark, numbers_at_once):
    rows = [(k, n, abs(n) // 7 + RANDOM.randint(0, 2), "h") for k in ("a", "b") for n in RANDOM.choices(range(-60, 200), k=180)]
    rows += [("far", 5, 0, "h"), ("far", 4_000_000_000_000, 9, "h"), ("one", 3, 0, "h"), (None, 1, 0, "h"), (None, 9, 0, "h")]
    found = {tuple(r) for r in missing_receipts(lines(spark, rows), numbers_at_once).collect()}
    day = {}
    for k, n, d, _ in rows:
        day[k, n] = min(day.get((k, n), d), d)
    expected = set()
    for (k, a), (j, b) in itertools.pairwise(sorted(key for key in day if key[0])):
        if k == j and b > a + 1:
            expected.add((k, a + 1, b - 1, DAY + dt.timedelta(days=day[k, a]), DAY + dt.timedelta(days=day[k, b])))
    assert len(expected) > 50 and found == expected
    assert missing_receipts(lines(spark, rows).limit(0)).count() == 0


def test_pairs_are_counted_per_receipt(spark):
    brands = {"h1": ["Ö"], "h2": ["b", "b"], "h3": ["B", None], "h4": [None], "h5": ["b", "c"]}
    products = spark.createDataFrame([(h, f"name {i}", b) for h, bs in brands.items() for i, b in enumerate(bs)], schemas.SCHEMAS[schemas.PRODUCT_BRANDS])
    rows = [(RANDOM.choice(["r", "s", None]), RANDOM.randint(1, 60), 0, RANDOM.choice(["h1", "h2", "h3", "h4", "h5", "h6"])) for _ in range(250)]
    receipts = {}
    for k, n, _, h in rows:
        if k:
            receipts.setdefault((k, n), set()).update(b for b in brands.get(h, []) if b)
    receipts = [r for r in receipts.values() if r]
    single = Counter(b for r in receipts for b in r)
    both = Counter(p for r in receipts for p in itertools.combinations(sorted(r), 2))
    expected = [(*p, n, single[p[0]], single[p[1]], pytest.approx(n * len(receipts) / single[p[0]] / single[p[1]])) for p, n in both.items()]
    found = brands_bought_together(brand_baskets(lines(spark, rows), products)).collect()
    assert sorted(map(tuple, found)) == sorted(expected, key=lambda e: e[:2])
    assert brands_bought_together(brand_baskets(lines(spark, rows).limit(0), products)).count() == 0


def test_steps_lead_from_all_sales_to_the_report(spark):
    inputs, period = edge_inputs(spark), Period.of("2019-08-05", "2019-08-11")
    steps = reconcile_report(inputs, period, ["FMCG"]).orderBy("step_no").collect()
    assert [s.step for s in steps] == list(STEPS)
    before = len(EDGE_SALES), sum(Decimal(a) for *_, a in EDGE_SALES if a)
    for s in steps:
        assert (before[0] - s.lines_lost + s.lines_added, before[1] - s.sum_lost + s.sum_added) == (s.lines, s.total_sum)
        before = s.lines, s.total_sum
    report = build_report(inputs, ReportSpec(period, ("FMCG",), by_region=True)).collect()
    assert sum(r.total_sum or 0 for r in report) == steps[-1].total_sum
    empty = Inputs(spark, **{t: inputs[t].limit(0) for t in schemas.TABLE_NAMES})
    assert [tuple(s)[2:] for s in reconcile_report(empty, period, ["FMCG"]).collect()] == [(0, Decimal("0.00")) * 3] * 4


def test_arrival_factors_count_lines_by_age(spark):
    utc = lambda day, hour: dt.datetime(2020, 1, day, hour, tzinfo=dt.timezone.utc)
    rows = [("k", i, DAY, "h", Decimal(1), at) for i, at in enumerate([utc(1, 5), utc(1, 23), utc(2, 0), utc(4, 12)])]
    known = spark.createDataFrame(rows, schemas.SCHEMAS[schemas.RECEIPT_LINES])
    assert arrival_factors(known, Period(DAY, DAY), 5) == [2.0, 4 / 3, 4 / 3, 1.0, 1.0]
    assert arrival_factors(known.limit(0), Period(DAY, DAY), 2) == [1.0, 1.0]
