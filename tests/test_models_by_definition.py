"""Shifts, similar names, rolling reach and forecast accuracy against their definitions, on made-up rows."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import numpy as np
import pytest

from tillshare import schemas
from tillshare.functions.dates import Period
from tillshare.operators.models import daily_brand_series, forecast_accuracy, forecast_daily
from tillshare.operators.names import similar_names
from tillshare.operators.reach import add_to_reach, rolling_reach
from tillshare.operators.sales import sales_with_brands
from tillshare.operators.shifts import best_shifts, best_shifts_of_all, turnover_shifts

RANDOM = random.Random(8)
DAY = dt.date(2020, 11, 1)
AT = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def lines(spark, rows):
    """Receipt lines from (register, days after the first, product, amount)."""
    table = [(k, i, DAY + dt.timedelta(days=d), h, None if a is None else Decimal(a), AT) for i, (k, d, h, a) in enumerate(rows)]
    return spark.createDataFrame(table, schemas.SCHEMAS[schemas.RECEIPT_LINES])


def products(spark, rows):
    return spark.createDataFrame(rows, schemas.SCHEMAS[schemas.PRODUCT_BRANDS])


def cheapest_cuts(series, shortest, penalty):
    """The best set of cuts among all of them."""
    n, steps = len(series), np.diff(series)
    each = penalty * (steps**2).mean() * np.log(n)
    possible = []
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), count):
            parts = np.split(series, cuts)
            if min(map(len, parts)) >= shortest:
                possible.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + each * count, 6), count, cuts))
    return list(min(possible)[2])


def test_shifts_are_the_cheapest_of_all_sets():
    found = 0
    for i in range(60):
        levels = np.repeat([RANDOM.choice([0, 5, 9]) for _ in range(3)], [4, RANDOM.randint(3, 5), 5])
        series = levels + np.array([RANDOM.choice([0, 0, 1]) for _ in levels]) * (i % 3)
        cuts = best_shifts(series.astype(float), shortest=3, penalty=0.4)
        assert cuts == cheapest_cuts(series.astype(float), 3, 0.4)
        found += len(cuts)
    assert found > 30 and best_shifts(np.full(100, 7.1)) == [] and best_shifts(np.arange(50.0)) == []


def test_series_of_any_lengths_are_cut_together_as_alone():
    series = [np.array([float(RANDOM.choice([0, 1]) + 4 * (d > n // 2)) for d in range(n)]) for n in (30, 3, 12, 0, 25, 12, 1)] + [np.full(20, 7.1)]
    together = best_shifts_of_all(series, shortest=3, penalty=0.4)
    assert together == [best_shifts(s, 3, 0.4) for s in series] and together == [cheapest_cuts(s, 3, 0.4) if len(s) in (12, 25) else c for s, c in zip(series, together)]
    assert any(together) and together[-1] == []


def test_planted_shifts_are_found(spark):
    rows = [("moved", d, "h", 100 + d % 3 + 80 * (d >= 40)) for d in range(100) if d % 10] + [("steady", d, "h", 100 + d % 3) for d in range(100)]
    rows += [("same", d, "h", 5) for d in range(80)] + [(None, d, "h", 500 * (d > 50)) for d in range(100)] + [("new", 3, "h", None)]
    found = turnover_shifts(lines(spark, rows)).collect()
    assert [(r.kkt_number, r.shift_date) for r in found] == [("moved", DAY + dt.timedelta(days=41))]
    assert found[0].mean_before < 100 < found[0].mean_after
    assert turnover_shifts(lines(spark, rows).limit(0)).count() == 0


def test_similar_names_equal_all_pairs(spark):
    words = ["Чай", "чай", "сок", "Tea", "1л", "2л", "x", "y", "z", "w", "v"]
    names = [RANDOM.choice(["", " ", "\t"]).join(["", RANDOM.choice([" ", " ", "\n "]).join(RANDOM.choices(words, k=RANDOM.randint(1, 7)))]) for _ in range(250)]
    names += ["", "  ", "чай ЧАЙ", "ЧАЙ", names[0]]
    parts = {n: set(n.lower().split()) for n in names}
    expected = {(a, b): len(parts[a] & parts[b]) / len(parts[a] | parts[b]) for a, b in itertools.combinations(sorted(parts), 2) if parts[a] and parts[b] and 5 * len(parts[a] & parts[b]) >= 3 * len(parts[a] | parts[b])}
    found = similar_names(products(spark, [("h", n, None) for n in names])).collect()
    assert len(found) == len(expected) > 200
    assert {(r.name_a, r.name_b): r.similarity for r in found} == expected
    assert similar_names(products(spark, [("h", " ", None)])).count() == 0


def test_stored_summaries_answer_windows(spark, scratch):
    listed = products(spark, [("h1", "a", "A"), ("h2", "b", None), ("h2", "c", None)])
    rows = [(f"k{RANDOM.randint(0, 40_000)}", RANDOM.choice([0, 1, 5, 6]), "h1", 1) for _ in range(60_000)]
    rows += [("k1", 2, "h2", None), ("k1", 2, "h2", 1), (None, 3, "h2", 1), ("k2", 4, "h2", 1), ("k3", 8, "unlisted", 1)]
    for batch, some in enumerate((rows[:30_000], rows[30_000:], rows[30_000:])):
        add_to_reach(lines(spark, some), listed, scratch, min(batch, 1))
    found = {(r.brand, (r.day - DAY).days): r.registers for r in rolling_reach(spark, scratch, 3).collect()}
    sold = {(b, d, k) for k, d, h, _ in rows for b in {"h1": ["A"], "h2": [None]}.get(h, []) if k}
    expected = {(b, d): len({k for c, e, k in sold if c == b and d - 3 < e <= d}) for b in ("A", None) for d in range(9)}
    expected = {key: n for key, n in expected.items() if n}
    assert found.keys() == expected.keys() and all(found[key] == pytest.approx(n, rel=0.03) for key, n in expected.items())


def test_forecast_is_judged_on_days_it_has_not_seen(spark):
    listed = products(spark, [("h1", "a", "A"), ("h2", "b", None), ("h3", "c", "new")])
    rows = [("k", d, "h1", 10 + d % 7) for d in range(61)] + [("k", d, "h2", 5) for d in range(0, 40, 2)] + [("k", 45, "h3", 1)]
    december = Period.month(2020, 12)
    found = {r.brand: r for r in forecast_accuracy(lines(spark, rows), listed, december).collect()}
    assert found.keys() == {"A", None}
    assert found["A"].actual_sum == sum(10 + d % 7 for d in range(30, 61)) and found["A"].naive_error == 0
    assert found[None].actual_sum == 25
    before = lines(spark, [r for r in rows if r[1] < 30])
    forecast = forecast_daily(daily_brand_series(sales_with_brands(before, listed)), dt.date(2020, 11, 30), 31).collect()
    for brand, r in found.items():
        days = {f.receipt_date: f.forecast_total for f in forecast if f.brand == brand}
        sales = {DAY + dt.timedelta(days=d): float(a) for _, d, h, a in rows if h == {"A": "h1", None: "h2"}[brand]}
        assert r.forecast_sum == pytest.approx(sum(days.values()))
        assert r.forecast_error == pytest.approx(np.mean([abs(f - sales.get(day, 0)) for day, f in days.items()]))
