import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillshare.functions.categories import split_categories
from tillshare.functions.columns import is_valid_hash, region_normal_form
from tillshare.functions.dates import Period, parse_day
from tillshare.sources.jdbc import date_range_predicates, digit_boundaries, key_range_predicates


@pytest.mark.parametrize(
    "text, expected",
    [("", None), (None, None), ("FMCG,", ["FMCG"]), (",", []), ("A, B", ["A", " B"]), (",A", ["", "A"]), ("A,,B,,", ["A", "", "B"])],
)
def test_split_categories_keeps_the_report_semantics(text, expected):
    assert split_categories(text) == expected


@pytest.mark.parametrize("bad", ["2019-8-01", "2019-08-32", "01-08-2019", "2019-08-01 00:00:00", "", "yesterday"])
def test_malformed_days_are_rejected(bad):
    with pytest.raises(ValueError):
        parse_day(bad)


def test_periods():
    assert Period.month(2019, 8) == Period(dt.date(2019, 8, 1), dt.date(2019, 8, 31))
    assert Period.month(2019, 12).last == dt.date(2019, 12, 31)
    assert Period.of("2019-08-11", "2019-08-05").empty


def test_date_range_predicates_cover_every_day_once_and_nulls():
    preds = date_range_predicates("d", dt.date(2019, 1, 1), dt.date(2019, 1, 10), 4)
    assert preds[-1] == "d IS NULL"
    assert preds[0].startswith("d <") and " >= " not in preds[0]
    assert preds[-2].startswith("d >=") and " < " not in preds[-2]
    # Evaluate the clauses on days around and inside the range: each day matches exactly one.
    def matches(clause, d):
        ok = True
        for part in clause.split(" AND "):
            col, op, _, lit = part.split(" ", 3)
            bound = dt.date.fromisoformat(lit.strip("'"))
            ok &= d >= bound if op == ">=" else d < bound
        return ok
    for offset in range(-5, 20):
        d = dt.date(2019, 1, 1) + dt.timedelta(days=offset)
        assert sum(matches(c, d) for c in preds[:-1]) == 1


def test_hash_and_region_expressions(spark):
    rows = spark.createDataFrame(
        [("0123456789abcdef0123456789abcdef",), ("0123456789ABCDEF0123456789abcdef",), ("0123456789abcdef0123456789abcde\n",), ("abc",)],
        "h string",
    ).select(is_valid_hash(F.col("h")).alias("ok")).collect()
    assert [r.ok for r in rows] == [True, False, False, False]
    names = spark.createDataFrame([(" Озёрный край ",), ("ОЗЁРНЫЙ КРАЙ",), ("Озерный край ",)], "r string")
    out = {r.n for r in names.select(region_normal_form(F.col("r")).alias("n")).collect()}
    assert out == {"озерный край", "озерный край"}


def test_date_literals_follow_the_database_syntax():
    text_dates = date_range_predicates("d", dt.date(2019, 1, 1), dt.date(2019, 1, 4), 2, lambda d: f"'{d.isoformat()}'")
    assert text_dates == ["d < '2019-01-03'", "d >= '2019-01-03'", "d IS NULL"]


def test_key_ranges_cover_every_key_once(spark):
    clauses = key_range_predicates("k", digit_boundaries(16))
    assert clauses[-1] == "k IS NULL"
    # Made-up register numbers, including ones outside the digit ranges and a NULL.
    keys = spark.createDataFrame([("0000000000000001",), ("0999",), ("1",), ("5",), ("9999",), ("abc",), ("",), (None,)], "k string")
    keys.createOrReplaceTempView("keys")
    counts = [spark.sql(f"SELECT COUNT(*) FROM keys WHERE {c}").first()[0] for c in clauses]
    assert sum(counts) == keys.count()
    for c in clauses[:-1]:
        assert spark.sql(f"SELECT COUNT(*) FROM keys WHERE ({c}) AND k IS NULL").first()[0] == 0
