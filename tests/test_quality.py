import datetime as dt
import pathlib
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillshare import schemas
from tillshare.operators.quality import dedupe_receipt_lines, quarantine_reason
from tillshare.operators.registers import merge_activity_intervals
from tillshare.plans.quality_jobs import split_quarantine
from tillshare.sources.batches import BatchedTable, newest, read_if_written
from tillshare.sources.tables import read_table

UTC = dt.timezone.utc


def test_quarantine_rules_in_order(spark):
    # Made-up lines, one per rule, plus a clean one and one failing two rules.
    good = "0123456789abcdef0123456789abcdef"
    day = dt.date(2019, 8, 5)
    at = dt.datetime(2019, 8, 5, 10, tzinfo=UTC)
    rows = [
        (None, 1, day, good, Decimal("1.00"), at),
        ("k", 2, day, good.upper(), Decimal("1.00"), at),
        ("k", 3, day, good, None, at),
        ("k", 4, day, good, Decimal("1.00"), dt.datetime(2019, 8, 4, 23, 59, tzinfo=UTC)),
        ("k", 5, day, good, Decimal("1.00"), dt.datetime(2019, 8, 5, 0, 0, tzinfo=UTC)),
        (None, 6, day, "short", None, at),
    ]
    df = spark.createDataFrame(rows, schemas.SCHEMAS[schemas.RECEIPT_LINES])
    got = {r.fiscal_doc_number: r.reason for r in quarantine_reason(df).collect()}
    assert got == {1: "null_register", 2: "bad_hash", 3: "null_amount", 4: "arrived_before_sale", 5: None, 6: "null_register"}


def test_clean_plus_quarantined_equals_input(spark, odd, scratch):
    lines = read_table(spark, odd, schemas.RECEIPT_LINES)
    split_quarantine(lines, scratch)
    clean, quarantined, counts = (spark.read.parquet(f"{scratch}/{t}") for t in ("clean", "quarantined", "reason_counts"))
    assert quarantine_reason(clean).where("reason IS NOT NULL").count() == 0
    bad = quarantined.drop("reason")
    assert clean.unionAll(bad).exceptAll(lines).count() == 0
    assert lines.exceptAll(clean.unionAll(bad)).count() == 0
    assert sum(r["count"] for r in counts.collect()) == lines.count()


def test_dedupe_is_idempotent_and_keeps_every_identity(spark, odd):
    lines = read_table(spark, odd, schemas.RECEIPT_LINES)
    once = dedupe_receipt_lines(lines)
    twice = dedupe_receipt_lines(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.groupBy(*schemas.LINE_IDENTITY).count().where("count > 1").count() == 0
    assert lines.select(*schemas.LINE_IDENTITY).distinct().count() == once.count()


def _days(intervals):
    out = set()
    for lo, hi in intervals:
        d = lo
        while d <= hi:
            out.add(d)
            d += dt.timedelta(days=1)
    return out


interval = st.tuples(st.integers(0, 40), st.integers(0, 40))


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.sampled_from(["a", "b", "c"]), st.lists(st.one_of(interval, st.none()), max_size=6)))
def test_merged_intervals_are_maximal_and_cover_the_same_days(spark, regs):
    base = dt.date(2019, 8, 1)
    rows = []
    for k, items in regs.items():
        for item in items:
            if item is None:
                rows.append((k, base, None))
            else:
                rows.append((k, base + dt.timedelta(days=item[0]), base + dt.timedelta(days=item[1])))
    df = spark.createDataFrame(rows * 2, schemas.SCHEMAS[schemas.KKT_ACTIVITY])
    merged = {}
    for r in merge_activity_intervals(df).collect():
        merged.setdefault(r.kkt_number, []).append((r.receipt_date_min, r.receipt_date_max))
    for k in regs:
        valid = [(lo, hi) for _, lo, hi in rows if _ == k and hi is not None and lo <= hi]
        got = sorted(merged.get(k, []))
        assert _days(got) == _days(valid)
        for (a_lo, a_hi), (b_lo, b_hi) in zip(got, got[1:]):
            assert b_lo > a_hi + dt.timedelta(days=1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_newest_batch_wins_per_key_and_repeats_change_nothing(spark, scratch):
    table = BatchedTable(scratch, ["k"], {"v": newest})
    assert table.read(spark) is None
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v long")
    second = spark.createDataFrame([("b", None), (None, 30), ("c", 4)], "k string, v long")
    for rows, batch in ((first, 0), (second, 1), (second, 1), (first, 0)):
        table.write(rows, batch)
    assert _rows(table.read(spark)) == sorted([("a", 1), ("b", None), (None, 30), ("c", 4)], key=repr)


D1, D2 = dt.date(2019, 8, 1), dt.date(2019, 9, 2)
TOTALS = "receipt_date date, brand string, lines long, total_sum decimal(28,2)"


def _batches(spark):
    return [
        spark.createDataFrame([(D1, "x", 1, Decimal("1.00")), (D1, None, 1, None)], TOTALS),
        spark.createDataFrame([(D1, "x", 2, Decimal("2.50")), (D2, "y", 1, None)], TOTALS),
        spark.createDataFrame([], TOTALS),
        spark.createDataFrame([(D2, "y", 5, Decimal("7.00"))], TOTALS),
    ]


SUMMED = sorted([(D1, "x", 3, Decimal("3.50")), (D1, None, 1, None), (D2, "y", 6, Decimal("7.00"))], key=repr)


def test_each_batch_is_summed_once_in_any_order_of_repeats(spark, scratch):
    for fold in (1, 2, 200):
        table = BatchedTable(f"{scratch}/{fold}", ["receipt_date", "brand"], {"lines": F.sum, "total_sum": F.sum}, fold)
        batches = _batches(spark)
        for i in (0, 1, 0, 1, 2, 2, 3, 1, 0, 3):
            table.write(batches[i], i)
        assert _rows(table.read(spark)) == SUMMED
        assert table.read(spark).schema["total_sum"].dataType == batches[0].schema["total_sum"].dataType


def test_a_batch_that_stopped_is_made_whole_by_its_repetition(spark, scratch):
    table = BatchedTable(scratch, ["receipt_date", "brand"], {"lines": F.sum, "total_sum": F.sum})
    first, second, *_, last = _batches(spark)
    table.write(first, 0)
    table.write(last, 3)
    # Half of the second batch was written before the stop; the first batch is untouched by it.
    second.where("brand = 'y'").write.parquet(f"{scratch}/batches/stretch=0/batch=1")
    table.write(second, 1)
    assert _rows(table.read(spark)) == SUMMED


def test_only_a_missing_table_counts_as_not_yet_written(spark, scratch):
    assert read_if_written(spark, f"{scratch}/missing") is None
    (pathlib.Path(scratch) / "part-0.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(Exception):
        read_if_written(spark, scratch).count()


def test_every_line_lies_within_its_derived_activity(spark, odd):
    from tillshare.operators.registers import derive_register_activity

    lines = read_table(spark, odd, schemas.RECEIPT_LINES).where(F.col("kkt_number").isNotNull())
    activity = derive_register_activity(lines)
    joined = lines.join(activity, "kkt_number", "left")
    outside = joined.where(
        F.col("receipt_date_min").isNull() | (F.col("receipt_date") < F.col("receipt_date_min")) | (F.col("receipt_date") > F.col("receipt_date_max"))
    )
    assert outside.count() == 0
    assert activity.agg(F.sum("lines")).first()[0] == lines.count()


def test_category_laws(spark, odd):
    from tillshare.operators.registers import category_in_list, current_register_category, latest_matching_category

    cats = read_table(spark, odd, schemas.KKT_CATEGORIES)
    once = current_register_category(cats)
    twice = current_register_category(cats.unionAll(cats))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    latest = {r.kkt_number for r in latest_matching_category(cats, ["FMCG"]).collect()}
    matching = {r.kkt_number for r in category_in_list(cats, ["FMCG"]).select("kkt_number").distinct().collect()}
    assert latest == matching
