"""Streaming jobs over lines landed in several runs; each run restarts from its checkpoint."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import canon
from tillshare import schemas
from tillshare.functions.dates import Period
from tillshare.operators.quality import dedupe_receipt_lines
from tillshare.operators.registers import derive_register_activity
from tillshare.plans.report import ReportSpec, build_report
from tillshare.sources.batches import BatchedTable
from tillshare.sources.tables import Inputs
from tillshare.streaming import dedupe, refresh, registers, totals

UTC = dt.timezone.utc
H = "0123456789abcdef0123456789abc"


def _lines():
    # Made-up receipt lines in arrival order: late deliveries, exact repeats, NULL amounts.
    d1, d2, d3 = dt.date(2019, 8, 1), dt.date(2019, 8, 2), dt.date(2019, 8, 20)
    t = lambda day, h: dt.datetime.combine(day, dt.time(h), tzinfo=UTC)
    return [
        [
            ("k1", 1, d1, H + "001", Decimal("10.00"), t(d1, 9)),
            ("k1", 1, d1, H + "001", Decimal("10.00"), t(d1, 9)),
            ("k2", 2, d1, H + "002", None, t(d1, 10)),
            ("k2", 3, d2, H + "002", Decimal("-2.50"), t(d2, 11)),
        ],
        [
            ("k1", 1, d1, H + "001", Decimal("10.00"), t(d2, 12)),
            ("k3", 4, d2, H + "003", Decimal("7.00"), t(d2 + dt.timedelta(days=3), 23)),
            ("k3", 5, d1, H + "001", Decimal("1.25"), t(d1 + dt.timedelta(days=4), 0)),
        ],
        [
            (None, 6, d3, H + "002", Decimal("4.00"), t(d3, 12)),
            ("k1", 7, d3, H + "001", Decimal("3.00"), t(d3, 13)),
            ("k2", 8, d3, H + "009", Decimal("5.00"), t(d3 + dt.timedelta(days=9), 13)),
        ],
    ]


def _products(spark):
    rows = [(H + "001", "a", "alpha"), (H + "002", "b", "beta"), (H + "002", "b2", "beta"), (H + "003", "c", None)]
    return spark.createDataFrame(rows, schemas.SCHEMAS[schemas.PRODUCT_BRANDS])


def _runs(spark, scratch):
    schema = schemas.SCHEMAS[schemas.RECEIPT_LINES]
    for i, batch in enumerate(_lines()):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{scratch}/landing/batch_{i:04d}")
        yield f"{scratch}/landing/*"


def _all(spark):
    return spark.createDataFrame([r for b in _lines() for r in b], schemas.SCHEMAS[schemas.RECEIPT_LINES])


def test_daily_brand_totals_survive_restarts(spark, scratch):
    products = _products(spark)
    for source in _runs(spark, scratch):
        out = totals.daily_brand_totals(spark, source, products, f"{scratch}/out")
    expected = totals.daily_totals(totals.branded_stream(_all(spark), products))
    assert canon(out.collect()) == canon(expected.select(*totals.TOTAL_COLUMNS).collect())


def test_closing_totals_exclude_late_lines_and_route_them_apart(spark, scratch):
    products = _products(spark)
    for source in _runs(spark, scratch):
        closed, late = totals.closing_brand_totals(spark, source, products, f"{scratch}/out")
    everything = _all(spark)
    on_time = everything.where(~totals.late_flag())
    expected = totals.daily_totals(totals.branded_stream(on_time, products)).select(*totals.TOTAL_COLUMNS)
    # The late line received on 2019-08-29 moves the watermark past the close of 2019-08-20.
    assert canon(closed.collect()) == canon(expected.collect())
    assert canon(late.collect()) == canon(everything.where(totals.late_flag()).collect())


def test_register_activity_and_delays_equal_the_batch_result(spark, scratch):
    for source in _runs(spark, scratch):
        activity = registers.register_activity(spark, source, f"{scratch}/a")
        delays = registers.late_arrivals(spark, source, f"{scratch}/d")
    assert canon(activity.collect()) == canon(derive_register_activity(_all(spark)).collect())
    assert canon(delays.collect()) == canon(registers.delivery_delays(_all(spark)).collect())
    by_day = {r.receipt_date: r for r in delays.collect()}
    assert by_day[dt.date(2019, 8, 1)].late_4_plus == 1 and by_day[dt.date(2019, 8, 1)].late_1_3 == 1


def test_stream_dedupe_keeps_first_arrivals_across_batches(spark, scratch):
    for source in _runs(spark, scratch):
        out = dedupe.dedupe_stream(spark, source, f"{scratch}/out")
    assert canon(out.collect()) == canon(dedupe_receipt_lines(_all(spark)).collect())


def test_dedupe_needs_only_marks_of_the_sale_days_that_arrive(spark, scratch):
    line = lambda day: ("k", 1, day and dt.date(2019, 8, day), H + "001", Decimal("1.00"), dt.datetime(2019, 9, 1, tzinfo=UTC))
    batches = [spark.createDataFrame([line(day) for day in days], schemas.SCHEMAS[schemas.RECEIPT_LINES]) for days in ((1, 2, None), (2, 3), (None, 3, 4))]
    for epoch, batch in enumerate(batches):
        dedupe.take_unseen(batch, f"{scratch}/seen", f"{scratch}/clean", epoch, dedupe.MONTH)
    stored = spark.read.parquet(f"{scratch}/clean").select("batch", F.day("receipt_date"))
    assert sorted(map(tuple, stored.collect()), key=str) == [(0, 1), (0, 2), (0, None), (1, 3), (2, 4)]
    seen, second = spark.read.parquet(f"{scratch}/seen"), dt.date(2019, 8, 2)
    assert [row.receipt_date for row in dedupe._on_days(seen, [second], False).collect()] == [second]
    assert {row.receipt_date for row in dedupe._on_days(seen, [second], True).collect()} == {second, None}
    assert dedupe._on_days(seen, [], False).isEmpty()


def test_incremental_refresh_equals_the_day_report(spark, scratch):
    products = _products(spark)
    period = Period.of("2019-08-01", "2019-08-31")
    for source in _runs(spark, scratch):
        out = refresh.refresh_day_report(spark, source, products, period, f"{scratch}/out")
    expected = build_report(Inputs(spark, receipt_lines=_all(spark), product_brands=products), ReportSpec(period, by_date=True))
    assert canon(out.collect()) == canon(expected.collect())
    progress = spark.read.parquet(f"{scratch}/out/progress").orderBy("batch").collect()
    assert sum(r.lines for r in progress) == sum(len(b) for b in _lines())
    assert all(a.received_to <= b.received_from for a, b in zip(progress, progress[1:]))


def test_replayed_batches_change_nothing(spark, scratch):
    from tillshare.streaming.dedupe import first_arrival_writer
    from tillshare.streaming.refresh import refresh_writer

    products = _products(spark)
    period = Period.of("2019-08-01", "2019-08-31")
    schema = schemas.SCHEMAS[schemas.RECEIPT_LINES]
    batches = [spark.createDataFrame(b, schema) for b in _lines()]

    refresh_root = f"{scratch}/refresh"
    write = refresh_writer(products, period, refresh_root)
    for epoch, batch in enumerate(batches):
        write(batch, epoch)
        write(batch, epoch)
    expected = build_report(Inputs(spark, receipt_lines=_all(spark), product_brands=products), ReportSpec(period, by_date=True))
    assert canon(spark.read.parquet(f"{refresh_root}/report").collect()) == canon(expected.collect())
    assert spark.read.parquet(f"{refresh_root}/progress").count() == len(batches)

    clean = f"{scratch}/clean"
    append = first_arrival_writer(clean, f"{scratch}/seen")
    for epoch, batch in enumerate(batches):
        append(batch, epoch)
        append(batch, epoch)
    got = spark.read.parquet(clean).select(*schemas.LINE_COLUMNS)
    assert canon(got.collect()) == canon(dedupe_receipt_lines(_all(spark)).collect())


def test_interrupted_refresh_batch_is_completed_by_its_replay(spark, scratch):
    from tillshare.streaming.refresh import refresh_writer

    products = _products(spark)
    period = Period.of("2019-08-01", "2019-08-31")
    schema = schemas.SCHEMAS[schemas.RECEIPT_LINES]
    first, second = [spark.createDataFrame(b, schema) for b in _lines()[:2]]
    root = f"{scratch}/refresh"
    write = refresh_writer(products, period, root)
    write(first, 0)
    # The first attempt at batch 1 stored its totals and stopped before the report was rewritten.
    totals.totals_table(f"{root}/totals").write(totals.daily_totals(totals.branded_stream(second, products)), 1)
    write(second, 1)
    both = first.unionByName(second)
    expected = build_report(Inputs(spark, receipt_lines=both, product_brands=products), ReportSpec(period, by_date=True))
    assert canon(spark.read.parquet(f"{root}/report").collect()) == canon(expected.collect())
    assert spark.read.parquet(f"{root}/progress").count() == 2


def test_on_time_lines_far_behind_the_newest_arrival_count(spark, scratch):
    schema = schemas.SCHEMAS[schemas.RECEIPT_LINES]
    at = lambda day, hour: dt.datetime(2019, 8, day, hour, tzinfo=UTC)
    newer = [("k", 1, dt.date(2019, 8, 1), H + "001", Decimal("1.00"), at(2, 12))]
    behind = [("k", 2, dt.date(2019, 8, 1), H + "001", Decimal("5.00"), at(2, 9))]
    closing = [("k", 3, dt.date(2019, 8, 9), H + "001", Decimal("9.00"), at(9, 9))]
    found = []
    for i, rows in enumerate((newer, behind, closing)):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/landing/{i}")
        closed, late = totals.closing_brand_totals(spark, f"{scratch}/landing/*", _products(spark), f"{scratch}/out")
        found.append([(r.receipt_date.day, r.lines, r.total_sum) for r in closed.collect()])
    # The first day closes with the arrival on the ninth; the ninth itself is still open.
    assert found == [[], [], [(1, 2, Decimal("6.00"))]] and late.count() == 0
    assert totals.closed_totals(spark, f"{scratch}/out", ended=True).count() == 2


def test_a_backlog_is_worked_off_in_several_batches(spark, scratch):
    products = _products(spark)
    source = list(_runs(spark, scratch))[-1]
    out = totals.daily_brand_totals(spark, source, products, f"{scratch}/out", max_files=1)
    expected = totals.daily_totals(totals.branded_stream(_all(spark), products))
    assert canon(out.collect()) == canon(expected.select(*totals.TOTAL_COLUMNS).collect())
    assert spark.read.parquet(f"{scratch}/out/daily_brand_totals/batches").select("batch").distinct().count() == 3


def test_ends_emit_open_days_and_a_resumed_stream_completes_them(spark, scratch):
    products, root, found = _products(spark), f"{scratch}/out", []
    for source in _runs(spark, scratch):
        totals.closing_brand_totals(spark, source, products, root)
        totals.emit_open_totals(spark, root)
        totals.emit_open_totals(spark, root)
        found.append({(r.receipt_date.day, r.brand): (r.lines, r.closed, r.lines_first_end) for r in totals.totals_since_first_end(spark, root).collect()})
    # The second run closes the first day; the NULL brand of the second day comes after the first end.
    assert found[0] == {(1, "alpha"): (2, False, 2), (1, "beta"): (2, False, 2), (2, "beta"): (2, False, 2)}
    assert found[1] == {(1, "alpha"): (3, True, 2), (1, "beta"): (2, True, 2), (2, "beta"): (2, False, 2), (2, None): (1, False, None)}
    late_day = {(20, "alpha"): (1, True, None), (20, "beta"): (2, True, None)}
    assert found[2] == {**{k: (n, True, first) for k, (n, _, first) in found[1].items()}, **late_day}


def test_batched_tables_read_one_stretch(spark, scratch):
    table = BatchedTable(scratch, ["k"], {"n": F.sum}, fold=3)
    for batch in range(12):
        for _ in range(1 + batch % 2):
            table.write(spark.createDataFrame([(batch % 4, 1), (None, 10)], "k int, n long"), batch)
        assert table.last_batch(spark) == batch
    opened = {re.sub(r"/[^/]*$", "", f).split(scratch)[1] for f in table.read(spark).inputFiles()}
    assert opened == {"/states/3", *(f"/batches/stretch=3/batch={b}" for b in (9, 10, 11))}
    assert sorted(map(tuple, table.read(spark).collect()), key=str) == [(0, 3), (1, 3), (2, 3), (3, 3), (None, 120)]
