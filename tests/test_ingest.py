"""Taking in deliveries that are repeated, late or interrupted, on lines made up for the test."""

import datetime as dt
import re
from decimal import Decimal

from tests.conftest import canon
from tillshare import schemas
from tillshare.plans.ingest_jobs import COUNTS, daily_counts, delivery_day, received_between, take_in
from tillshare.sources.batches import write_batch

UTC = dt.timezone.utc
HASH = "0123456789abcdef0123456789abcdef"


def test_deliveries_keep_the_store_complete(spark, scratch):
    d = lambda n: dt.date(2020, 1, n)
    at = lambda n, hour: dt.datetime(2020, 1, n, hour, tzinfo=UTC)
    line = lambda receipt, day, hour, arrived, k="k", h=HASH, a="2.50": (k, receipt, d(day), h, a and Decimal(a), at(arrived, hour))
    deliveries = {
        1: [line(1, 1, 9, 1), line(1, 1, 8, 1), line(2, 1, 9, 1, k=None), line(3, 2, 9, 1)],
        2: [line(1, 1, 5, 2), line(4, 2, 5, 2), line(5, 2, 5, 2, h="BAD"), line(6, 2, 5, 2, a=None)],
        5: [line(7, 1, 3, 5), line(4, 2, 3, 5), line(8, 5, 3, 5, k=None)],
    }
    root = f"{scratch}/deliveries"
    stored = lambda: spark.read.parquet(f"{root}/store")
    for number, rows in deliveries.items():
        lines = spark.createDataFrame(rows, schemas.SCHEMAS[schemas.RECEIPT_LINES])
        # The first attempt stopped after it had stored half of its lines.
        write_batch(lines.limit(1), f"{root}/store", number, ["receipt_date"])
        take_in(lines, root, number)
        take_in(lines, root, number)
    assert canon(daily_counts(root).read(spark).select(*COUNTS).collect()) == canon([
        (d(1), 2, Decimal("5.00"), 2, 1, d(5)),
        (d(2), 1, Decimal("2.50"), 1, 3, d(2)),
        (d(5), 0, Decimal("0.00"), 0, 1, None),
    ])
    assert canon(stored().select(*schemas.LINE_COLUMNS).collect()) == canon([line(1, 1, 8, 1), line(4, 2, 5, 2), line(7, 1, 3, 5)])
    assert {re.search("batch=.*(?=/)", f)[0] for f in stored().inputFiles() if "receipt_date" in f} == {"batch=1/receipt_date=2020-01-01", "batch=2/receipt_date=2020-01-02", "batch=5/receipt_date=2020-01-01"}
    reasons = spark.read.parquet(f"{root}/quarantined").groupBy("reason").count().collect()
    assert dict(map(tuple, reasons)) == {"null_register": 2, "bad_hash": 1, "null_amount": 1, "arrived_before_sale": 1}


def test_a_delivery_is_stored_without_copies_of_its_lines(spark, scratch, monkeypatch):
    copied = []
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, *_: copied.append(df.columns) or df)
    line = ("k", 1, dt.date(2020, 1, 1), HASH, Decimal("2.50"), dt.datetime(2020, 1, 1, 9, tzinfo=UTC))
    take_in(spark.createDataFrame([line, line], schemas.SCHEMAS[schemas.RECEIPT_LINES]), f"{scratch}/deliveries", 1)
    assert spark.read.parquet(f"{scratch}/deliveries/store").count() == 1 and not copied


def test_a_delivery_is_read_once_for_each_table_and_once_to_count(spark, scratch):
    read = spark.sparkContext.accumulator(0)
    at = dt.datetime(2020, 1, 1, 9, tzinfo=UTC)
    rows = [("k", n, dt.date(2020, 1, 1), HASH, Decimal("2.50"), at) for n in range(10)] + [(None, 1, None, HASH, None, at)]
    lines = spark.sparkContext.parallelize(rows).map(lambda row: read.add(1) or row)
    take_in(spark.createDataFrame(lines, schemas.SCHEMAS[schemas.RECEIPT_LINES]), f"{scratch}/deliveries", 1)
    assert read.value == 3 * len(rows)
    assert canon(daily_counts(f"{scratch}/deliveries").read(spark).select("receipt_date", "lines", "repeats", "quarantined").collect()) == canon([(dt.date(2020, 1, 1), 10, 0, 0), (None, 0, 0, 1)])


def test_lines_received_between_days_are_found_by_time(spark, scratch):
    day = 86_400_000_000
    times = [None, *(n * day + more for n in range(-3, 4) for more in (-1, 0, 1))]
    spark.createDataFrame([(t,) for t in times], "t long").selectExpr("timestamp_micros(t) AS received_at").write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    for first, last in ((-2, -1), (-1, 0), (0, 0), (0, 1), (1, 2)):
        found = lines.where(received_between(first, last))
        assert canon(found.collect()) == canon(lines.where(delivery_day().between(first, last)).collect())
        assert "GreaterThanOrEqual(received_at" in found._jdf.queryExecution().toString()
