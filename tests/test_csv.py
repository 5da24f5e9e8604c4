import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from tillshare.sources.reports import read_report_csv, report_location, write_report_csv

CLOCK = dt.datetime(2019, 9, 1, 13, 5, 9)


def _write_text(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_report_csv_round_trip_and_folder_name(spark, scratch):
    report = spark.createDataFrame(
        [("Ярнорро", Decimal("710708.00"), Decimal("0.31")), (" lead", Decimal("-5.50"), None), (None, None, None)],
        "brand string, total_sum decimal(29,2), total_sum_pct decimal(32,2)",
    )
    location = write_report_csv(report.coalesce(1), scratch, CLOCK)
    assert location == f"{scratch}/01-09-2019_13-05-09/report"
    assert location == report_location(scratch, CLOCK)
    back = sorted((tuple(r) for r in read_report_csv(spark, location).collect()), key=repr)
    assert back == sorted([("Ярнорро", "710708.00", "0.31"), (" lead", "-5.50", None), (None, None, None)], key=repr)
    import glob
    part = glob.glob(f"{location}/part-*.csv")[0]
    with open(part, encoding="utf-8") as f:
        assert f.readline() == "brand,total_sum,total_sum_pct\n"


def test_second_write_at_the_same_second_fails_and_keeps_the_first(spark, scratch):
    report = spark.createDataFrame([("a", Decimal("1.00"), Decimal("1.00"))], "brand string, total_sum decimal(29,2), total_sum_pct decimal(32,2)")
    location = write_report_csv(report, scratch, CLOCK)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_report_csv(report, scratch, CLOCK)
    assert read_report_csv(spark, location).count() == 1


def test_empty_report_is_a_header_only_file(spark, scratch):
    empty = spark.createDataFrame([], "brand string, total_sum decimal(29,2), total_sum_pct decimal(32,2)")
    location = write_report_csv(empty, scratch, CLOCK)
    import glob
    texts = [open(p, encoding="utf-8").read() for p in glob.glob(f"{location}/part-*")]
    assert texts == ["brand,total_sum,total_sum_pct\n"]
