"""Tables written as SQL text and restored from it; all values are made up for the tests."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillshare.session import checkpoint_root
from tillshare.sources import sql_dump
from tillshare.sources.sql_dump import read_statements, restore_sql_dump, value_text, write_sql_dump

ODD_TEXTS = [
    "plain",
    "",
    None,
    "NULL",
    "it's, 'quoted'",
    "'",
    "''",
    "a;\nINSERT INTO \"kept\" VALUES('x',1);\n\n",
    "\nends in a break;\r\n",
    "comma , and \x01c mark \x01",
    " spaces ",
    "it''s" * 5_000,
]


def test_odd_values_come_back(spark, scratch):
    at = dt.datetime(2019, 3, 31, 1, 30, 0, 120)
    rows = [(text, n, Decimal("-12.50") if n % 2 else None, dt.date(2020, 2, 29), at) for n, text in enumerate(ODD_TEXTS * 2)]
    kept = spark.createDataFrame(rows, "name string, n long, amount decimal(18,2), day date, at timestamp").repartition(3)
    write_sql_dump({"kept": kept, "empty": kept.limit(0)}, f"{scratch}/dump")
    found = restore_sql_dump(spark, f"{scratch}/dump/*", f"{scratch}/tables")
    assert found["kept"].schema == kept.schema == found["empty"].schema
    assert sorted(found["kept"].collect(), key=lambda r: r.n) == sorted(kept.collect(), key=lambda r: r.n)
    assert found["empty"].count() == 0


def test_timestamps_of_all_ages_as_text(spark):
    texts = ["0001-01-01 00:00:00.000000", "1899-12-31 23:59:59.999999", "1969-12-31 23:59:59.999999", "1970-01-01 00:00:00.000000", "2019-03-31 01:30:00.000120", "9999-12-31 23:59:59.999999"]
    at = F.concat("value", F.lit("+00:00")).cast("timestamp")
    found = spark.createDataFrame([(text,) for text in texts], "value string").select(value_text(at, T.TimestampType()))
    assert [row[0] for row in found.collect()] == texts


def test_blocks_of_one_large_file(spark, scratch):
    rows = [(n, "line\nINSERT INTO x VALUES('a');\n'" * (n % 4)) for n in range(3_000)]
    write_sql_dump({"t": spark.createDataFrame(rows, "n long, text string").coalesce(1)}, f"{scratch}/dump")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(f"{scratch}/dump/*-1").rdd.getNumPartitions() > 10
        found = restore_sql_dump(spark, f"{scratch}/dump/*", f"{scratch}/tables")["t"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found.collect())) == rows


def test_restoring_makes_no_other_copy_of_the_rows(spark, scratch):
    rows = spark.range(200_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    write_sql_dump({"t": rows}, f"{scratch}/a dump", "gzip")
    work = Path(checkpoint_root(spark).removeprefix("file:"))
    size = lambda folder: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    before = size(work)
    found = restore_sql_dump(spark, f"{scratch}/a dump/*", f"{scratch}/tables")["t"]
    assert size(work) - before < 1_000_000
    assert found.count() == 200_000 and found.exceptAll(rows).isEmpty()


def test_files_of_one_block_are_read_once_to_survey_and_once_to_restore(spark, scratch, monkeypatch):
    write_sql_dump({"t": spark.range(50)}, f"{scratch}/dump")
    read, lines = spark.sparkContext.accumulator(0), sql_dump._lines
    counted = F.udf(lambda value: read.add(1) or value).asNondeterministic()
    monkeypatch.setattr(sql_dump, "_lines", lambda *where: lines(*where).withColumn("value", counted("value")))
    assert restore_sql_dump(spark, f"{scratch}/dump/*", f"{scratch}/tables")["t"].count() == 50
    assert read.value == 2 * 51


def test_script_as_databases_write_it(spark, scratch):
    script = "PRAGMA foreign_keys=OFF;\nBEGIN TRANSACTION;\nCREATE TABLE shops (\n  \"id\" INTEGER,\n  name TEXT\n);\nINSERT INTO shops VALUES(1,'a\nb');\nINSERT INTO shops\nVALUES(2, NULL);\nCOMMIT;\n"
    spark.createDataFrame([(script,)], "value string").coalesce(1).write.text(f"{scratch}/dump")
    assert read_statements(spark, f"{scratch}/dump").count() == 6
    found = restore_sql_dump(spark, f"{scratch}/dump", f"{scratch}/tables")["shops"]
    assert sorted(map(tuple, found.collect())) == [(1, "a\nb"), (2, None)]


@pytest.mark.parametrize("broken", ["INSERT INTO t VALUES(1);", "INSERT INTO t VALUES(1,b);", "INSERT INTO t VALUES(1,'b'", "DROP TABLE t;", "INSERT INTO u VALUES(1,'b');", "INSERT INTO t VALUES('x','b');"])
def test_unreadable_statements_fail(spark, scratch, broken):
    spark.createDataFrame([(f"CREATE TABLE t (n BIGINT, s TEXT);\n{broken}",)], "value string").write.text(f"{scratch}/dump")
    with pytest.raises(Exception):
        restore_sql_dump(spark, f"{scratch}/dump", f"{scratch}/tables")
