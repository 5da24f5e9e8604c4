"""Physical-plan properties: pushdown, pruning, no Python on the report path."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from tillshare import schemas
from tillshare.functions.dates import AUGUST_2019
from tillshare.plans.report import ReportSpec, build_report
from tillshare.sources.jdbc import read_snapshot_lines, snapshot_tables
from tillshare.sources.tables import Inputs, read_table


def plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_date_filter_and_columns_reach_the_scan(spark, sf001):
    df = build_report(Inputs(spark, sf001), ReportSpec(AUGUST_2019, by_region=True, by_channel=True))
    text = plan(df)
    assert "GreaterThanOrEqual(receipt_date,2019-08-01)" in text
    assert "LessThanOrEqual(receipt_date,2019-08-31)" in text
    assert "ReadSchema: struct<kkt_number:string,receipt_date:date,product_name_hash:string,total_sum:decimal(18,2)>" in text


def test_report_plan_stays_in_the_jvm(spark, sf001):
    for spec in [ReportSpec(AUGUST_2019), ReportSpec(AUGUST_2019, ("FMCG",), True, True, True)]:
        text = plan(build_report(Inputs(spark, sf001), spec))
        assert "PythonUDF" not in text and "EvalPython" not in text and "MapInPandas" not in text


def test_register_shapes_aggregate_lines_before_the_register_join(spark, sf001):
    df = build_report(Inputs(spark, sf001), ReportSpec(AUGUST_2019, by_region=True))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join Inner")
    assert "Aggregate [kkt_number" in optimized[join_at:]


def test_snapshot_report_reads_only_the_period_folders(spark, sf001, scratch):
    tables = {t: read_table(spark, sf001, t) for t in (schemas.RECEIPT_LINES, schemas.PRODUCT_BRANDS)}
    counts = {r.table_name: r.rows for r in snapshot_tables(spark, tables, scratch).collect()}
    assert counts[schemas.RECEIPT_LINES] == tables[schemas.RECEIPT_LINES].count()
    lines = read_snapshot_lines(spark, scratch)
    in_period = lines.where(F.col("receipt_date").between(F.lit(AUGUST_2019.first), F.lit(AUGUST_2019.last)))
    text = plan(in_period)
    assert "PartitionFilters: [isnotnull(receipt_date" in text
    assert "(receipt_date#" in text and ">= 2019-08-01" in text and "<= 2019-08-31" in text
    in_period.collect()
    scan = in_period._jdf.queryExecution().executedPlan().collectLeaves().head()
    files_read = scan.metrics().apply("numFiles").value()
    august = glob.glob(f"{scratch}/receipt_lines/receipt_date=2019-08-*/*.parquet")
    every = glob.glob(f"{scratch}/receipt_lines/receipt_date=*/*.parquet")
    assert files_read == len(august) < len(every)


def test_clustered_snapshot_splits_only_a_large_day(spark, sf001, scratch):
    lines = read_table(spark, sf001, schemas.RECEIPT_LINES)
    august = lines.where("receipt_date BETWEEN '2019-08-01' AND '2019-08-20'")
    large = dt.date(2019, 9, 1)
    copies = lines.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(6)))).withColumn("receipt_date", F.lit(large))
    more = copies.withColumn("fiscal_doc_number", F.xxhash64("kkt_number", "fiscal_doc_number", "i")).drop("i")
    lines = august.unionAll(more).repartition(6).checkpoint()
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        snapshot_tables(spark, {schemas.RECEIPT_LINES: lines}, scratch, cluster=True)
    finally:
        spark.conf.set(size, before)
    files = {d: len(glob.glob(f"{d}/*.parquet")) for d in glob.glob(f"{scratch}/receipt_lines/receipt_date=*")}
    split = files.pop(f"{scratch}/receipt_lines/receipt_date={large}")
    # Days that share a shuffle partition with the large one are split along with it.
    assert split > 2 and sorted(files.values())[len(files) // 2] == 1
    assert read_snapshot_lines(spark, scratch).exceptAll(lines).count() == 0


def test_small_product_list_is_broadcast_to_the_lines(spark, sf001):
    text = plan(build_report(Inputs(spark, sf001), ReportSpec(AUGUST_2019, by_date=True)))
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text
    assert "SortMergeJoin" not in text
