"""Report jobs over a folder of input tables; each takes (spark, data_dir).

The sixteen shapes report August 2019; the ``_category`` shapes keep only registers that
ever had the category FMCG.  Each job validates its parameters, opens only the inputs its
shape needs, writes the report as CSV under the session's shared folder and returns the
report rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillshare import schemas
from tillshare.functions.columns import EXACT_SUM, share
from tillshare.functions.dates import AUGUST_2019, Period
from tillshare.operators.quality import dedupe_receipt_lines
from tillshare.operators.sales import brand_partials, registers_in_categories, sales_in_period
from tillshare.plans.report import ReportSpec, build_report, generate_report, report_registers, write_report
from tillshare.session import work_path
from tillshare.sources.files import scan_products_csv
from tillshare.sources.jdbc import read_snapshot_lines, snapshot_tables
from tillshare.sources.reports import read_report_csv, write_report_csv
from tillshare.sources.tables import Inputs, read_table

FMCG = ("FMCG",)


def run_report(spark: SparkSession, data_dir: str, spec: ReportSpec, inputs: Inputs | None = None) -> DataFrame:
    """Build ``spec`` from the tables in ``data_dir``, write it as CSV and return its rows."""
    report, _ = write_report(inputs or Inputs(spark, data_dir), spec, work_path(spark, "reports", spec.name))
    return report


def _aug(**flags) -> ReportSpec:
    return ReportSpec(AUGUST_2019, **flags)


def report_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand sales and share of the grand total, August 2019."""
    return run_report(spark, data_dir, _aug())


def report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand sales and share within each day, August 2019."""
    return run_report(spark, data_dir, _aug(by_date=True))


def report_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand sales and share within each region, August 2019."""
    return run_report(spark, data_dir, _aug(by_region=True))


def report_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand sales and share within each channel, August 2019."""
    return run_report(spark, data_dir, _aug(by_channel=True))


def report_date_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand sales and share within each day and region, August 2019."""
    return run_report(spark, data_dir, _aug(by_date=True, by_region=True))


def report_date_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand sales and share within each day and channel, August 2019."""
    return run_report(spark, data_dir, _aug(by_date=True, by_channel=True))


def report_region_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand sales and share within each region and channel, August 2019."""
    return run_report(spark, data_dir, _aug(by_region=True, by_channel=True))


def report_date_region_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand sales and share within each day, region and channel, August 2019."""
    return run_report(spark, data_dir, _aug(by_date=True, by_region=True, by_channel=True))


def report_brand_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`report_brand`, FMCG registers only."""
    return run_report(spark, data_dir, _aug(categories=FMCG))


def report_date_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`report_date`, FMCG registers only."""
    return run_report(spark, data_dir, _aug(categories=FMCG, by_date=True))


def report_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`report_region`, FMCG registers only."""
    return run_report(spark, data_dir, _aug(categories=FMCG, by_region=True))


def report_channel_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`report_channel`, FMCG registers only."""
    return run_report(spark, data_dir, _aug(categories=FMCG, by_channel=True))


def report_date_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`report_date_region`, FMCG registers only."""
    return run_report(spark, data_dir, _aug(categories=FMCG, by_date=True, by_region=True))


def report_date_channel_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`report_date_channel`, FMCG registers only."""
    return run_report(spark, data_dir, _aug(categories=FMCG, by_date=True, by_channel=True))


def report_region_channel_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`report_region_channel`, FMCG registers only."""
    return run_report(spark, data_dir, _aug(categories=FMCG, by_region=True, by_channel=True))


def report_date_region_channel_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`report_date_region_channel`, FMCG registers only."""
    return run_report(spark, data_dir, _aug(categories=FMCG, by_date=True, by_region=True, by_channel=True))


def report_region_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand sales and share within each region, August 2019, regions in normal form.

    Region names that differ only in case, surrounding space or the letter yo are one
    region here, so a region is not split across spellings.
    """
    return run_report(spark, data_dir, _aug(by_region=True, normal_regions=True))


def report_region_channel_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and channel report for August 2019, FMCG registers, with corrected register rules.

    A register counts as FMCG only if its current category is FMCG, several activity
    intervals never multiply its lines, and its owner is a chain with at least 3 distinct
    shops among its active registers.
    """
    return run_report(spark, data_dir, _aug(categories=FMCG, by_region=True, by_channel=True, corrected=True))


def report_brand_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand sales and share, August 2019, counting each repeatedly delivered line once.

    Lines equal in register, document, day, product and amount are one line (its first
    arrival).  The period filter is on a grouping key of the deduplication, so Spark
    applies it at the scan, before the deduplicating aggregation.
    """
    inputs = Inputs(spark, data_dir)
    inputs = Inputs(spark, data_dir, receipt_lines=dedupe_receipt_lines(inputs.lines))
    return run_report(spark, data_dir, _aug(), inputs)


def generate_week_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entry point as a user calls it: one week, categories text 'FMCG,', by region."""
    report, _ = generate_report(
        Inputs(spark, data_dir),
        work_path(spark, "reports", "generated"),
        "2019-08-05",
        "2019-08-11",
        categories="FMCG,",
        region=True,
    )
    return report


def write_brand_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the August 2019 brand report as CSV and return the written text read back."""
    report = build_report(Inputs(spark, data_dir), _aug())
    location = write_report_csv(report, work_path(spark, "reports", "written"), dt.datetime.now())
    return read_report_csv(spark, location).select("brand", "total_sum", "total_sum_pct")


def report_brand_of_listed_products(spark: SparkSession, data_dir: str, products_csv: str) -> DataFrame:
    """Brand sales and share for August 2019 by the user's own product list, a CSV file."""
    inputs = Inputs(spark, data_dir, product_brands=scan_products_csv(spark, products_csv))
    return run_report(spark, data_dir, _aug(), inputs)


def report_of_listed_products(spark: SparkSession, data_dir: str, products_csv: str) -> DataFrame:
    """The whole report for August 2019 by day, region and channel on the user's own product list, a CSV file.

    A field without text is NULL, whether quoted or not, so such a brand counts under the NULL brand.
    """
    listed = scan_products_csv(spark, products_csv)
    listed = listed.select(*[F.nullif(c, F.lit("")).alias(c) for c in listed.columns])
    inputs = Inputs(spark, data_dir, product_brands=listed)
    output = work_path(spark, "reports", "listed_products")
    return generate_report(inputs, output, "2019-08-01", "2019-08-31", receipt_date=True, region=True, channel=True)[0]


def report_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the report's inputs (lines split by sale day) and report August 2019 from it.

    The period filter on the day-partitioned lines prunes the snapshot to the 31 folders
    of the period before any file is opened.
    """
    path = work_path(spark, "snapshot")
    tables = {t: read_table(spark, data_dir, t) for t in (schemas.RECEIPT_LINES, schemas.PRODUCT_BRANDS)}
    snapshot_tables(spark, tables, path, cluster=True)
    inputs = Inputs(
        spark,
        receipt_lines=read_snapshot_lines(spark, path),
        product_brands=spark.read.parquet(f"{path}/{schemas.PRODUCT_BRANDS}"),
    )
    return build_report(inputs, _aug())


# --- all sixteen shapes in one run -------------------------------------------------------

_KEYS = list(schemas.REPORT_KEY_ORDER)
_PLAIN_SETS = [["receipt_date", "brand"], ["brand"]]
_REGISTER_SETS = [
    ["region", "brand"],
    ["channel", "brand"],
    ["receipt_date", "region", "brand"],
    ["receipt_date", "channel", "brand"],
    ["region", "channel", "brand"],
    ["receipt_date", "region", "channel", "brand"],
]


def _shape_name(keys: list[str]) -> str:
    return ReportSpec(AUGUST_2019, None, "receipt_date" in keys, "region" in keys, "channel" in keys).name


def _grouped(df: DataFrame, sets: list[list[str]]) -> DataFrame:
    """One aggregation computing every shape of ``sets`` and its category twin at once."""
    n = len(_KEYS)
    gid_to_shape = {sum(1 << (n - 1 - i) for i, k in enumerate(_KEYS) if k not in s): _shape_name(s) for s in sets}
    shape = F.lit(None).cast("string")
    for gid, name in gid_to_shape.items():
        shape = F.when(F.col("gid") == gid, F.lit(name)).otherwise(shape)
    agg = df.groupingSets(sets, *_KEYS).agg(
        F.sum("total_sum").alias("t_all"),
        F.sum(F.when(F.col("in_categories"), F.col("total_sum"))).alias("t_cat"),
        F.count(F.when(F.col("in_categories"), F.lit(1))).alias("n_cat"),
        F.grouping_id().alias("gid"),
    )
    every = agg.select(shape.alias("shape"), *_KEYS, F.col("t_all").alias("t"))
    twins = agg.where(F.col("n_cat") > 0).select(
        F.concat(shape, F.lit("_category")).alias("shape"), *_KEYS, F.col("t_cat").alias("t")
    )
    return every.unionByName(twins)


def all_report_shapes(inputs: Inputs, period: Period, categories: tuple[str, ...] = FMCG) -> DataFrame:
    """All sixteen report shapes for one period, from one pass over the lines.

    The period's lines are aggregated once to (register, day, brand), through a broadcast
    or a pre-aggregated product join as the product list's size allows, with a flag for
    registers in ``categories``; that shared base is checkpointed to the
    session's shared folder.  Shapes without region or channel are grouping sets over the
    base; shapes with them are grouping sets over the base joined to the active register
    pairs.  Category twins are conditional sums of the same aggregation.  Output columns:
    shape, receipt_date, region, channel, brand, total_sum, total_sum_pct, where keys not in
    a shape are NULL.
    """
    lines = sales_in_period(inputs.lines, period).select("kkt_number", "receipt_date", "product_name_hash", "total_sum")
    partial = brand_partials(lines, inputs.products, ["kkt_number", "receipt_date"])
    flagged = registers_in_categories(inputs.categories, list(categories)).withColumn("in_categories", F.lit(True))
    base = (
        partial.join(flagged, "kkt_number", "left")
        .withColumn("in_categories", F.coalesce(F.col("in_categories"), F.lit(False)))
        .withColumn("region", F.lit(None).cast("string"))
        .withColumn("channel", F.lit(None).cast("string"))
        .checkpoint()
    )
    regs = report_registers(inputs, period)
    with_regs = base.drop("region", "channel").join(regs, "kkt_number", "inner")
    shapes = _grouped(base, _PLAIN_SETS).unionByName(_grouped(with_regs, _REGISTER_SETS))
    totals = shapes.withColumn("total_sum", F.round(F.col("t").cast(EXACT_SUM), 2)).drop("t")
    w = Window.partitionBy("shape", "receipt_date", "region", "channel")
    out = totals.withColumn("total_sum_pct", share(F.col("total_sum"), F.sum("total_sum").over(w)))
    return out.select("shape", *_KEYS, "total_sum", "total_sum_pct").orderBy("shape", *_KEYS)


def all_shape_specs(period: Period, categories: tuple[str, ...] = FMCG) -> list[ReportSpec]:
    """The sixteen report shapes of one period: every breakdown, with and without categories."""
    return [
        ReportSpec(period, cats, d, r, c)
        for cats in (None, categories)
        for d in (False, True)
        for r in (False, True)
        for c in (False, True)
    ]


def write_all_shapes(shapes: DataFrame, specs: list[ReportSpec], output_root: str, clock: dt.datetime | None = None) -> None:
    """Write each shape as its own report (only its columns, sorted) under ``output_root/<shape>``."""
    clock = clock or dt.datetime.now()
    for spec in specs:
        rows = shapes.where(F.col("shape") == spec.name).select(*spec.keys, "total_sum", "total_sum_pct")
        write_report_csv(rows.orderBy(*spec.keys), f"{output_root}/{spec.name}", clock)


def report_all_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sixteen shapes for August 2019 (FMCG twins), each written as its own CSV report."""
    out = all_report_shapes(Inputs(spark, data_dir), AUGUST_2019).checkpoint()
    write_all_shapes(out, all_shape_specs(AUGUST_2019), work_path(spark, "reports", "all_shapes"))
    return out
