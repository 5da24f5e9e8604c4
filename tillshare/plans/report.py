"""The brand-share report: parameters, plan and the one-call entry point.

Plan, from sources to sink::

    receipt_lines -- period filter -- [category semi join] -- product join --+
                                                                             |
    [kkt_info x kkt_activity -- overlap -- owner shop sums -- channel] ------+-- totals -- share -- sort -- CSV

For region and channel shapes the category semi join moves after the aggregation per
register, next to the register join.

The register join is taken only when region or channel is a breakdown, because it is an
inner join that drops lines of unknown or inactive registers and multiplies lines of
registers with several active pairs.  Before that join the lines are aggregated to one row
per (register, [day,] brand): sums distribute over the join's repetitions, so the result is
exact, and the busiest register is reduced to a handful of rows before any register-keyed
shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillshare import schemas
from tillshare.functions.categories import split_categories
from tillshare.functions.columns import region_normal_form, rounded_from_partials
from tillshare.functions.dates import Period
from tillshare.operators.metrics import with_share
from tillshare.operators.registers import (
    active_registers,
    corrected_registers,
    register_channels,
    registers_currently_in,
)
from tillshare.operators.sales import brand_partials, registers_in_categories, sales_in_period
from tillshare.sources.reports import write_report_csv
from tillshare.sources.tables import Inputs


@dataclass(frozen=True)
class ReportSpec:
    """What to report: a closed period, an optional category list and three breakdowns.

    ``categories`` is ``None`` for no filter; an empty list matches no register.
    ``normal_regions`` reports regions in normal form (trimmed, lower case, yo as ye).
    ``corrected`` opts in to corrected register rules: a register matches the categories by
    its current version only, activity intervals never multiply lines, exact repeats of a
    register row count once, and the channel counts distinct shops.
    """

    period: Period
    categories: tuple[str, ...] | None = None
    by_date: bool = False
    by_region: bool = False
    by_channel: bool = False
    normal_regions: bool = False
    corrected: bool = False

    @classmethod
    def parse(
        cls,
        date_from: str,
        date_to: str,
        categories: str | None = "",
        receipt_date: bool = False,
        region: bool = False,
        channel: bool = False,
    ) -> "ReportSpec":
        """Validate report parameters given as text, before any data is read."""
        items = split_categories(categories)
        return cls(
            Period.of(date_from, date_to),
            None if items is None else tuple(items),
            bool(receipt_date),
            bool(region),
            bool(channel),
        )

    @property
    def keys(self) -> list[str]:
        flags = {"receipt_date": self.by_date, "region": self.by_region, "channel": self.by_channel, "brand": True}
        return [k for k in schemas.REPORT_KEY_ORDER if flags[k]]

    @property
    def needs_registers(self) -> bool:
        return self.by_region or self.by_channel

    @property
    def inputs(self) -> list[str]:
        """The tables this shape reads; no other input is opened."""
        tables = [schemas.RECEIPT_LINES, schemas.PRODUCT_BRANDS]
        if self.categories is not None:
            tables.append(schemas.KKT_CATEGORIES)
        if self.needs_registers:
            tables += [schemas.KKT_INFO, schemas.KKT_ACTIVITY]
        return tables

    @property
    def name(self) -> str:
        parts = [k for k in self.keys if k != "brand"]
        base = "report_" + ("_".join("date" if k == "receipt_date" else k for k in parts) or "brand")
        suffixes = [
            "_category" if self.categories is not None else "",
            "_corrected" if self.corrected else "",
            "_normalised" if self.normal_regions else "",
        ]
        return base + "".join(suffixes)


def category_registers(inputs: Inputs, spec: ReportSpec) -> DataFrame:
    """Registers matching the spec's categories: any version, or the current one if corrected."""
    items = list(spec.categories or ())
    if spec.corrected:
        return registers_currently_in(inputs.categories, items)
    return registers_in_categories(inputs.categories, items)


def report_lines(inputs: Inputs, spec: ReportSpec, filter_categories: bool = True) -> DataFrame:
    """Lines of the period (register, day, product, amount), category-filtered if asked."""
    lines = sales_in_period(inputs.lines, spec.period).select(
        "kkt_number", "receipt_date", "product_name_hash", "total_sum"
    )
    if filter_categories and spec.categories is not None:
        lines = lines.join(category_registers(inputs, spec), "kkt_number", "left_semi")
    return lines


def report_registers(inputs: Inputs, period: Period, normal_regions: bool = False, corrected: bool = False, channel: bool = True) -> DataFrame:
    """(kkt_number, region, channel) for every active register pair of the period.

    With ``normal_regions`` the region is written in its normal form (trimmed, lower case,
    yo as ye), so spellings of one region report together.  With ``corrected`` the rows come
    from :func:`corrected_registers` instead.  Without ``channel`` that column is NULL, which spares
    the sums over each owner's registers.
    """
    if corrected:
        regs = corrected_registers(inputs.info, inputs.activity, period)
    else:
        regs = active_registers(inputs.info, inputs.activity, period)
        regs = register_channels(regs) if channel else regs.withColumn("channel", F.lit(None).cast("string"))
    region = region_normal_form(F.col("region")) if normal_regions else F.col("region")
    return regs.select("kkt_number", region.alias("region"), "channel")


def build_report(inputs: Inputs, spec: ReportSpec) -> DataFrame:
    """The report rows, sorted by the keys ascending with NULLs first (binary text order).

    Lines are summed as far as the shape allows before each join (:func:`brand_partials`), and
    the channel is worked out only for shapes that show it.
    """
    keys = spec.keys
    if spec.needs_registers:
        # Both register-keyed joins (categories, then register pairs) see aggregated rows;
        # keeping lines of matching registers commutes with grouping by register.
        lines = report_lines(inputs, spec, filter_categories=False)
        grain = ["kkt_number", *(["receipt_date"] if spec.by_date else [])]
        partial = brand_partials(lines, inputs.products, grain)
        if spec.categories is not None:
            partial = partial.join(category_registers(inputs, spec), "kkt_number", "left_semi")
        regs = report_registers(inputs, spec.period, spec.normal_regions, spec.corrected, spec.by_channel)
        joined = partial.join(regs, "kkt_number", "inner")
        totals = joined.groupBy(*keys).agg(rounded_from_partials(F.col("total_sum")).alias("total_sum"))
    else:
        partial = brand_partials(report_lines(inputs, spec), inputs.products, keys[:-1])
        totals = partial.select(*keys, F.round(F.col("total_sum"), 2).alias("total_sum"))
    return sorted_with_share(totals, keys)


def sorted_with_share(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Add the share and sort by ``keys`` with one shuffle of the totals.

    Range partitioning on the share's group keys both clusters each group for the share
    window and orders the groups, so sorting within partitions gives the global order and
    the window needs no exchange of its own.
    """
    if len(keys) == 1:
        return with_share(totals, keys).select(*keys, "total_sum", "total_sum_pct").orderBy(*keys)
    ordered = totals.repartitionByRange(*keys[:-1]).sortWithinPartitions(*keys)
    return with_share(ordered, keys).select(*keys, "total_sum", "total_sum_pct")


def generate_report(
    inputs: Inputs,
    output_root: str,
    date_from: str,
    date_to: str,
    categories: str | None = "",
    receipt_date: bool = False,
    region: bool = False,
    channel: bool = False,
    clock: dt.datetime | None = None,
) -> tuple[DataFrame, str]:
    """Validate the parameters, build the report and write it as a timestamped CSV folder.

    Returns the report DataFrame and the folder written.  Only the inputs the chosen shape
    needs are opened.  The finished report is checkpointed to the session's shared folder
    first, so writing it and using the returned rows compute it from the lines once.
    """
    spec = ReportSpec.parse(date_from, date_to, categories, receipt_date, region, channel)
    return write_report(inputs, spec, output_root, clock)


def write_report(
    inputs: Inputs, spec: ReportSpec, output_root: str, clock: dt.datetime | None = None
) -> tuple[DataFrame, str]:
    """Build ``spec``, checkpoint the sorted rows, write them as CSV; return rows and folder."""
    inputs.require(spec.inputs)
    report = build_report(inputs, spec).checkpoint()
    location = write_report_csv(report, output_root, clock)
    return report, location
