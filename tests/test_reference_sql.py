"""Every job with a reference statement returns exactly the rows of that statement."""

import pytest

from tests.conftest import canon, duck
from tillshare.plans import analytics_jobs, ingest_jobs, mailbox_jobs, operator_jobs, quality_jobs, reconciliation, report_jobs, sql, table_jobs

CASES = [
    (report_jobs.generate_week_report, sql.GENERATED_REPORT_SQL),
    (report_jobs.report_brand, sql.REPORT_BRAND_SQL),
    (report_jobs.report_date, sql.REPORT_DATE_SQL),
    (report_jobs.report_region, sql.REPORT_REGION_SQL),
    (report_jobs.report_channel, sql.REPORT_CHANNEL_SQL),
    (report_jobs.report_date_region, sql.REPORT_DATE_REGION_SQL),
    (report_jobs.report_date_channel, sql.REPORT_DATE_CHANNEL_SQL),
    (report_jobs.report_region_channel, sql.REPORT_REGION_CHANNEL_SQL),
    (report_jobs.report_date_region_channel, sql.REPORT_DATE_REGION_CHANNEL_SQL),
    (report_jobs.report_brand_category, sql.REPORT_BRAND_CATEGORY_SQL),
    (report_jobs.report_date_category, sql.REPORT_DATE_CATEGORY_SQL),
    (report_jobs.report_region_category, sql.REPORT_REGION_CATEGORY_SQL),
    (report_jobs.report_channel_category, sql.REPORT_CHANNEL_CATEGORY_SQL),
    (report_jobs.report_date_region_category, sql.REPORT_DATE_REGION_CATEGORY_SQL),
    (report_jobs.report_date_channel_category, sql.REPORT_DATE_CHANNEL_CATEGORY_SQL),
    (report_jobs.report_region_channel_category, sql.REPORT_REGION_CHANNEL_CATEGORY_SQL),
    (report_jobs.report_date_region_channel_category, sql.REPORT_DATE_REGION_CHANNEL_CATEGORY_SQL),
    (report_jobs.report_from_snapshot, sql.REPORT_FROM_SNAPSHOT_SQL),
    (report_jobs.report_region_normalised, sql.REPORT_REGION_NORMALISED_SQL),
    (report_jobs.report_brand_deduplicated, sql.REPORT_BRAND_DEDUPLICATED_SQL),
    (report_jobs.report_region_channel_corrected, sql.REPORT_REGION_CHANNEL_CORRECTED_SQL),
    (operator_jobs.sales_totals, sql.SALES_TOTALS_SQL),
    (operator_jobs.share_within_group, sql.SHARE_WITHIN_GROUP_SQL),
    (operator_jobs.share_of_total, sql.SHARE_OF_TOTAL_SQL),
    (operator_jobs.scan_table, operator_jobs.SCAN_TABLE_SQL),
    (operator_jobs.sales_in_period, operator_jobs.SALES_IN_PERIOD_SQL),
    (operator_jobs.activity_overlap, operator_jobs.ACTIVITY_OVERLAP_SQL),
    (operator_jobs.category_in_list, operator_jobs.CATEGORY_IN_LIST_SQL),
    (operator_jobs.latest_matching_category, operator_jobs.LATEST_MATCHING_CATEGORY_SQL),
    (operator_jobs.current_register_category, operator_jobs.CURRENT_REGISTER_CATEGORY_SQL),
    (operator_jobs.sales_by_category, operator_jobs.SALES_BY_CATEGORY_SQL),
    (operator_jobs.sales_with_brands, operator_jobs.SALES_WITH_BRANDS_SQL),
    (operator_jobs.active_registers, operator_jobs.ACTIVE_REGISTERS_SQL),
    (operator_jobs.register_channels, operator_jobs.REGISTER_CHANNELS_SQL),
    (operator_jobs.sales_with_registers, operator_jobs.SALES_WITH_REGISTERS_SQL),
    (operator_jobs.register_channels_distinct_shops, operator_jobs.REGISTER_CHANNELS_DISTINCT_SHOPS_SQL),
    (operator_jobs.organisation_chain_summary, operator_jobs.ORGANISATION_CHAIN_SUMMARY_SQL),
    (operator_jobs.merge_activity_intervals, operator_jobs.MERGE_ACTIVITY_INTERVALS_SQL),
    (quality_jobs.quarantine_receipt_lines, quality_jobs.QUARANTINE_RECEIPT_LINES_SQL),
    (quality_jobs.dedupe_receipt_lines, quality_jobs.DEDUPE_RECEIPT_LINES_SQL),
    (quality_jobs.duplicate_dimension_keys, quality_jobs.DUPLICATE_DIMENSION_KEYS_SQL),
    (quality_jobs.unmapped_product_sales, quality_jobs.UNMAPPED_PRODUCT_SALES_SQL),
    (quality_jobs.sales_outside_active_registers, quality_jobs.SALES_OUTSIDE_ACTIVE_REGISTERS_SQL),
    (quality_jobs.product_mapping_conflicts, quality_jobs.PRODUCT_MAPPING_CONFLICTS_SQL),
    (quality_jobs.region_name_variants, quality_jobs.REGION_NAME_VARIANTS_SQL),
    (quality_jobs.register_category_conflicts, quality_jobs.REGISTER_CATEGORY_CONFLICTS_SQL),
    (quality_jobs.receipt_totals, quality_jobs.RECEIPT_TOTALS_SQL),
    (quality_jobs.register_daily_turnover, quality_jobs.REGISTER_DAILY_TURNOVER_SQL),
    (quality_jobs.register_sales_anomalies, quality_jobs.REGISTER_SALES_ANOMALIES_SQL),
    (quality_jobs.derive_register_activity, quality_jobs.DERIVE_REGISTER_ACTIVITY_SQL),
    (analytics_jobs.brand_share_change, analytics_jobs.BRAND_SHARE_CHANGE_SQL),
    (analytics_jobs.top_brands_per_region, analytics_jobs.TOP_BRANDS_PER_REGION_SQL),
    (analytics_jobs.brand_share_by_category, analytics_jobs.BRAND_SHARE_BY_CATEGORY_SQL),
    (analytics_jobs.brand_daily_cumulative, analytics_jobs.BRAND_DAILY_CUMULATIVE_SQL),
    (analytics_jobs.brand_register_penetration, analytics_jobs.BRAND_REGISTER_PENETRATION_SQL),
    (analytics_jobs.day_total_restatements, analytics_jobs.DAY_TOTAL_RESTATEMENTS_SQL),
    (quality_jobs.missing_receipts, quality_jobs.MISSING_RECEIPTS_SQL),
    (analytics_jobs.brands_bought_together, analytics_jobs.BRANDS_BOUGHT_TOGETHER_SQL),
    (analytics_jobs.nowcast_brand_sales, analytics_jobs.NOWCAST_BRAND_SALES_SQL),
    (analytics_jobs.brand_change_drivers, analytics_jobs.BRAND_CHANGE_DRIVERS_SQL),
    (analytics_jobs.similar_product_names, analytics_jobs.SIMILAR_PRODUCT_NAMES_SQL),
    (ingest_jobs.ingest_deliveries, ingest_jobs.INGEST_DELIVERIES_SQL),
    (mailbox_jobs.quoted_conversations, mailbox_jobs.QUOTED_CONVERSATIONS_SQL),
    (reconciliation.report_reconciliation, reconciliation.REPORT_RECONCILIATION_SQL),
    (table_jobs.upsert_daily_brand_totals, table_jobs.UPSERT_DAILY_BRAND_TOTALS_SQL),
]


@pytest.mark.parametrize("job, statement", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_equals_reference_sql_on_odd_tables(spark, odd, job, statement):
    assert canon(job(spark, odd).collect()) == canon(duck(odd).sql(statement).fetchall())


@pytest.mark.parametrize(
    "job, statement",
    [(report_jobs.report_date_region_channel_category, sql.REPORT_DATE_REGION_CHANNEL_CATEGORY_SQL),
     (quality_jobs.quarantine_receipt_lines, quality_jobs.QUARANTINE_RECEIPT_LINES_SQL)],
)
def test_job_equals_reference_sql_on_smallest_tables(spark, sf001, job, statement):
    assert canon(job(spark, sf001).collect()) == canon(duck(sf001).sql(statement).fetchall())
