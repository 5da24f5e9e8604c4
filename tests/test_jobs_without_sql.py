"""Jobs whose results no SQL states: they run on the tables and return their columns."""

import pytest

from tillshare.plans import analytics_jobs, report_jobs

CASES = [
    (report_jobs.write_brand_report_csv, ["brand", "total_sum", "total_sum_pct"]),
    (report_jobs.report_all_shapes, ["shape", "receipt_date", "region", "channel", "brand", "total_sum", "total_sum_pct"]),
    (analytics_jobs.predict_unmapped_brands, ["product_name_hash", "brand_pred"]),
    (analytics_jobs.forecast_brand_sales, ["brand", "receipt_date", "forecast_total", "lower_total", "upper_total"]),
    (analytics_jobs.approx_distinct_registers_per_brand, ["brand", "registers"]),
    (analytics_jobs.approx_line_amount_quantiles, ["brand", "lines", "p50", "p90"]),
    (analytics_jobs.sampled_brand_share, ["brand", "share_est"]),
    (analytics_jobs.brand_forecast_accuracy, ["brand", "actual_sum", "forecast_sum", "forecast_error", "naive_error"]),
    (analytics_jobs.rolling_register_reach, ["brand", "day", "registers"]),
    (analytics_jobs.register_turnover_shifts, ["kkt_number", "shift_date", "mean_before", "mean_after"]),
    (analytics_jobs.approx_top_products, ["product_name_hash", "lines_est"]),
]


@pytest.mark.parametrize("job, columns", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_runs_on_the_odd_tables(spark, odd, job, columns):
    df = job(spark, odd)
    assert df.columns == columns
    assert df.count() > 0
