"""tillshare: brand-share reporting over fiscal cash-register receipt lines, on Spark.

The package turns receipt lines sent by cash registers ("kkt") into brand-share reports:
for a period, optionally only for registers of given trade categories, how much each brand
sold and what its share was, optionally broken down by day, region and chain/non-chain
channel.  Around that report it offers data-quality checks, register analytics, approximate
summaries, streaming maintenance of daily totals and database/file connectors.

Every step is a function from DataFrames to a DataFrame, so Catalyst sees one declarative
plan per job: filters and column pruning reach the Parquet scan, joins and aggregations are
planned (and re-planned by adaptive execution) by Spark itself.
"""

from tillshare.functions.dates import Period
from tillshare.plans.report import ReportSpec, build_report, generate_report
from tillshare.sources.tables import Inputs

__all__ = ["Inputs", "Period", "ReportSpec", "build_report", "generate_report"]
