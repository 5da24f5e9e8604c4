"""Writing finished reports as CSV folders named by the run time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# Folder name of a run, day first, to the second: dd-MM-yyyy_HH-mm-ss.
RUN_FOLDER_FORMAT = "%d-%m-%Y_%H-%M-%S"


def report_location(output_root: str, clock: dt.datetime, folder_format: str = RUN_FOLDER_FORMAT) -> str:
    """``<output root>/<clock formatted>/report``."""
    return f"{output_root.rstrip('/')}/{clock.strftime(folder_format)}/report"


def write_report_csv(
    report: DataFrame,
    output_root: str,
    clock: dt.datetime | None = None,
    folder_format: str = RUN_FOLDER_FORMAT,
) -> str:
    """Write ``report`` as header-first UTF-8 CSV into a new folder named by ``clock``.

    The write fails if the folder exists, so a report is never overwritten or appended to.
    NULL is written as an empty field, decimals keep their scale and surrounding spaces
    of text are kept.  Spark writes one
    text part per task, each with the header; an empty report gives a header-only part.
    ``clock`` defaults to the local time now.  Returns the folder written.
    """
    location = report_location(output_root, clock or dt.datetime.now(), folder_format)
    (
        report.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(location)
    )
    return location


def read_report_csv(spark: SparkSession, location: str) -> DataFrame:
    """A written report read back as text columns, NULL for empty fields."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .csv(location)
    )
