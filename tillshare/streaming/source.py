"""The receipt-line stream: Parquet files landing in a folder, read in arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillshare import schemas

# Default trigger: process the files available now, then stop.
AVAILABLE_NOW = {"availableNow": True}


def receipt_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the receipt-line files under ``source`` (a folder or glob), oldest first."""
    reader = spark.readStream.schema(schemas.SCHEMAS[schemas.RECEIPT_LINES]).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_batches(
    rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start handing micro-batches and their numbers to ``write``, resuming from ``checkpoint``."""
    stream = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or AVAILABLE_NOW)).start()


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
