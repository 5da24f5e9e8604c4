"""Relational databases over JDBC: parallel range reads, bulk loads and file snapshots.

Any JDBC URL works as long as its driver is on the classpath of every executor.  Reads
of the receipt lines are split into ranges of ``receipt_date`` (plus one range for NULL
dates), so a large table is read by many tasks without losing or repeating rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshare import schemas


def sql_date(day: dt.date) -> str:
    """A standard SQL date literal."""
    return f"DATE '{day.isoformat()}'"


def date_range_predicates(
    column: str, first: dt.date, last: dt.date, parts: int, literal: Callable[[dt.date], str] = sql_date
) -> list[str]:
    """WHERE clauses that split ``column`` into ``parts`` disjoint day ranges.

    The first range is open below and the last open above, and one extra clause takes the
    NULLs, so together the clauses cover every row exactly once whatever the data holds.
    ``literal`` writes a day in the database's syntax (for a database storing dates as
    ``yyyy-MM-dd`` text, quote the ISO form).
    """
    if parts < 1:
        raise ValueError("parts must be at least 1")
    span = max(1, (last - first).days + 1)
    step = max(1, -(-span // parts))
    bounds = [first + dt.timedelta(days=step * i) for i in range(1, parts) if step * i < span]
    clauses = []
    lower = None
    for upper in [*bounds, None]:
        conds = []
        if lower is not None:
            conds.append(f"{column} >= {literal(lower)}")
        if upper is not None:
            conds.append(f"{column} < {literal(upper)}")
        clauses.append(" AND ".join(conds) if conds else "1 = 1")
        lower = upper
    clauses.append(f"{column} IS NULL")
    return clauses


def key_range_predicates(column: str, boundaries: list[str]) -> list[str]:
    """WHERE clauses splitting a text key into ranges at sorted ``boundaries``, plus NULLs.

    Comparisons are plain string comparisons, so any database can evaluate them, and every
    row falls in exactly one clause whatever its value.
    """
    if sorted(set(boundaries)) != list(boundaries):
        raise ValueError("boundaries must be sorted and distinct")
    quoted = ["'" + b.replace("'", "''") + "'" for b in boundaries]
    clauses = []
    lower = None
    for upper in [*quoted, None]:
        conds = []
        if lower is not None:
            conds.append(f"{column} >= {lower}")
        if upper is not None:
            conds.append(f"{column} < {upper}")
        clauses.append(" AND ".join(conds) if conds else "1 = 1")
        lower = upper
    clauses.append(f"{column} IS NULL")
    return clauses


DIGITS = "0123456789"
HEX_DIGITS = "0123456789abcdef"


def prefix_boundaries(parts: int, alphabet: str = DIGITS) -> list[str]:
    """About ``parts`` sorted boundaries for keys written in ``alphabet`` (register numbers
    in decimal digits, product hashes in lower-case hex)."""
    base = len(alphabet)
    width = 1
    while base**width < parts:
        width += 1
    step = max(1, base**width // max(parts, 1))

    def spell(i: int) -> str:
        out = ""
        for _ in range(width):
            i, d = divmod(i, base)
            out = alphabet[d] + out
        return out

    return [spell(i) for i in range(step, base**width, step)]


def digit_boundaries(parts: int) -> list[str]:
    """About ``parts`` boundaries for keys made of decimal digits (register numbers)."""
    return prefix_boundaries(parts, DIGITS)


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    predicates: list[str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a database table, one task per predicate when ``predicates`` is given."""
    props = {"fetchsize": str(fetch_size), **dict(properties or {})}
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return schemas.conform(df, table) if table in schemas.SCHEMAS else df


def scan_jdbc_sales(
    spark: SparkSession,
    url: str,
    first: dt.date = dt.date(2019, 1, 1),
    last: dt.date = dt.date(2020, 12, 31),
    parts: int = 64,
    properties: Mapping[str, str] | None = None,
    table: str = schemas.RECEIPT_LINES,
    literal: Callable[[dt.date], str] = sql_date,
) -> DataFrame:
    """Receipt lines read in ``parts`` parallel ranges of ``receipt_date`` plus NULL dates."""
    preds = date_range_predicates("receipt_date", first, last, parts, literal)
    return scan_jdbc(spark, url, table, properties, predicates=preds)


def _scan_by_register(spark: SparkSession, url: str, table: str, properties, parts: int) -> DataFrame:
    preds = key_range_predicates("kkt_number", digit_boundaries(parts)) if parts > 1 else None
    return scan_jdbc(spark, url, table, properties, predicates=preds)


def scan_jdbc_categories(
    spark: SparkSession, url: str, properties: Mapping[str, str] | None = None, parts: int = 16
) -> DataFrame:
    """Register categories, read in about ``parts`` ranges of ``kkt_number`` plus NULLs."""
    return _scan_by_register(spark, url, schemas.KKT_CATEGORIES, properties, parts)


def scan_jdbc_registers(
    spark: SparkSession, url: str, properties: Mapping[str, str] | None = None, parts: int = 16
) -> DataFrame:
    """The register dimension, read in about ``parts`` ranges of ``kkt_number`` plus NULLs."""
    return _scan_by_register(spark, url, schemas.KKT_INFO, properties, parts)


def scan_jdbc_activity(
    spark: SparkSession, url: str, properties: Mapping[str, str] | None = None, parts: int = 16
) -> DataFrame:
    """Register activity intervals, read in about ``parts`` ranges of ``kkt_number`` plus NULLs."""
    return _scan_by_register(spark, url, schemas.KKT_ACTIVITY, properties, parts)


def _row_count(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> int:
    query = f"(SELECT COUNT(*) AS n FROM {table}) counted"
    return int(spark.read.jdbc(url, query, properties=dict(properties)).first()[0])


def load_database(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    writers: int = 16,
) -> DataFrame:
    """Bulk-load each DataFrame into a database table of the same name.

    At most ``writers`` tasks write at once (Spark coalesces to that many connections), in
    batches of ``batch_size`` rows.
    The write mode is ``errorifexists``, so a target that already exists is never
    appended to.  The row count of every table is then read back from the database and
    compared with the input; a mismatch fails the job.  Returns (table_name, rows).
    """
    props = dict(properties or {})
    result = []
    for name, df in tables.items():
        expected = df.count()
        (
            df.write.mode("errorifexists")
            .option("batchsize", batch_size)
            .option("numPartitions", writers)
            .jdbc(url, name, properties=props)
        )
        got = _row_count(spark, url, name, props)
        if got != expected:
            raise RuntimeError(f"{name}: wrote {expected} rows, database holds {got}")
        result.append((name.lower(), got))
    return spark.createDataFrame(result, "table_name string, rows bigint")


def snapshot_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    path: str,
    partition_by: Mapping[str, str] | None = None,
    cluster: bool = False,
) -> DataFrame:
    """Write each table to ``<path>/<name>`` as Parquet and return (table_name, rows).

    Receipt lines are split into one folder per ``receipt_date`` (NULL dates get their own
    folder), so later reports read only the days of their period.  Each task writes a file
    for every day in its input: reads split by date range are already clustered by day,
    but input in arrival order holds every day in every task.  For such input ``cluster``
    rebalances the lines by day first: Spark joins small days and splits a large one over several
    tasks and files by size.  Counts are taken from the written files.
    """
    parts = {schemas.RECEIPT_LINES: "receipt_date", **dict(partition_by or {})}
    result = []
    for name, df in tables.items():
        target = f"{path.rstrip('/')}/{name}"
        if name in parts:
            key = parts[name]
            if cluster:
                df = df.hint("rebalance", key)
            df.write.mode("errorifexists").partitionBy(key).parquet(target)
        else:
            df.write.mode("errorifexists").parquet(target)
        result.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(result, "table_name string, rows bigint")


def snapshot_database(
    spark: SparkSession,
    url: str,
    path: str,
    properties: Mapping[str, str] | None = None,
    parts: int = 64,
    first: dt.date = dt.date(2019, 1, 1),
    last: dt.date = dt.date(2020, 12, 31),
) -> DataFrame:
    """Copy the five database tables to Parquet, receipt lines split by sale day."""
    tables = {
        schemas.RECEIPT_LINES: scan_jdbc_sales(spark, url, first, last, parts, properties),
        schemas.PRODUCT_BRANDS: scan_jdbc(
            spark,
            url,
            schemas.PRODUCT_BRANDS,
            properties,
            predicates=key_range_predicates("product_name_hash", prefix_boundaries(16, HEX_DIGITS)),
        ),
        schemas.KKT_CATEGORIES: scan_jdbc_categories(spark, url, properties),
        schemas.KKT_INFO: scan_jdbc_registers(spark, url, properties),
        schemas.KKT_ACTIVITY: scan_jdbc_activity(spark, url, properties),
    }
    return snapshot_tables(spark, tables, path)


def read_snapshot_lines(spark: SparkSession, path: str) -> DataFrame:
    """Receipt lines of a snapshot; a filter on ``receipt_date`` prunes day folders."""
    df = spark.read.parquet(f"{path.rstrip('/')}/{schemas.RECEIPT_LINES}")
    return df.select(*[F.col(c) for c in schemas.LINE_COLUMNS])
