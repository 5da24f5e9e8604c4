"""Column names and Spark types of the five inputs and of the report.

Every type assumption lives here.  ``conform`` selects the needed columns by name and casts
only the columns whose stored type differs, so a scan of correctly typed Parquet keeps its
pushed filters and pruned read schema untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECEIPT_LINES = "receipt_lines"
PRODUCT_BRANDS = "product_brands"
KKT_CATEGORIES = "kkt_categories"
KKT_INFO = "kkt_info"
KKT_ACTIVITY = "kkt_activity"

AMOUNT = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    RECEIPT_LINES: T.StructType(
        [
            T.StructField("kkt_number", T.StringType()),
            T.StructField("fiscal_doc_number", T.LongType()),
            T.StructField("receipt_date", T.DateType()),
            T.StructField("product_name_hash", T.StringType()),
            T.StructField("total_sum", AMOUNT),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
    PRODUCT_BRANDS: T.StructType(
        [
            T.StructField("product_name_hash", T.StringType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("brand", T.StringType()),
        ]
    ),
    KKT_CATEGORIES: T.StructType(
        [
            T.StructField("kkt_number", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("version", T.LongType()),
        ]
    ),
    KKT_INFO: T.StructType(
        [
            T.StructField("kkt_number", T.StringType()),
            T.StructField("org_inn", T.StringType()),
            T.StructField("shop_id", T.LongType()),
            T.StructField("region", T.StringType()),
        ]
    ),
    KKT_ACTIVITY: T.StructType(
        [
            T.StructField("kkt_number", T.StringType()),
            T.StructField("receipt_date_min", T.DateType()),
            T.StructField("receipt_date_max", T.DateType()),
        ]
    ),
}

TABLE_NAMES = tuple(SCHEMAS)

LINE_COLUMNS = [f.name for f in SCHEMAS[RECEIPT_LINES].fields]
LINE_IDENTITY = ["kkt_number", "fiscal_doc_number", "receipt_date", "product_name_hash", "total_sum"]

# Grouping keys of the report in their fixed order; brand is always present and always last.
REPORT_KEY_ORDER = ("receipt_date", "region", "channel", "brand")


def conform(df: DataFrame, table: str, keep_amount_type: bool = True) -> DataFrame:
    """Select the columns of ``table`` by name, casting those whose type differs.

    The amount keeps its source type when it is already a decimal (``keep_amount_type``),
    so inputs with more than two decimals are never rounded before summing; amounts stored as
    floating-point numbers become decimals with ten places for the same reason.  Numeric
    strings are cast with ``try_cast`` semantics so a malformed value becomes NULL instead
    of failing the job under ANSI mode.
    """
    schema = SCHEMAS[table]
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    cols = []
    for field in schema.fields:
        have = present[field.name]
        if have == field.dataType or (
            keep_amount_type and field.name == "total_sum" and isinstance(have, T.DecimalType)
        ):
            cols.append(F.col(field.name))
        elif keep_amount_type and field.name == "total_sum" and isinstance(have, T.FractionalType):
            cols.append(F.col(field.name).try_cast(T.DecimalType(28, 10)).alias(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)
