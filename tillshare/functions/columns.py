"""Column expressions: rounding, shares, hash and region checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact sums of decimal(18,2) amounts are decimal(28,2); rounding them gives decimal(29,2).
EXACT_SUM = T.DecimalType(28, 2)


def rounded_total(amount: Column) -> Column:
    """Sum of amounts rounded half away from zero to two places; NULL when all are NULL."""
    return F.round(F.sum(amount), 2)


def rounded_from_partials(partial: Column) -> Column:
    """Like :func:`rounded_total` for partial sums: re-summed, narrowed back, then rounded.

    Summing partial sums of decimal(28,2) widens to decimal(38,2); casting back gives the
    type a single sum would have had, so the rounded total is decimal(29,2) either way.
    """
    return F.round(F.sum(partial).cast(EXACT_SUM), 2)


def share(total: Column, group_total: Column) -> Column:
    """``total / group_total`` rounded to two places; NULL when the divisor is zero or NULL."""
    return F.round(F.try_divide(total, group_total), 2)


def is_valid_hash(col: Column) -> Column:
    """True for exactly 32 lower-case hexadecimal characters."""
    return col.rlike(r"^[0-9a-f]{32}\z")


# The Unicode White_Space characters, as a regular-expression class both Java and RE2 read.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def region_normal_form(col: Column) -> Column:
    """Trim surrounding white space, lower-case, and write the letter yo as ye."""
    trimmed = F.regexp_replace(col, rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z", "")
    return F.translate(F.lower(trimmed), "ё", "е")


def day_start_micros(day: Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC of a date, independent of the session zone."""
    return F.unix_date(day).cast("long") * F.lit(86_400_000_000)
