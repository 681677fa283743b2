"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType


def dbl(col) -> Column:
    """Cast to double; ratios are taken in double from exact decimal sums."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(DoubleType())


def dec(col, precision: int, scale: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(DecimalType(precision, scale))


def zero_if_null(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0))


def ratio(numerator, denominator) -> Column:
    """numerator / denominator in double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(dbl(numerator), F.nullif(dbl(denominator), F.lit(0.0)))


def sum_when(cond: Column, value, zero=0) -> Column:
    """Conditional sum that is ``zero`` (not NULL) for a group with no match."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(cond, v)), F.lit(zero))


def add_all(cols) -> Column:
    return reduce(lambda a, b: a + b, cols)


def decimal_columns(df: DataFrame) -> list[str]:
    """Names of all columns of a decimal type, whichever these are."""
    return [field.name for field in df.schema.fields if isinstance(field.dataType, DecimalType)]


def normalize_decimals(df: DataFrame, precision: int = 38, scale: int = 18) -> DataFrame:
    """Every decimal column in one decimal type, NULL as 0."""
    return df.withColumns({name: F.coalesce(dec(name, precision, scale), F.lit(0)).cast(DecimalType(precision, scale)) for name in decimal_columns(df)})


def sum_decimals(df: DataFrame, keys, prefix: str) -> DataFrame:
    """Sum every decimal column per group, under its prefixed name."""
    return normalize_decimals(df.groupBy(*keys).agg(*[F.sum(x).alias(f"{prefix}_{x}") for x in decimal_columns(df) if x not in keys]))


def period_year(col="fisc_per") -> Column:
    """Fiscal year of a ``YYYY0MM`` period."""
    return F.substring(F.col(col), 1, 4).cast("int")


def period_number(col="fisc_per") -> Column:
    return F.substring(F.col(col), 5, 3).cast("int")


def period_first_day(col="fisc_per") -> Column:
    """First calendar day of a monthly period; NULL for year-end periods 013-016."""
    n = period_number(col)
    return F.when(n.between(1, 12), F.make_date(period_year(col), n, F.lit(1)))


def period_last_day(col="fisc_per") -> Column:
    return F.last_day(period_first_day(col))


def null_safe_keys(left, right, keys) -> Column:
    """Join condition on keys where NULL matches NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def clean_invisible(col) -> Column:
    """Remove every U+200B, then leading and trailing spaces (U+0020 only)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(F.regexp_replace(c, "\u200b", ""), F.lit(" "))


def trim_white(col) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")
