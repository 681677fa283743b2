"""The fiscal calendar: which period holds a date, and what a blank period bound means."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fiscal_calendar(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """(fisc_per, first_day, last_day) of every monthly period of these years."""
    months = F.sequence(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), F.make_date(F.lit(last_year), F.lit(12), F.lit(1)), F.expr("interval 1 month"))
    days = spark.range(1).select(F.explode(months).alias("first_day"))
    return days.select(F.concat(F.date_format("first_day", "yyyy"), F.lit("0"), F.date_format("first_day", "MM")).alias("fisc_per"),
                       "first_day", F.last_day("first_day").alias("last_day"))


def with_period_of(df: DataFrame, date_col: str, calendar: DataFrame, name: str = "date_period") -> DataFrame:
    """Add the period whose days hold ``date_col``; NULL outside the calendar.

    The month's first day serves as hash key, so rows are not compared with every interval.
    """
    own = calendar.select(F.col("fisc_per").alias(name), F.col("first_day").alias("_first"), F.col("last_day").alias("_last"))
    day = F.to_date(date_col)
    return df.join(F.broadcast(own), (F.trunc(day, "month") == F.col("_first")) & (day <= F.col("_last")), "left").drop("_first", "_last")


def resolve_range(spark: SparkSession, start: str | None = None, end: str | None = None,
                  as_of: datetime.date | str | None = None) -> tuple[str | None, str | None]:
    """Replace a blank bound by the period that holds ``as_of``, today if not given; None stays an open bound."""
    if "" not in (start and start.strip(), end and end.strip()):
        return start, end
    day = as_of or datetime.date.today()
    day = day if isinstance(day, datetime.date) else datetime.date.fromisoformat(day[:10])
    held = fiscal_calendar(spark, day.year, day.year).where(F.lit(day).between(F.col("first_day"), F.col("last_day"))).first()["fisc_per"]
    return tuple(held if bound is not None and not bound.strip() else bound for bound in (start, end))
