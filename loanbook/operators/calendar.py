"""Date windows used by the reports. Bounds are computed once on the driver from
the reporting date, so filters reach the Parquet scan as constant ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def next_month_start(day: dt.date) -> dt.date:
    return (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def month_end(day: dt.date) -> dt.date:
    return next_month_start(day) - dt.timedelta(days=1)


def previous_month_start(day: dt.date) -> dt.date:
    return month_start(month_start(day) - dt.timedelta(days=1))


def month_key(day: dt.date) -> str:
    return day.strftime("%Y-%m")


def between(c: Column, first: dt.date, last: dt.date) -> Column:
    """``first <= c <= last`` on a date column."""
    return (c >= F.lit(first)) & (c <= F.lit(last))


def window_bounds(days: int, as_of) -> tuple[dt.date, dt.date]:
    """``[as_of - days, as_of]``: ``days + 1`` calendar dates."""
    end = as_date(as_of)
    return end - dt.timedelta(days=int(days)), end


def calendar(spark: SparkSession, first: dt.date, last: dt.date, name: str = "date") -> DataFrame:
    """One row per date from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias(name))
