"""Date keys, period starts, spines and refresh windows.

Windows that depend only on parameters (a handful of dates) are computed on the driver as
Python dates and enter plans as literals, which lets Spark fold them and prune partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import col_

# Day 0 of spreadsheet-style date serial numbers.
DATE_SERIAL_EPOCH = dt.date(1899, 12, 30)
# Last instant of a day as the round load writes it: 23:59:59.999.
END_OF_DAY = dt.timedelta(days=1) - dt.timedelta(milliseconds=1)


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def truncate_period(c: str | Column, unit: str) -> Column:
    """Start of the day, week (Monday) or month of a timestamp or date, as a date."""
    d = F.to_date(col_(c))
    if unit == "day":
        return d
    if unit in ("week", "month"):
        return F.trunc(d, unit)
    raise ValueError(f"unknown period unit {unit!r}")


def yyyymmdd(c: str | Column) -> Column:
    return F.date_format(col_(c), "yyyyMMdd")


def yyyymm(c: str | Column) -> Column:
    return F.date_format(col_(c), "yyyyMM")


def date_keys(c: str | Column, prefix: str = "") -> list[Column]:
    """Year, month, day, zero-padded ``yyyyMMdd`` and ``yyyyMM`` keys and ISO text of a date."""
    d = F.to_date(col_(c))
    return [
        F.year(d).alias(f"{prefix}year"),
        F.month(d).alias(f"{prefix}month"),
        F.dayofmonth(d).alias(f"{prefix}day"),
        yyyymmdd(d).alias(f"{prefix}yyyymmdd"),
        yyyymm(d).alias(f"{prefix}yyyymm"),
        F.date_format(d, "yyyy-MM-dd").alias(f"{prefix}iso"),
    ]


def month_bounds(c: str | Column) -> tuple[Column, Column]:
    """First and last day of the month of a date."""
    d = F.to_date(col_(c))
    return F.trunc(d, "month"), F.last_day(d)


def date_from_yyyymmdd(c: str | Column) -> Column:
    """``yyyyMMdd`` text or number to a date; other values give null."""
    text = col_(c).cast("string")
    return F.when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "yyyyMMdd"))


def date_serial(c: str | Column) -> Column:
    """Date to its serial day number (day 0 is 1899-12-30)."""
    return F.datediff(col_(c), F.lit(DATE_SERIAL_EPOCH))


def date_from_serial(c: str | Column) -> Column:
    return F.date_add(F.lit(DATE_SERIAL_EPOCH), col_(c).cast("int"))


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def month_end(d: dt.date) -> dt.date:
    nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every day from ``start`` to ``end``, both included; empty when start is after end."""
    if start > end:
        return []
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def months_between(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """(first day, last day) of every month touched by [start, end]; empty when reversed."""
    if start > end:
        return []
    out, m = [], month_start(start)
    while m <= end:
        out.append((m, month_end(m)))
        m = month_end(m) + dt.timedelta(days=1)
    return out


def refresh_months(
    mode: str,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    as_of: str | dt.date | None = None,
    lookback_days: int = 5,
) -> list[tuple[dt.date, dt.date]]:
    """Months an export run rebuilds.

    Automatic mode ('a') covers the month of ``as_of - lookback_days`` through the month of
    ``as_of`` (so early in a month the previous month is rebuilt too). Any other mode covers the
    month of ``start`` through the month of ``end``; a reversed range covers nothing.
    """
    if mode == "a":
        today = as_date(as_of) if as_of is not None else dt.date.today()
        return months_between(month_start(today - dt.timedelta(days=lookback_days)), today)
    return months_between(month_start(as_date(start)), month_end(as_date(end)))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per day of [start, end] built by Spark; no rows when start is after end."""
    return (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))
        .where(F.lit(start <= end))
    )


def month_spine(bounds: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """One row per month touched by each (start, end) row, with its first and last day.
    Reversed bounds give no rows."""
    first = F.trunc(F.col(start_col), "month")
    last = F.trunc(F.col(end_col), "month")
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    return (
        bounds.where(F.col(start_col) <= F.col(end_col))
        .withColumn("month_start", F.explode(months))
        .withColumn("month_end", F.last_day("month_start"))
    )
