"""Text, time and JSON column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A change-log time: 'yyyy-MM-dd HH:mm:ss', optional fraction, 'T' allowed for the space,
# optional trailing 'Z'. Anything else is not a time.
CHANGE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"

_EPOCH = dt.datetime(1970, 1, 1)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The years 1 to 9999 in epoch milliseconds.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def ts_lit(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock time, whatever the session
    or machine time zone (built from text, never through an instant)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_change_time(c: str | Column) -> Column:
    """Parse change-log time text into ``timestamp_ntz``; malformed, empty or null text gives
    null. The zone marker is dropped, so the result does not depend on the session zone."""
    text = col_(c)
    cleaned = F.regexp_replace(F.regexp_replace(text, "Z$", ""), "T", " ")
    return F.when(text.rlike(CHANGE_TIME_PATTERN), cleaned.try_cast("timestamp_ntz"))


def normalize_name(c: str | Column) -> Column:
    """Attribute name as a column name: '-' becomes '__', '.' and ' ' become '_', lower case."""
    return F.lower(F.translate(F.replace(col_(c), F.lit("-"), F.lit("__")), ". ", "__"))


def epoch_millis_to_timestamp(c: str | Column) -> Column:
    """Epoch milliseconds (a number, or text holding an integer) to ``timestamp_ntz``,
    keeping the milliseconds. Text that is not an integer, or lies outside the years 1 to 9999,
    gives null.

    Adding an interval to the epoch keeps the arithmetic zone-free."""
    text = col_(c).cast("string")
    number = F.when(F.trim(text).rlike(r"^-?\d+$"), F.trim(text).try_cast("decimal(20,0)"))
    millis = F.when(number.between(FIRST_MILLIS, LAST_MILLIS), number)
    seconds = (millis / F.lit(1000)).cast("decimal(18,3)")
    return ts_lit(_EPOCH) + F.make_dt_interval(secs=seconds)


def fill_not_applicable(c: str | Column, label: str = "not applicable") -> Column:
    """An empty or missing pivot cell becomes ``label``."""
    cell = col_(c)
    return F.coalesce(F.nullif(cell, F.lit("")), F.lit(label))


def split_zip(df: DataFrame, first: str, second: str, names: tuple[str, str] = ("first", "second")) -> DataFrame:
    """Split two comma-separated text columns, trim the items and pair them by position, one
    output row per pair; the shorter list is padded with NULL."""
    a = F.transform(F.split(F.col(first), ","), lambda x: F.trim(x))
    b = F.transform(F.split(F.col(second), ","), lambda x: F.trim(x))
    zipped = F.arrays_zip(a.alias(names[0]), b.alias(names[1]))
    return df.select(*[c for c in df.columns if c not in (first, second)], F.inline(zipped))


def string_agg(values: str | Column, sep: str = "", distinct: bool = False) -> Column:
    """Aggregate text values of a group joined by ``sep`` in sorted order; with ``distinct``
    each value appears once. NULLs are skipped; an all-NULL group gives ''."""
    v = col_(values)
    items = F.collect_set(v) if distinct else F.collect_list(v)
    return F.concat_ws(sep, F.array_sort(items))
