"""Change-log history: newest change per group and validity dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import stage


def latest_per_group(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Rows whose ``ts`` equals the greatest ``ts`` of their ``keys`` group; ties (repeated
    rows included) all stay, rows with a NULL key or time are dropped.

    Written as a grouped maximum plus a semi join on (keys, ts) rather than a window: the
    maximum combines map-side, and the join spreads a hot group over its distinct times
    instead of sorting the whole group in one task.
    """
    valid = df.where(F.col(ts).isNotNull())
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    maxima = valid.groupBy(*keys).agg(F.max(ts).alias(ts))
    return valid.join(maxima, on=[*keys, ts], how="left_semi").select(*df.columns)


def validity_dates(
    df: DataFrame,
    start: str,
    tiebreak: Sequence[str],
    by: Sequence[str] = (),
    end: str = "date_end",
    next_dates: DataFrame | None = None,
) -> DataFrame:
    """Add ``end``: the ``start`` of the next row when rows are ordered by
    (``by``, ``start``, ``tiebreak``), NULL for the last row (of each ``by`` group, or of the
    whole table when ``by`` is empty).

    Within one start date every row but the last gets its own date, and the last row gets the
    next distinct date. So instead of one sorted window over all rows (a single partition
    when ``by`` is empty), the next date is computed on the small table of distinct
    (``by``, ``start``) values and joined back; only the copies of each group's last message
    are ranked, to give the next date to exactly one of them.

    ``next_dates`` (``start``, ``__next``), for the whole-table order only, supplies each
    date's successor when ``df`` holds just some dates of a larger table.
    """
    keys = [*by, start]
    order_key = F.struct(*[F.col(c) for c in tiebreak])
    per_date = df.groupBy(*keys).agg(F.max(order_key).alias("__last"))
    date_order = Window.partitionBy(*by).orderBy(start) if by else Window.orderBy(start)
    # Staged once: both the rows that keep their own date and the last rows read it.
    if next_dates is not None and not by:
        per_date = per_date.join(next_dates, start, "left")
    else:
        per_date = per_date.withColumn("__next", F.lead(start).over(date_order))
    per_date = stage(per_date, "validity-per-date")
    if not by:
        # One row per distinct date: bounded by the calendar, safe to broadcast.
        per_date = F.broadcast(per_date)
    joined = df.join(per_date, on=keys, how="inner")
    is_last = order_key == F.col("__last")
    others = joined.where(~is_last).withColumn(end, F.col(start))
    copies = Window.partitionBy(*keys).orderBy(*tiebreak)
    lasts = joined.where(is_last).withColumn(
        end, F.when(F.row_number().over(copies) == 1, F.col("__next")).otherwise(F.col(start))
    )
    return others.unionByName(lasts).select(*df.columns, end)
