"""Lead KPI table: six lead counts per week and month, per campaign and person attributes.

The KPI table is long: one row per KPI, period and dimension tuple, with the count as text.
Rather than one join-filter-count branch per KPI and period, every lead row is joined to its
person once, fanned out to the (period, KPI) pairs it belongs to, and counted in a single
aggregation with map-side partial counts, so the whole table costs one shuffle. Coarser
aggregation levels are summed from those counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import ts_lit
from ..functions.dates import truncate_period
from ..operators.relational import join_dimension
from ..sources.schemas import LEAD_DIMENSIONS, PERSON_ATTRIBUTES
from ..sources.sinks import overwrite_partitions

# KPI names, in table order, with the exact status each counts. "count_leads_generated" counts
# every event; "count_unknown" counts events whose status is present but none of the four.
GENERATED_KPI = "count_leads_generated"
UNKNOWN_KPI = "count_unknown"
STATUS_KPIS = {
    "OPEN": "count_leads_open",
    "CONTACTED": "count_leads_contacted",
    "QUALIFIED": "count_leads_qualified",
    "UNQUALIFIED": "count_leads_unqualified",
}
KPI_NAMES = [GENERATED_KPI, *STATUS_KPIS.values(), UNKNOWN_KPI]

# Period types and the unit their dates are truncated to (weeks start on Monday).
PERIODS = {"year-week": "week", "year-month": "month"}

# Name of the single aggregation level of the KPI table: the grain it is keyed by.
FULL_LEVEL = (
    "kpiName, aggregationLevel, periodType, date, acquisitionId, sourceId, country, nationality, "
    "ageGroup, gender, locale"
)

KPI_COLUMNS = ["kpiName", "kpi_value", "aggregationLevel", "periodType", "date", *LEAD_DIMENSIONS]


def status_kpi(status: Column) -> Column:
    """The status KPI an event counts towards, or NULL for a NULL status. Matching is exact:
    case and surrounding spaces matter."""
    expr = F.when(status.isNull(), F.lit(None).cast("string"))
    for value, kpi in STATUS_KPIS.items():
        expr = expr.when(status == F.lit(value), F.lit(kpi))
    return expr.otherwise(F.lit(UNKNOWN_KPI))


def enrich_leads(leads: DataFrame, persons: DataFrame) -> DataFrame:
    """Every lead event with its person's attributes; unknown persons give NULL attributes and
    a person id listed twice multiplies its events."""
    dim = persons.select("person_id", *PERSON_ATTRIBUTES)
    joined = join_dimension(leads, dim, "person_id")
    return joined.select(*leads.columns, *PERSON_ATTRIBUTES)


def kpi_rows(
    enriched: DataFrame,
    levels: Mapping[str, Sequence[str]] | None = None,
    periods: Mapping[str, str] = PERIODS,
) -> DataFrame:
    """Count the KPIs of enriched lead events at each aggregation level.

    ``levels`` maps a level name to the dimensions it groups by; dimensions outside a level
    are NULL in its rows. The default is the single full level over all seven dimensions.
    A KPI whose filter keeps no row of a group has no row; a group whose ids are all NULL
    gives '0'.
    """
    levels = dict(levels) if levels is not None else {FULL_LEVEL: LEAD_DIMENSIONS}
    for name, dims in levels.items():
        unknown = set(dims) - set(LEAD_DIMENSIONS)
        if unknown:
            raise ValueError(f"level {name!r} names unknown dimensions {sorted(unknown)}")

    period_fan = F.array(
        *[
            F.struct(F.lit(ptype).alias("periodType"), truncate_period("kafka_created", unit).alias("date"))
            for ptype, unit in periods.items()
        ]
    )
    kpi_fan = F.filter(F.array(F.lit(GENERATED_KPI), status_kpi(F.col("status"))), lambda k: k.isNotNull())
    level_fan = F.array(
        *[
            F.struct(
                F.lit(name).alias("aggregationLevel"),
                *[(F.col(d) if d in dims else F.lit(None).cast("string")).alias(d) for d in LEAD_DIMENSIONS],
            )
            for name, dims in levels.items()
        ]
    )
    # One generator per projection: periods, then KPIs.
    by_period = enriched.select("lead_id", "status", *LEAD_DIMENSIONS, F.inline(period_fan))
    by_kpi = by_period.select(
        "lead_id", "periodType", "date", *LEAD_DIMENSIONS, F.explode(kpi_fan).alias("kpiName")
    )
    keys = ["kpiName", "periodType", "date"]
    counted = by_kpi.groupBy(*keys, *LEAD_DIMENSIONS).agg(F.count("lead_id").alias("n"))
    if len(levels) == 1 and list(levels.values())[0] == LEAD_DIMENSIONS:
        counted = counted.withColumn("aggregationLevel", F.lit(next(iter(levels))))
    else:  # the other levels are sums over the full counts, not over the events
        fanned = counted.select("n", *keys, F.inline(level_fan))
        counted = fanned.groupBy(*keys, "aggregationLevel", *LEAD_DIMENSIONS).agg(F.sum("n").alias("n"))
    return counted.select(
        "kpiName", F.col("n").cast("string").alias("kpi_value"), "aggregationLevel", "periodType", "date",
        *LEAD_DIMENSIONS,
    )


def lead_kpis(leads: DataFrame, persons: DataFrame, levels: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """The lead KPI table (12 columns) from lead events and the person dimension."""
    return kpi_rows(enrich_leads(leads, persons), levels)


def kpis_wide(kpis: DataFrame) -> DataFrame:
    """One row per period and dimension tuple with one numeric column per KPI; a KPI without
    a row stays NULL, so a missing KPI and a count of 0 remain distinct."""
    keys = ["periodType", "date", *LEAD_DIMENSIONS]
    cells = [
        F.max(F.when(F.col("kpiName") == F.lit(k), F.col("kpi_value").cast("bigint"))).alias(k) for k in KPI_NAMES
    ]
    return kpis.groupBy(*keys).agg(*cells)


# The KPI table is stored partitioned by period type and period date, so a refresh can
# replace just the periods it recomputes.
KPI_PARTITIONS = ["periodType", "date"]


def kpi_table_schema() -> T.StructType:
    """The stored KPI table: partition columns (period type, date) last."""
    return T.StructType(
        [
            T.StructField("kpiName", T.StringType()),
            T.StructField("kpi_value", T.StringType()),
            T.StructField("aggregationLevel", T.StringType()),
            *[T.StructField(d, T.StringType()) for d in LEAD_DIMENSIONS],
            T.StructField("periodType", T.StringType()),
            T.StructField("date", T.DateType()),
        ]
    )


def read_kpi_table(spark, path: str) -> DataFrame:
    return spark.read.schema(kpi_table_schema()).parquet(path).select(*KPI_COLUMNS)


def write_kpi_partitions(kpis: DataFrame, path: str) -> None:
    """Write KPI rows, replacing exactly the (period type, date) partitions they cover."""
    overwrite_partitions(kpis.select(*kpi_table_schema().fieldNames()), path, KPI_PARTITIONS)


def touched_periods(batch: DataFrame, periods: Mapping[str, str] = PERIODS) -> list[tuple[str, dt.date | None]]:
    """(period type, period date) pairs that events of ``batch`` fall in (bounded by the
    calendar: two periods per week and month touched)."""
    fan = F.array(
        *[F.struct(F.lit(p).alias("periodType"), truncate_period("kafka_created", u).alias("date")) for p, u in periods.items()]
    )
    rows = batch.select(F.inline(fan)).distinct().collect()
    return sorted(((r.periodType, r.date) for r in rows), key=lambda t: (t[0], t[1] or dt.date.min))


def refresh_periods(leads: DataFrame, persons: DataFrame, batch: DataFrame, path: str) -> list[tuple]:
    """Recompute the KPI periods that ``batch`` touches from ``leads`` (all events, the batch
    included) and replace just those partitions of the KPI table at ``path``. Untouched
    periods are not rewritten; running it again with the same batch changes nothing.
    Returns the refreshed periods."""
    touched = touched_periods(batch)
    if not touched:
        return []
    dated = [d for _, d in touched if d is not None]
    relevant = leads
    if dated and all(d is not None for _, d in touched):
        # Every touched period starts on or after the earliest touched date: prune the scan.
        relevant = leads.where(F.col("kafka_created") >= ts_lit(dt.datetime.combine(min(dated), dt.time())))
    keys = F.struct(F.col("periodType"), F.col("date"))
    wanted = F.array(*[F.struct(F.lit(p).alias("periodType"), F.lit(d).cast("date").alias("date")) for p, d in touched])
    fresh = lead_kpis(relevant, persons).where(F.array_contains(wanted, keys))
    write_kpi_partitions(fresh, path)
    return touched


def period_totals(kpi_table: DataFrame) -> DataFrame:
    """Per period of a KPI table: generated leads and the share of each status among them (NULL
    where none was generated)."""

    def total(name: str) -> Column:
        value = F.when(F.col("kpiName") == name, F.col("kpi_value").cast("bigint"))
        return F.coalesce(F.sum(value), F.lit(0))

    generated = total("count_leads_generated")
    shares = {
        "share_open": "count_leads_open",
        "share_contacted": "count_leads_contacted",
        "share_qualified": "count_leads_qualified",
        "share_unqualified": "count_leads_unqualified",
        "share_unknown": "count_unknown",
    }
    return kpi_table.groupBy("periodType", "date").agg(
        generated.alias("leads_generated"),
        *[F.when(generated != 0, total(name) / generated).alias(share) for share, name in shares.items()],
    )
