import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.dates import refresh_months
from ledgerflow.jobs import facts
from ledgerflow.plans import fact_export as fx

from .compare import assert_same_rows, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job, sql",
    [
        (facts.relabel_fact_overview, facts.RELABEL_FACT_OVERVIEW_SQL),
        (facts.export_monthly_facts_auto, facts.EXPORT_MONTHLY_FACTS_AUTO_SQL),
        (facts.export_monthly_facts_range, facts.EXPORT_MONTHLY_FACTS_RANGE_SQL),
        (facts.fact_shard_inventory, facts.FACT_SHARD_INVENTORY_SQL),
        (facts.refresh_month_window, facts.REFRESH_MONTH_WINDOW_SQL),
        (facts.fact_monthly_site_totals, facts.FACT_MONTHLY_SITE_TOTALS_SQL),
    ],
)
def test_fact_jobs_match_reference_sql(spark, sf001, con, job, sql):
    assert_same_rows(job(spark, sf001), con, sql)


def test_refresh_months_rules():
    assert refresh_months("a", as_of=dt.date(2024, 3, 5)) == [
        (dt.date(2024, 2, 1), dt.date(2024, 2, 29)), (dt.date(2024, 3, 1), dt.date(2024, 3, 31))]
    assert refresh_months("a", as_of=dt.date(2024, 3, 6)) == [(dt.date(2024, 3, 1), dt.date(2024, 3, 31))]
    assert refresh_months("m", start=dt.date(2024, 3, 2), end=dt.date(2024, 1, 20)) == []


def test_month_without_shards_keeps_old_extract(spark, tmp_path):
    # Made-up shard rows for the test: one in January, one in February.
    rows = spark.createDataFrame(
        [(dt.date(2024, 1, 5), 10), (dt.date(2024, 2, 7), 20)], "shard_date date, credits int"
    )
    from ledgerflow.sources.schemas import FACT_OVERVIEW

    full = rows.select(
        *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in FACT_OVERVIEW.fields]
    )
    target = str(tmp_path / "extracts")
    months = refresh_months("m", start=dt.date(2024, 1, 1), end=dt.date(2024, 2, 28))
    fx.export_months(full, target, months)
    # A later run over January and March: January has no rows now, March none at all.
    later = full.where(F.col("shard_date") > F.lit(dt.date(2024, 1, 31)))
    fx.export_months(later, target, refresh_months("m", start=dt.date(2024, 1, 1), end=dt.date(2024, 3, 31)))
    stored = spark.read.schema(fx.extract_rows(full, months).schema).parquet(target)
    got = sorted((r.year_month, int(r.Credits_Local)) for r in stored.collect())
    assert got == [("202401", 10), ("202402", 20)]


def test_export_from_shard_folders_equals_stacked_export(spark, sf001, tmp_path):
    from ledgerflow.sources.tables import read_named

    fact = read_named(spark, sf001, "fact_overview").where(
        F.col("shard_date").between(F.lit(dt.date(2024, 2, 1)), F.lit(dt.date(2024, 3, 31)))
    )
    root = tmp_path / "shards"
    for day in sorted({r.shard_date for r in fact.select("shard_date").distinct().collect()}):
        fact.where(F.col("shard_date") == F.lit(day)).drop("shard_date").write.parquet(str(root / f"fact_overview_{day:%Y%m%d}"))
    got = fx.export_shard_folders(spark, str(root), "fact_overview", str(tmp_path / "a"), "m",
                                  start=dt.date(2024, 2, 10), end=dt.date(2024, 3, 5))
    want = fx.export_months(fact, str(tmp_path / "b"), refresh_months("m", start=dt.date(2024, 2, 10), end=dt.date(2024, 3, 5)))
    from .compare import rows_of_spark

    assert rows_of_spark(got) == rows_of_spark(want, got.columns)
    assert fx.export_shard_folders(spark, str(root), "fact_overview", str(tmp_path / "c"), "m",
                                   start=dt.date(2024, 5, 1), end=dt.date(2024, 5, 2)) is None


def test_reconcile_finds_changed_and_missing_extracts(spark, sf001, tmp_path):
    from ledgerflow.sources.tables import read_named

    fact = read_named(spark, sf001, "fact_overview")
    extracts = fx.export_months(fact, str(tmp_path / "x"), refresh_months("m", start=dt.date(2024, 1, 1), end=dt.date(2024, 12, 31)))
    months = [r.year_month for r in fx.reconcile_extracts(fact, extracts).orderBy("year_month").collect()]
    assert months
    changed = extracts.withColumn("Bets", F.when(F.col("year_month") == months[0], F.col("Bets") + 1).otherwise(F.col("Bets")))
    for wrong in (changed, extracts.where(F.col("year_month") != months[-1])):
        with pytest.raises(ValueError, match="differ"):
            fx.reconcile_extracts(fact, wrong)
    with pytest.raises(ValueError, match="differ"):  # an extract whose shards are gone
        fx.reconcile_extracts(fact.where(F.date_format("shard_date", "yyyyMM") != months[0]), extracts)
