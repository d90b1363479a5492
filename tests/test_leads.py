import pytest
from pyspark.sql import functions as F
from ledgerflow.plans import lead_kpis as kpi

from .compare import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_kpi_edge_cases(spark):
    import datetime as dt

    # Made-up lead events and one person for the test.
    t = dt.datetime(2024, 1, 3, 10)
    leads_df = spark.createDataFrame(
        [(1, 7, "OPEN", t, "c"), (2, 7, "LOST", t, "c"), (3, 7, None, t, "c"), (None, 8, "OPEN", t, "d")],
        "lead_id bigint, person_id bigint, status string, kafka_created timestamp_ntz, acquisitionId string",
    )
    persons = spark.createDataFrame([(7, "s", "DE", "n", "a", "g", "l")], "person_id bigint, sourceId string, country string, nationality string, ageGroup string, gender string, locale string")
    out = kpi.lead_kpis(leads_df, persons).where(F.col("periodType") == "year-week")
    got = {(r.acquisitionId, r.kpiName): r.kpi_value for r in out.collect()}
    assert got == {
        ("c", "count_leads_generated"): "3",
        ("c", "count_leads_open"): "1",
        ("c", "count_unknown"): "1",
        ("d", "count_leads_generated"): "0",
        ("d", "count_leads_open"): "0",
    }
    assert {r.date for r in out.collect()} == {dt.date(2024, 1, 1)}


def test_declared_schema_is_enforced(spark, tmp_path):
    from ledgerflow.sources.tables import read_named

    folder = tmp_path / "tables"
    spark.createDataFrame([(1, "x")], "lead_id bigint, status string").write.parquet(str(folder / "fact_leads.parquet"))
    with pytest.raises(ValueError, match="person_id: missing"):
        read_named(spark, str(folder), "fact_leads")


def test_shuffled_dimension_join_equals_broadcast(spark, odd):
    from ledgerflow.operators.relational import join_dimension
    from ledgerflow.sources.tables import read_named

    from .compare import rows_of_spark

    leads_df = read_named(spark, odd, "fact_leads")
    persons = read_named(spark, odd, "dim_persons")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = join_dimension(leads_df, persons, "person_id")
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        got = rows_of_spark(shuffled)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Both the key and the spread column are join keys, so NULL keys spread over partitions.
    assert "SortMergeJoin [person_id" in plan and "__null_key_spread" in plan.split("SortMergeJoin")[1].split("\n")[0]
    assert got == rows_of_spark(join_dimension(leads_df, persons, "person_id"), shuffled.columns)
