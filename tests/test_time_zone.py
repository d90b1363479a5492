"""Results must not depend on the session time zone: all times are zone-free."""

import pytest

from ledgerflow.jobs import agents, calculations, rounds

from .compare import assert_same_rows, duck


@pytest.fixture
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "job, sql",
    [
        (agents.agent_history, agents.AGENT_HISTORY_SQL),
        (rounds.load_rounds_auto, rounds.LOAD_ROUNDS_AUTO_SQL),
        (calculations.calculation_high_water_mark, calculations.CALCULATION_HIGH_WATER_MARK_SQL),
    ],
)
def test_jobs_ignore_session_time_zone(spark, sf001, far_zone, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_parsed_document_times_ignore_session_time_zone(spark, far_zone):
    import datetime as dt

    from ledgerflow.plans import calculation_inputs as ci

    docs = spark.createDataFrame([('{"_id":{"$oid":"u"},"last_modified_date":{"$date":1704153600123}}',)], "json_string string")
    row = ci.parse_documents(docs).first()
    assert row.last_modified_date == dt.datetime(2024, 1, 2, 0, 0, 0, 123000)
