"""Declared schemas of the warehouse tables the jobs read and write.

Reading with a declared schema (instead of inferring one) makes a job fail fast when an
upstream table changes type, and lets Spark prune columns without touching the data.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "SMALLINT": T.ShortType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "BINARY": T.BinaryType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _struct(spec: str) -> T.StructType:
    """Build a schema from ``"name TYPE, ..."`` without needing a session."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, type_name = item.split(None, 1)
        type_name = type_name.strip().upper()
        decimal = re.fullmatch(r"DECIMAL\((\d+),\s*(\d+)\)", type_name)
        dtype = T.DecimalType(int(decimal[1]), int(decimal[2])) if decimal else _SIMPLE_TYPES[type_name]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


# Lead events and the person dimension of the lead KPI model.
FACT_LEADS = _struct(
    "lead_id BIGINT, person_id BIGINT, status STRING, kafka_created TIMESTAMP_NTZ, acquisitionId STRING"
)
LEAD_TOUCHES = _struct(
    "touch_id BIGINT, lead_id BIGINT, touched_at TIMESTAMP_NTZ, channel STRING, inbound BOOLEAN, "
    "answered BOOLEAN, topic STRING, seconds BIGINT"
)
DIM_PERSONS = _struct(
    "person_id BIGINT, sourceId STRING, country STRING, nationality STRING, ageGroup STRING, "
    "gender STRING, locale STRING"
)
# The seven grouping dimensions of the lead KPI table, in output order.
LEAD_DIMENSIONS = ["acquisitionId", "sourceId", "country", "nationality", "ageGroup", "gender", "locale"]
PERSON_ATTRIBUTES = ["sourceId", "country", "nationality", "ageGroup", "gender", "locale"]

# Sales-agent change log landed from a message topic (24 columns, time still text).
RAW_SALES_AGENT = _struct(
    "post_Code STRING, area STRING, source STRING, status STRING, street STRING, sName STRING, "
    "id BIGINT, disId STRING, externalId STRING, humanCode STRING, city STRING, country STRING, "
    "taxId STRING, sourceId STRING, kafka_topic STRING, k_partition INT, kafka_offset BIGINT, "
    "k_timestamp STRING, email STRING, landlineNum STRING, licenseNum STRING, mobileNum STRING, "
    "name STRING, number STRING"
)
AGENT_COLUMNS = RAW_SALES_AGENT.fieldNames()

# Multi-tenant game rounds: registry, stacked sources and the day-partitioned target.
TENANT_SETUPS = _struct(
    "setup SMALLINT, schema_name STRING, brand_name STRING, currency_code STRING, "
    "is_active BOOLEAN, onboarded_on DATE"
)
GAME_ROUNDS = _struct(
    "id BINARY, type STRING, bonus BOOLEAN, round INT, total_bet DECIMAL(38,2), lines SMALLINT, "
    "win DECIMAL(38,2), session_id BINARY, created_at TIMESTAMP_NTZ, setup SMALLINT, tenant_schema STRING"
)
ROUND_TARGET = _struct(
    "id BINARY, type STRING, bonus BOOLEAN, round INT, total_credit DECIMAL(38,2), lines SMALLINT, "
    "debit DECIMAL(38,2), session_id BINARY, created_at TIMESTAMP_NTZ, setup SMALLINT, date DATE, "
    "valid BOOLEAN"
)
ROUND_TARGET_COLUMNS = ROUND_TARGET.fieldNames()
ROUND_LOAD_PLAN = _struct(
    "partition_extension STRING, partition_start DATE, partition_end DATE, setup_list STRING, "
    "setup SMALLINT, start_created_at TIMESTAMP_NTZ, end_created_at TIMESTAMP_NTZ"
)

# Calculation documents (one JSON version per row) and the fixed columns of the wide target.
CALCULATIONS = _struct("json_string STRING")
CALCULATION_KEY_COLUMNS = ["calculation_oid", "created_date", "last_modified_date"]

# Daily overview fact shards stacked, with the shard each row came from.
FACT_OVERVIEW = _struct(
    "site_id BIGINT, game_id BIGINT, player_id BIGINT, country_id BIGINT, currency_id BIGINT, "
    "sessions_date_id BIGINT, rounds_date_id BIGINT, is_cash BOOLEAN, is_demo BOOLEAN, "
    "new_active_players BIGINT, active_players BIGINT, bounce_players BIGINT, played_sessions BIGINT, "
    "bounce_sessions BIGINT, sessions_duration BIGINT, rounds BIGINT, credits DECIMAL(18,2), "
    "debits DECIMAL(18,2), bets DECIMAL(18,2), wins DECIMAL(18,2), ggr DECIMAL(18,2), "
    "credits_eur DECIMAL(18,2), debits_eur DECIMAL(18,2), bets_eur DECIMAL(18,2), wins_eur DECIMAL(18,2), "
    "ggr_eur DECIMAL(18,2), setup SMALLINT, source STRING, shard_date DATE"
)

# Business labels of the overview extract, by source column, in extract order. Local-currency
# amounts carry "Local"; the euro amounts take the bare label. Spaces become underscores.
FACT_OVERVIEW_LABELS = {
    "site_id": "site_id",
    "game_id": "game_id",
    "player_id": "player_id",
    "country_id": "country_id",
    "currency_id": "currency_id",
    "sessions_date_id": "sessions_date_id",
    "rounds_date_id": "rounds_date_id",
    "is_cash": "Is Cash",
    "is_demo": "Is Demo",
    "new_active_players": "New Active Players",
    "active_players": "Active Players",
    "bounce_players": "Bounce Players",
    "played_sessions": "Played Sessions",
    "bounce_sessions": "Bounce Sessions",
    "sessions_duration": "Sessions Duration",
    "rounds": "Rounds Local",
    "credits": "Credits Local",
    "debits": "Debits Local",
    "bets": "Bets Local",
    "wins": "Wins Local",
    "ggr": "GGR Local",
    "credits_eur": "Credits",
    "debits_eur": "Debits",
    "bets_eur": "Bets",
    "wins_eur": "Wins",
    "ggr_eur": "GGR",
    "setup": "Setup",
    "source": "Source",
}
