"""Sales-agent history jobs over ``raw_sales_agent`` (the landed change log)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import months_between
from ..operators.relational import newest_per_key, repeated_keys
from ..plans import agent_history as ah
from ..plans.agent_headcount import monthly_headcount
from ..plans.agent_identity import identity_groups, master_records
from ..session import run_folder
from ..sources.sinks import write_full_refresh
from ..sources.tables import read_named


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "raw_sales_agent")


def agent_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily history with validity dates across the whole table, written as a full refresh
    partitioned by start day (the layout later upserts rewrite day by day)."""
    target = f"{run_folder(spark, 'agent_history')}/history"
    return ah.write_history(ah.agent_history(_raw(spark, tables_dir)), target)


def agent_history_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily history whose validity dates follow each agent's own changes."""
    target = f"{run_folder(spark, 'agent_history_by_agent')}/history"
    return ah.write_history(ah.agent_history(_raw(spark, tables_dir), per_agent=True), target)


def agent_latest_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agent's newest change per topic partition and day, ties kept."""
    return ah.latest_per_day(_raw(spark, tables_dir))


def agent_current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single newest change per agent."""
    parsed = ah.parse_agent_log(_raw(spark, tables_dir)).where(
        F.col("id").isNotNull() & F.col("k_timestamp").isNotNull()
    )
    return newest_per_key(parsed, ["id"], ["k_timestamp", "k_partition", "kafka_offset", "kafka_topic"])


def agent_changelog_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the change log: accepted messages to the landing table, the rest to quarantine
    with a reason. Returns both, as stored."""
    folder = run_folder(spark, "agent_changelog_ingest")
    checked = ah.ingest_changelog(_raw(spark, tables_dir))
    accepted = write_full_refresh(checked.where(F.col("reject_reason").isNull()), f"{folder}/landing")
    rejected = write_full_refresh(checked.where(F.col("reject_reason").isNotNull()), f"{folder}/quarantine")
    return accepted.unionByName(rejected)


def agent_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once, and whether their copies differ."""
    dup = repeated_keys(_raw(spark, tables_dir), ah.MESSAGE_KEY)
    return dup.select(*ah.MESSAGE_KEY, "copies", (F.col("versions") > 1).alias("differing"))


def agent_partition_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents whose changes span several topic partitions."""
    raw = _raw(spark, tables_dir).where(F.col("id").isNotNull())
    return (
        raw.groupBy("id")
        .agg(
            F.count_distinct("k_partition").alias("partitions"),
            F.count_distinct(F.struct(*ah.MESSAGE_KEY)).alias("messages"),
        )
        .where(F.col("partitions") >= 2)
    )


def agent_history_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the history's declared unique key (id, date_start, date_end)."""
    history = ah.agent_history(_raw(spark, tables_dir))
    return (
        history.groupBy("id", "date_start", "date_end")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
    )


# Reference SQL (DuckDB): change-log time parsing shared by the agent queries below.
_PARSED_AGENTS_SQL = r"""
parsed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(k_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
         THEN TRY_CAST(replace(replace(k_timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS k_timestamp)
  FROM raw_sales_agent
)"""

# Reference SQL (DuckDB): newest change per agent, partition and day, as a maximum joined back.
AGENT_LATEST_PER_DAY_SQL = f"""
WITH {_PARSED_AGENTS_SQL},
dated AS (SELECT *, CAST(k_timestamp AS DATE) AS date_start FROM parsed),
maxima AS (SELECT id, k_partition, date_start, max(k_timestamp) AS k_timestamp FROM dated GROUP BY ALL)
SELECT d.* FROM dated d JOIN maxima m
  ON d.id = m.id AND d.k_partition = m.k_partition AND d.date_start = m.date_start AND d.k_timestamp = m.k_timestamp
"""

# Reference SQL (DuckDB): the daily history with one global lead over the ordered rows.
AGENT_HISTORY_SQL = f"""
WITH latest AS ({AGENT_LATEST_PER_DAY_SQL})
SELECT *, lead(date_start) OVER (ORDER BY date_start, id, k_partition, kafka_offset, kafka_topic) AS date_end
FROM latest
"""

# Reference SQL (DuckDB): the daily history with a lead per agent.
AGENT_HISTORY_BY_AGENT_SQL = f"""
WITH latest AS ({AGENT_LATEST_PER_DAY_SQL})
SELECT *, lead(date_start) OVER (PARTITION BY id ORDER BY date_start, k_partition, kafka_offset, kafka_topic) AS date_end
FROM latest
"""

# Reference SQL (DuckDB): newest change per agent.
AGENT_CURRENT_SNAPSHOT_SQL = f"""
WITH {_PARSED_AGENTS_SQL}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY k_timestamp DESC, k_partition DESC,
                               kafka_offset DESC, kafka_topic DESC) AS rn
  FROM parsed WHERE id IS NOT NULL AND k_timestamp IS NOT NULL
) WHERE rn = 1
"""

# Reference SQL (DuckDB): one row per message with its rejection reason.
AGENT_CHANGELOG_INGEST_SQL = f"""
WITH {_PARSED_AGENTS_SQL}
SELECT DISTINCT *, CASE WHEN id IS NULL THEN 'missing_id' WHEN k_timestamp IS NULL THEN 'bad_timestamp' END AS reject_reason
FROM parsed
"""

# Reference SQL (DuckDB): redelivered messages.
AGENT_REDELIVERED_MESSAGES_SQL = """
SELECT kafka_topic, k_partition, kafka_offset, count(*) AS copies,
       count(DISTINCT raw_sales_agent) > 1 AS differing
FROM raw_sales_agent GROUP BY ALL HAVING count(*) >= 2
"""

# Reference SQL (DuckDB): agents spread over several partitions.
AGENT_PARTITION_SPREAD_SQL = """
SELECT id, count(DISTINCT k_partition) AS partitions,
       count(DISTINCT (kafka_topic, k_partition, kafka_offset)) AS messages
FROM raw_sales_agent WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT k_partition) >= 2
"""

# Reference SQL (DuckDB): repeated (id, date_start, date_end) in the history.
AGENT_HISTORY_KEY_CHECK_SQL = f"""
WITH h AS ({AGENT_HISTORY_SQL})
SELECT id, date_start, date_end, count(*) AS rows FROM h GROUP BY ALL HAVING count(*) >= 2
"""


MONTH_ENDS = [last for _, last in months_between(dt.date(2024, 1, 1), dt.date(2024, 6, 30))]


def agent_monthly_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents by country, area and status at each month end of the first half of 2024."""
    return monthly_headcount(_raw(spark, tables_dir), MONTH_ENDS)


AGENT_MONTHLY_HEADCOUNT_SQL = """
WITH log AS (
  SELECT *, CASE WHEN regexp_full_match(k_timestamp, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?Z?')
    THEN try_cast(replace(rtrim(k_timestamp, 'Z'), 'T', ' ') AS TIMESTAMP) END AS ts
  FROM raw_sales_agent WHERE id IS NOT NULL
),
ends AS (SELECT CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
  FROM range(TIMESTAMP '2023-12-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH) r(m)),
states AS (
  SELECT month_end, id, country, area, status FROM ends JOIN log ON ts < month_end + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY month_end, id ORDER BY ts DESC, k_partition DESC, kafka_offset DESC, kafka_topic DESC) = 1
)
SELECT s.month_end, s.country, s.area, s.status, count(*) AS agents,
  count(*) FILTER (p.id IS NULL OR (s.country, s.area, s.status) IS DISTINCT FROM (p.country, p.area, p.status)) AS arrived
FROM states s LEFT JOIN states p ON p.id = s.id AND p.month_end = last_day(s.month_end - INTERVAL 1 MONTH)
WHERE s.month_end >= DATE '2024-01-31' GROUP BY 1, 2, 3, 4
"""


def agent_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents that share a tax id, licence, e-mail address or phone number, directly or through others."""
    return identity_groups(_raw(spark, tables_dir))


def agent_master_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per identity group, with the newest known value of every field."""
    log = _raw(spark, tables_dir)
    return master_records(log, identity_groups(log))
