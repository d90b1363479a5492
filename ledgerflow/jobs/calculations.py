"""Calculation-input jobs over ``calculations`` (JSON document versions) and
``calculation_inputs`` (the wide target as it stands before the next run)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import days_between
from ..operators.quality import count_rules, rules_to_rows
from ..plans import calculation_inputs as ci
from ..plans.calculation_reconcile import reconcile_documents
from ..plans.calculation_types import attribute_types, write_typed
from ..session import run_folder, small_frame
from ..sources.sinks import stage, write_full_refresh
from ..sources.tables import read_named, table_path

AUTO_START = dt.date(2024, 1, 1)
AS_OF = dt.date(2024, 6, 30)
JUNE = (dt.date(2024, 6, 1), dt.date(2024, 7, 1))
RANGE = (dt.date(2024, 6, 1), dt.date(2024, 6, 15))
WINDOW_SCHEMA = T.StructType([T.StructField("window_start", T.DateType()), T.StructField("window_end", T.DateType())])


def _calculations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "calculations")


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ci.accepted_documents(_calculations(spark, tables_dir))


def working_target(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A working copy of the wide target in a fresh run folder."""
    path = f"{run_folder(spark, name)}/calculation_inputs"
    ci.write_target(spark.read.parquet(table_path(tables_dir, "calculation_inputs")), path)
    return path


def parse_calculation_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every distinct document text; accepted documents go to the parsed table and the
    rest to quarantine with the reason. Returns both, as stored."""
    folder = run_folder(spark, "parse_calculation_documents")
    parsed = ci.parse_documents(_calculations(spark, tables_dir).distinct())
    out = parsed.select(ci.KEY, "created_date", "last_modified_date", "inputs", "reject_reason", "json_string")
    accepted = write_full_refresh(out.where(F.col("reject_reason").isNull()).drop("json_string"), f"{folder}/documents")
    rejected = write_full_refresh(out.where(F.col("reject_reason").isNotNull()), f"{folder}/quarantine")
    return accepted.unionByName(rejected.drop("json_string"))


def calculation_inputs_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest value per document and attribute for documents modified in June 2024."""
    return ci.long_inputs(ci.documents_in_window(_calculations(spark, tables_dir), *JUNE), *JUNE)


def pivot_calculation_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The June 2024 long table pivoted to one column per attribute name."""
    return ci.pivot_long(ci.long_inputs(ci.documents_in_window(_calculations(spark, tables_dir), *JUNE), *JUNE))


def calculation_attribute_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised attribute names with their raw spellings and documents."""
    return ci.attribute_name_stats(_docs(spark, tables_dir))


def new_calculation_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names found in June 2024 documents that the target lacks as columns."""
    target_cols = {c.lower() for c in spark.read.parquet(table_path(tables_dir, "calculation_inputs")).columns}
    names = ci.explode_inputs(ci.documents_in_window(_calculations(spark, tables_dir), *JUNE)).select("inputs_name").distinct()
    return names.where(~F.lower("inputs_name").isin(*sorted(target_cols)))


def calculation_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window the next automatic load would read."""
    target = spark.read.parquet(table_path(tables_dir, "calculation_inputs"))
    lo, hi = ci.load_window(target, "a", AUTO_START, as_of=AS_OF)
    return small_frame(spark, [(lo, hi)], WINDOW_SCHEMA)


def load_calculation_inputs_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatic load on 2024-06-30 into a copy of the target."""
    target = working_target(spark, tables_dir, "load_calculation_inputs_auto")
    return ci.load_calculation_inputs(spark, target, _calculations(spark, tables_dir), "a", AUTO_START, as_of=AS_OF)


def load_calculation_inputs_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit load of documents modified from 2024-06-01 to 2024-06-15."""
    target = working_target(spark, tables_dir, "load_calculation_inputs_range")
    return ci.load_calculation_inputs(spark, target, _calculations(spark, tables_dir), "m", *RANGE)


def type_calculation_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the table left by the load of 2024-06-01 .. 2024-06-15 with real column types, and return
    the type and the value counts of each attribute."""
    table = load_calculation_inputs_range(spark, tables_dir)
    types = stage(attribute_types(table), "attribute-types")
    write_typed(table, {r.attribute: r.type for r in types.collect()}, f"{run_folder(spark, 'type_calculation_inputs')}/typed")
    return types


def merge_calculation_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the staged batch of 2024-06-01 .. 2024-06-15 into a copy of the target."""
    target_path = working_target(spark, tables_dir, "merge_calculation_inputs")
    lo, hi = ci.load_window(None, "m", *RANGE)
    batch, _ = ci.batch_rows(ci.documents_in_window(_calculations(spark, tables_dir), lo, hi), lo, hi)
    return ci.merge_into_target(spark, target_path, batch, dt.datetime.combine(hi, dt.time()))


def load_calculation_inputs_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First automatic load into a missing table (from 2024-06-01), then a run with nothing
    new; returns the table after both."""
    target = f"{run_folder(spark, 'load_calculation_inputs_initial')}/calculation_inputs"
    calcs = _calculations(spark, tables_dir)
    ci.load_calculation_inputs(spark, target, calcs, "a", dt.date(2024, 6, 1), as_of=AS_OF)
    return ci.load_calculation_inputs(spark, target, calcs, "a", dt.date(2024, 6, 1), as_of=AS_OF)


def replay_calculation_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily automatic loads from 2024-06-20 to 2024-06-30, each on the previous run's table."""
    target = working_target(spark, tables_dir, "replay_calculation_batches")
    calcs = _calculations(spark, tables_dir)
    out = None
    for day in days_between(dt.date(2024, 6, 20), AS_OF):
        out = ci.load_calculation_inputs(spark, target, calcs, "a", AUTO_START, as_of=day)
    return out


def check_calculation_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared rules of the wide table: a unique id and no NULL cells."""
    target = spark.read.parquet(table_path(tables_dir, "calculation_inputs"))
    nulls = count_rules(target, {f"null_{c}": F.col(c).isNull() for c in target.columns})
    dup = target.agg((F.count(F.lit(1)) - F.count_distinct(ci.KEY)).alias("duplicate_oid"))
    return rules_to_rows(dup, ["duplicate_oid"]).unionByName(nulls)


def calculation_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each attribute of each document changed between consecutive versions."""
    return ci.value_history(_docs(spark, tables_dir))


# Reference SQL (DuckDB): the next automatic window.
CALCULATION_HIGH_WATER_MARK_SQL = """
SELECT coalesce(CAST(max(last_modified_date) AS DATE), DATE '2024-01-01') AS window_start,
       DATE '2024-07-01' AS window_end
FROM calculation_inputs
"""

# Reference SQL (DuckDB): rule counts over the wide table with its stored columns.
CHECK_CALCULATION_TARGET_SQL = """
SELECT 'duplicate_oid' AS rule, count(*) - count(DISTINCT calculation_oid) AS violations FROM calculation_inputs
UNION ALL
SELECT 'null_' || name AS rule, nulls AS violations FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE calculation_oid IS NULL) AS calculation_oid,
                  count(*) FILTER (WHERE created_date IS NULL) AS created_date,
                  count(*) FILTER (WHERE last_modified_date IS NULL) AS last_modified_date,
                  count(*) FILTER (WHERE annual_mileage IS NULL) AS annual_mileage,
                  count(*) FILTER (WHERE cover__type IS NULL) AS cover__type,
                  count(*) FILTER (WHERE driver__age IS NULL) AS driver__age,
                  count(*) FILTER (WHERE no_claims_years IS NULL) AS no_claims_years,
                  count(*) FILTER (WHERE notes IS NULL) AS notes,
                  count(*) FILTER (WHERE payment_frequency IS NULL) AS payment_frequency,
                  count(*) FILTER (WHERE postcode IS NULL) AS postcode,
                  count(*) FILTER (WHERE start_date IS NULL) AS start_date,
                  count(*) FILTER (WHERE vehicle_make IS NULL) AS vehicle_make,
                  count(*) FILTER (WHERE vehicle_model IS NULL) AS vehicle_model
           FROM calculation_inputs)
  ON COLUMNS(*) INTO NAME name VALUE nulls)
"""

# Reference SQL (DuckDB): accepted documents' named inputs (valid JSON, non-empty id, integer
# modification time), shared by the attribute-name queries below.
_NAMED_INPUTS_SQL = r"""
acc AS (
  SELECT json_string AS j, json_extract_string(json_string, '$._id."$oid"') AS oid,
         CAST(trim(json_extract_string(json_string, '$.last_modified_date."$date"')) AS BIGINT) AS modified_ms
  FROM calculations
  WHERE json_valid(json_string)
    AND coalesce(json_extract_string(json_string, '$._id."$oid"'), '') <> ''
    AND regexp_full_match(trim(coalesce(json_extract_string(json_string, '$.last_modified_date."$date"'), '')), '-?\d+')
),
items AS (
  SELECT oid, modified_ms, unnest(CAST(json_extract(j, '$.inputs') AS JSON[])) AS item FROM acc
  WHERE json_type(json_extract(j, '$.inputs')) = 'ARRAY'
),
named AS (
  SELECT oid, modified_ms, json_extract_string(item, '$.name') AS name,
         lower(replace(replace(replace(json_extract_string(item, '$.name'), '-', '__'), '.', '_'), ' ', '_')) AS inputs_name
  FROM items WHERE json_extract_string(item, '$.name') IS NOT NULL
)"""

# Reference SQL (DuckDB): normalised attribute names with spellings and documents.
CALCULATION_ATTRIBUTE_NAMES_SQL = f"""
WITH {_NAMED_INPUTS_SQL}
SELECT inputs_name, count(DISTINCT name) AS spellings, count(DISTINCT oid) AS documents,
       inputs_name IN ('calculation_oid', 'created_date', 'last_modified_date') AS clashes_fixed
FROM named GROUP BY inputs_name
"""

# Reference SQL (DuckDB): names of June 2024 documents missing from the target's columns.
NEW_CALCULATION_ATTRIBUTES_SQL = f"""
WITH {_NAMED_INPUTS_SQL}
SELECT DISTINCT inputs_name FROM named
WHERE modified_ms >= 1717200000000 AND modified_ms < 1719792000000
  AND lower(inputs_name) NOT IN (SELECT lower(column_name) FROM (DESCRIBE calculation_inputs))
"""

# Reference SQL (DuckDB): newest value per document and raw name in June 2024, long form.
CALCULATION_INPUTS_LONG_SQL = r"""
WITH acc AS (
  SELECT json_string AS j, json_extract_string(json_string, '$._id."$oid"') AS oid,
         CAST(trim(json_extract_string(json_string, '$.last_modified_date."$date"')) AS BIGINT) AS modified_ms,
         TRY_CAST(trim(json_extract_string(json_string, '$.created_date."$date"')) AS BIGINT) AS created_ms
  FROM calculations
  WHERE json_valid(json_string)
    AND coalesce(json_extract_string(json_string, '$._id."$oid"'), '') <> ''
    AND regexp_full_match(trim(coalesce(json_extract_string(json_string, '$.last_modified_date."$date"'), '')), '-?\d+')
),
items AS (
  SELECT oid, modified_ms, created_ms, unnest(CAST(json_extract(j, '$.inputs') AS JSON[])) AS item FROM acc
  WHERE json_type(json_extract(j, '$.inputs')) = 'ARRAY'
    AND modified_ms >= 1717200000000 AND modified_ms < 1719792000000
),
named AS (
  SELECT oid, modified_ms, created_ms, json_extract_string(item, '$.name') AS name,
         lower(replace(replace(replace(json_extract_string(item, '$.name'), '-', '__'), '.', '_'), ' ', '_')) AS inputs_name,
         CASE WHEN json_type(json_extract(item, '$.value')) = 'VARCHAR' THEN json_extract_string(item, '$.value')
              WHEN json_type(json_extract(item, '$.value')) IS NULL OR json_type(json_extract(item, '$.value')) = 'NULL' THEN 'unknown'
              ELSE CAST(json_extract(item, '$.value') AS VARCHAR) END AS inputs_value
  FROM items WHERE json_extract_string(item, '$.name') IS NOT NULL
),
best AS (
  SELECT oid, name, max((modified_ms, inputs_value, created_ms, inputs_name)) AS b FROM named GROUP BY oid, name
)
SELECT DISTINCT oid AS calculation_oid, b[4] AS inputs_name, b[2] AS inputs_value,
       make_timestamp(b[3] * 1000) AS created_date, make_timestamp(b[1] * 1000) AS last_modified_date
FROM best
"""

# Reference SQL (DuckDB): the June 2024 long table pivoted at the grain of version times.
PIVOT_CALCULATION_INPUTS_SQL = f"""
SELECT calculation_oid, created_date, last_modified_date,
       coalesce(nullif(COLUMNS(* EXCLUDE (calculation_oid, created_date, last_modified_date)), ''), 'not applicable')
FROM (
  PIVOT (
    SELECT calculation_oid, created_date, last_modified_date, inputs_name,
           string_agg(DISTINCT inputs_value, '' ORDER BY inputs_value) AS cell
    FROM ({CALCULATION_INPUTS_LONG_SQL}) AS long_rows
    GROUP BY ALL
  ) ON inputs_name USING first(cell) GROUP BY calculation_oid, created_date, last_modified_date
)
"""


def reconcile_calculation_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the wide table that are missing, stale or hold other values than the newest documents."""
    return reconcile_documents(_docs(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "calculation_inputs")))
