"""Column types for the all-text attribute table, found from its values."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import CALCULATION_KEY_COLUMNS
from ..sources.sinks import write_full_refresh
from .calculation_inputs import NOT_APPLICABLE, attribute_columns, cell_map, quoted

MISSING = [NOT_APPLICABLE, "unknown"]
# Whole numbers without needless zeros, and numbers of at most 18 digits on either side of the point.
WHOLE = r"^-?(0|[1-9][0-9]*)\z"
NUMBER = r"^-?(0|[1-9][0-9]{0,17})(\.[0-9]{1,18})?\z"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Types in order of preference, with what they are stored as.
STORED_TYPES = {"boolean": "boolean", "bigint": "bigint", "decimal": "decimal(36,18)", "date": "date"}
# No typed value is longer than this; longer ones are told apart by their hash.
LONGEST_COMPARED = 64


def attribute_types(table: DataFrame) -> DataFrame:
    """One row per attribute column: the first type that all its values fit ('string' if none does, or
    without values), and how many values, different values and numbers it holds.

    Cells are counted per attribute and value first, in long form, so that no column needs an expression
    of its own and a value that nearly all rows share is summed before it is shuffled."""
    names = attribute_columns(table.columns)
    cells = table.select(F.explode(cell_map(names)).alias("attribute", "value")).where(~F.col("value").isin(MISSING))
    short = F.when(F.length("value") > LONGEST_COMPARED, F.sha2("value", 256)).otherwise(F.col("value")).alias("value")
    values = cells.select("attribute", short).groupBy("attribute", "value").agg(F.count("*").alias("n"))
    value = F.col("value")
    whole = value.rlike(WHOLE) & value.try_cast("bigint").isNotNull()
    fits = {
        "boolean": value.isin("true", "false"),
        "bigint": whole,
        "decimal": value.rlike(NUMBER),
        "date": value.rlike(DAY) & value.try_cast("date").isNotNull(),
    }
    checked = values.select("attribute", "n", (whole | fits["decimal"]).alias("numeric"), *[fit.alias(name) for name, fit in fits.items()])
    found = checked.groupBy("attribute").agg(
        F.coalesce(*[F.when(F.every(name), F.lit(name)) for name in fits], F.lit("string")).alias("type"),
        F.sum("n").alias("filled"), F.count("*").alias("distinct_values"), F.sum(F.when(F.col("numeric"), F.col("n")).otherwise(0)).alias("numeric_values"),
    )
    listed = table.sparkSession.range(1).select(F.explode(F.from_json(F.lit(json.dumps(names)), "array<string>")).alias("attribute"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("filled", "distinct_values", "numeric_values")]
    return listed.join(found, "attribute", "left").select("attribute", F.coalesce("type", F.lit("string")).alias("type"), *counts)


def write_typed(table: DataFrame, types: Mapping[str, str], path: str) -> DataFrame:
    """Write the attribute table with the column types found, and return it as stored.

    Missing values become NULL, except in text columns, which stay as they are."""
    missing = ", ".join(f"'{m}'" for m in MISSING)

    def typed(name: str) -> str:
        column, stored = quoted(name), STORED_TYPES.get(types[name])
        return column if stored is None else f"try_cast(CASE WHEN {column} NOT IN ({missing}) THEN {column} END AS {stored}) AS {column}"

    return write_full_refresh(table.selectExpr(*CALCULATION_KEY_COLUMNS, *map(typed, attribute_columns(table.columns))), path)
