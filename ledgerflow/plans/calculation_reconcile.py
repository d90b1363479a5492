"""Comparison of the wide calculation table with the documents it was loaded from.

Both sides are put in long form inside their row: one text per attribute that holds a value. Two
rows are compared as sets of such texts, so the plan doesn't grow with the number of attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.relational import join_per_key
from ..sources.sinks import stage
from .calculation_inputs import KEY, NOT_APPLICABLE, attribute_columns, explode_inputs, joined_cell, newest_versions

# Stands between name and cell.
SPLIT = "\x00"


def document_cells(docs: DataFrame) -> DataFrame:
    """Each document's newest version: its id, ``source_modified`` and ``source_cells``."""
    newest = stage(newest_versions(docs), "reconcile-documents")
    cells = explode_inputs(newest).groupBy(KEY, "inputs_name").agg(joined_cell(F.col("inputs_value")).alias("cell"))
    held = cells.where((F.col("cell") != "") & (F.col("cell") != NOT_APPLICABLE))
    texts = held.groupBy(KEY).agg(F.collect_list(F.concat_ws(SPLIT, "inputs_name", "cell")).alias("source_cells"))
    found = newest.select(KEY, F.col("last_modified_date").alias("source_modified")).join(texts, KEY, "left")
    return found.withColumn("source_cells", F.coalesce("source_cells", F.array().cast("array<string>")))


def table_cells(table: DataFrame) -> DataFrame:
    """Each row of the wide table: its id, ``target_modified`` and ``target_cells``."""
    names = attribute_columns(table.columns)
    quoted = ", ".join(f"`{n.replace('`', '``')}`" for n in names)
    held = F.map_filter(F.from_json(F.to_json(F.expr(f"struct({quoted})")), "map<string,string>"), lambda _, v: v != NOT_APPLICABLE)
    cells = F.transform(F.map_entries(held), lambda e: F.concat_ws(SPLIT, e["key"], e["value"])) if names else F.array().cast("array<string>")
    return table.select(KEY, F.col("last_modified_date").alias("target_modified"), cells.alias("target_cells"))


def differing_names(a: Column, b: Column) -> Column:
    """How many attributes have a cell on one side that the other lacks."""
    changed = F.concat(F.array_except(a, b), F.array_except(b, a))
    return F.size(F.array_distinct(F.transform(changed, lambda t: F.substring_index(t, SPLIT, 1)))).cast("long")


def reconcile_documents(docs: DataFrame, table: DataFrame) -> DataFrame:
    """One row per row of the wide table, and one per document without a row there.

    ``differing`` counts attributes whose cells differ, where both sides exist. ``state`` is 'missing'
    (no table row), 'orphan' (no document), 'stale' or 'ahead' (the table's version is older or newer),
    'differs' (same version, other cells) or 'current'."""
    documents = stage(document_cells(docs), "reconcile-cells")
    rows = table_cells(table)
    matched = join_per_key(rows, documents, [KEY]).unionByName(
        documents.join(rows.select(KEY), KEY, "left_anti"), allowMissingColumns=True
    )
    both = F.col("source_cells").isNotNull() & F.col("target_cells").isNotNull()
    compared = matched.withColumn("differing", F.when(both, differing_names(F.col("source_cells"), F.col("target_cells"))))
    state = (
        F.when(F.col("target_cells").isNull(), "missing")
        .when(F.col("source_cells").isNull(), "orphan")
        .when(F.col("target_modified") < F.col("source_modified"), "stale")
        .when(F.col("target_modified") > F.col("source_modified"), "ahead")
        .when(F.col("differing") > 0, "differs")
        .otherwise("current")
    )
    return compared.select(KEY, "source_modified", "target_modified", "differing", state.alias("state"))
