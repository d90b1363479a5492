"""Readers for the warehouse tables.

Every reader takes the table's path (or the folder holding ``<name>.parquet``) and applies the
declared schema, so scans prune columns and push filters into Parquet.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with its declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def check_stored_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Raise if the table at ``path`` lacks a declared column or stores it with another type.

    Reading with a declared schema alone would turn a missing column into NULLs; this check
    reads only file metadata and fails the job instead."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = [
        f"{f.name}: missing" if f.name not in stored else f"{f.name}: {stored[f.name].simpleString()} != {f.dataType.simpleString()}"
        for f in declared.fields
        if f.name not in stored or stored[f.name] != f.dataType
    ]
    if problems:
        raise ValueError(f"{path} does not match its declared schema: " + "; ".join(problems))


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the declared schema of ``name`` if known,
    after checking that the stored schema agrees with it."""
    declared = {
        "fact_leads": schemas.FACT_LEADS,
        "lead_touches": schemas.LEAD_TOUCHES,
        "dim_persons": schemas.DIM_PERSONS,
        "raw_sales_agent": schemas.RAW_SALES_AGENT,
        "tenant_setups": schemas.TENANT_SETUPS,
        "game_rounds": schemas.GAME_ROUNDS,
        "staged_rounds": schemas.ROUND_TARGET,
        "calculations": schemas.CALCULATIONS,
        "fact_overview": schemas.FACT_OVERVIEW,
    }.get(name)
    path = table_path(tables_dir, name)
    if declared is not None:
        check_stored_schema(spark, path, declared)
    return read_table(spark, path, declared)


def read_stream_table(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read the Parquet files of ``folder`` matching ``file_glob`` as a stream.

    New files landing in the folder are picked up by later micro-batches; the file source
    records which files each batch took in the query's checkpoint, so a restart neither loses
    nor repeats a file.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


_MISSING_TABLE_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None when it does not exist (or holds no data files yet)."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolve now so a missing table surfaces here
        return df
    except AnalysisException as err:
        condition = err.getCondition() or ""
        if any(code in condition or code in str(err) for code in _MISSING_TABLE_ERRORS):
            return None
        raise
