"""Calculation documents -> a wide attribute table that grows with the data.

Each row of ``calculations`` is one version of a JSON document holding an id, two epoch
millisecond dates and an ``inputs`` array of name/value pairs. A load

1. picks a window on the modification time (from the target's high-water mark, or explicit),
2. keeps each document's newest version in the window,
3. normalises attribute names and turns values into text,
4. pivots to one column per name found (values sharing a cell are joined, sorted),
5. widens the target with new names and merges by document id, updating only changed rows.

Only the window bounds and the batch's attribute names reach the driver. Parsing, ranking,
pivoting and merging are Spark aggregations and joins; the staged batch is written once and
reused for the name list, the empty-batch check and the merge.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import (
    epoch_millis_to_timestamp,
    normalize_name,
    string_agg,
    ts_lit,
)
from ..functions.dates import as_date
from ..operators.incremental import high_water_mark
from ..operators.relational import newest_per_key
from ..session import small_frame
from ..sources.schemas import CALCULATION_KEY_COLUMNS
from ..sources.sinks import empty_partitions, overwrite_partitions, stage, temporary_copies, write_full_refresh

KEY = "calculation_oid"
_EPOCH = dt.datetime(1970, 1, 1)
NOT_APPLICABLE = "not applicable"
UNKNOWN = "unknown"

INPUT_ITEM = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])),
        T.StructField("created_date", T.StructType([T.StructField("$date", T.StringType())])),
        T.StructField("last_modified_date", T.StructType([T.StructField("$date", T.StringType())])),
        T.StructField("inputs", T.ArrayType(INPUT_ITEM)),
        T.StructField("_corrupt", T.StringType()),
    ]
)


def is_json(text: Column) -> Column:
    """Whether the text is exactly one valid JSON value.

    The parser itself stops after the first value; inside brackets, anything that follows makes
    the list invalid or longer than one element."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first, second = (F.try_variant_get(listed, f"$[{i}]", "variant") for i in (0, 1))
    return F.coalesce(first.isNotNull() & second.isNull(), F.lit(False))


def parse_documents(calculations: DataFrame) -> DataFrame:
    """Typed fields of every document version plus ``reject_reason``.

    Values read into a text field keep strings as they are and render any other JSON value
    as compact JSON text (``1.50`` -> ``'1.5'``); JSON null stays NULL. Reasons:
    'malformed_json', 'missing_oid' (absent or empty ``_id.$oid``), 'bad_modified_date'
    (``last_modified_date.$date`` not an integer or quoted integer, or no time before the year
    10000); NULL when accepted.

    A repeated key is valid JSON. Spark refuses it unless told otherwise, so this sets
    ``spark.sql.variant.allowDuplicateKeys`` for the session."""
    calculations.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.from_json("json_string", _DOCUMENT_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    # A generator keeps the optimizer from parsing the text again for every use of a field.
    parsed = calculations.select("json_string", F.inline(F.array_repeat(doc, 1)))
    oid = F.col("_id.$oid")
    modified = epoch_millis_to_timestamp(F.col("last_modified_date.$date"))
    reason = (
        F.when(~is_json(F.col("json_string")), F.lit("malformed_json"))
        .when(oid.isNull() | (oid == F.lit("")), F.lit("missing_oid"))
        .when(modified.isNull(), F.lit("bad_modified_date"))
    )
    accepted = reason.isNull()
    return parsed.select(
        "json_string",
        F.when(accepted, oid).alias(KEY),
        F.when(accepted, epoch_millis_to_timestamp(F.col("created_date.$date"))).alias("created_date"),
        F.when(accepted, modified).alias("last_modified_date"),
        F.when(accepted, F.coalesce(F.col("inputs"), F.array().cast(T.ArrayType(INPUT_ITEM)))).alias("inputs"),
        reason.alias("reject_reason"),
    )


def accepted_documents(calculations: DataFrame) -> DataFrame:
    return parse_documents(calculations).where(F.col("reject_reason").isNull()).drop("reject_reason")


def in_window(docs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Versions modified in [start, end)."""
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end, dt.time())
    return docs.where((F.col("last_modified_date") >= ts_lit(lo)) & (F.col("last_modified_date") < ts_lit(hi)))


def modified_between(calculations: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Raw document rows that may have been modified in [start, end).

    The modification time lives inside the JSON text, so no scan can prune on it. This
    reads just that one field (a streaming lookup, far cheaper than parsing whole documents
    with their long notes) and keeps rows inside the window, plus rows where the field
    cannot be read; the full parse then runs on those rows only."""
    raw = F.trim(F.get_json_object("json_string", "$['last_modified_date']['$date']"))
    millis = F.when(raw.rlike(r"^-?\d+$"), raw.try_cast("decimal(20,0)"))
    lo = int((dt.datetime.combine(start, dt.time()) - _EPOCH).total_seconds() * 1000)
    hi = int((dt.datetime.combine(end, dt.time()) - _EPOCH).total_seconds() * 1000)
    return calculations.where(millis.isNull() | ((millis >= F.lit(lo)) & (millis < F.lit(hi))))


def documents_in_window(calculations: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Accepted document versions modified in [start, end)."""
    return in_window(accepted_documents(modified_between(calculations, start, end)), start, end)


def input_value(value: Column) -> Column:
    """Attribute value as text; JSON null becomes 'unknown'."""
    return F.coalesce(value, F.lit(UNKNOWN))


def explode_inputs(docs: DataFrame) -> DataFrame:
    """One row per named input of each version: raw ``name``, normalised ``inputs_name`` and
    text ``inputs_value``. Inputs without a name are skipped."""
    base = [c for c in docs.columns if c != "inputs"]
    return (
        docs.select(*base, F.explode("inputs").alias("item"))
        .where(F.col("item.name").isNotNull())
        .select(
            *base,
            F.col("item.name").alias("name"),
            normalize_name(F.col("item.name")).alias("inputs_name"),
            input_value(F.col("item.value")).alias("inputs_value"),
        )
    )


def long_inputs(docs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Newest value of every attribute of every document modified in [start, end), long form.

    Per document and raw name, the value comes from the newest version in the window carrying
    that name (equal times: the greatest value), with that version's timestamps. Raw names
    that normalise alike stay separate rows; identical rows collapse."""
    rows = explode_inputs(in_window(docs, start, end))
    best = F.max(F.struct("last_modified_date", "inputs_value", "created_date", "inputs_name")).alias("b")
    return (
        rows.groupBy(KEY, "name")
        .agg(best)
        .select(KEY, "b.inputs_name", "b.inputs_value", "b.created_date", "b.last_modified_date")
        .distinct()
    )


def joined_cell(values: Column) -> Column:
    """A pivot cell: the distinct values sharing it, sorted and joined without separator."""
    return string_agg(values, "", distinct=True)


def attribute_names(long_rows: DataFrame) -> list[str]:
    """Sorted distinct attribute names of a long table (bounded metadata for the pivot)."""
    names = sorted(r[0] for r in long_rows.select("inputs_name").distinct().collect())
    clash = sorted(set(names) & set(CALCULATION_KEY_COLUMNS))
    if clash:
        raise ValueError(f"attribute names clash with fixed columns: {clash}")
    return names


def gather_cells(long_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys`` with its cells by attribute name, as a map in ``__cells``."""
    cells = long_rows.groupBy(*keys, "inputs_name").agg(joined_cell(F.col("inputs_value")).alias("cell"))
    return cells.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("inputs_name", "cell"))).alias("__cells"))


def pivot_cells(long_rows: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per ``keys`` and one column per name, in the given order; a missing or empty
    cell is 'not applicable'."""
    return spread_cells(gather_cells(long_rows, keys), "__cells", keys, names)


def pivot_long(long_rows: DataFrame) -> DataFrame:
    """The long table pivoted at the grain of document and version times.

    It is staged first, as both the names and the cells are read from it."""
    long_rows = stage(long_rows, "calculation-long")
    return pivot_cells(long_rows, CALCULATION_KEY_COLUMNS, attribute_names(long_rows))


def newest_versions(docs: DataFrame) -> DataFrame:
    """Each document's newest version (equal times: the greatest JSON text)."""
    return newest_per_key(docs, [KEY], ["last_modified_date", "json_string"])


def batch_rows(docs: DataFrame, start: dt.date, end: dt.date) -> tuple[DataFrame, list[str]]:
    """The staged wide batch of a window and its sorted attribute names.

    Every document modified in the window gives one row from its newest version; a column
    holds the distinct values of the raw names that normalise to it, sorted and joined."""
    newest = stage(newest_versions(in_window(docs, start, end)), "calculation-batch-docs")
    long_rows = explode_inputs(newest)
    names = attribute_names(long_rows)
    rows = newest.select(*CALCULATION_KEY_COLUMNS).join(gather_cells(long_rows, [KEY]), KEY, "left")
    wide = spread_cells(rows, "__cells", CALCULATION_KEY_COLUMNS, names)
    return stage(wide, "calculation-batch"), names


def quoted(name: str) -> str:
    """A column's exact name for use in an expression, whatever signs it holds."""
    return f"`{name.replace('`', '``')}`"


def filled_columns(names: Sequence[str]) -> list[str]:
    """Attribute columns as text expressions, 'not applicable' where NULL or empty.

    Text is parsed at once, while building thousands of column objects takes many seconds."""
    return [f"coalesce(nullif({q}, ''), '{NOT_APPLICABLE}') AS {q}" for q in map(quoted, names)]


def attribute_columns(columns: Sequence[str]) -> list[str]:
    return [c for c in columns if c not in CALCULATION_KEY_COLUMNS]


def merge_changed(
    target: DataFrame | None,
    batch: DataFrame,
    guard_before: dt.datetime,
    keep_newer: bool = False,
) -> DataFrame:
    """Merge a wide batch into the target by ``calculation_oid`` without deleting.

    Columns grow to the union of both (sorted after the three fixed ones); old rows get
    'not applicable' in new columns. A new id is inserted. A matched row whose
    ``last_modified_date`` is before ``guard_before`` and that differs in a timestamp or a
    batch column takes the batch's timestamps and batch columns; its other columns stay.
    With ``keep_newer``, a row isn't replaced by an older version. Raises if the batch repeats
    an id."""
    repeated = batch.groupBy(KEY).count().where(F.col("count") > 1).limit(3).collect()
    if repeated:
        raise ValueError(f"batch repeats document ids: {[r[KEY] for r in repeated]}")
    batch_attrs = attribute_columns(batch.columns)
    if target is None:
        target = small_frame(batch.sparkSession, [], batch.select(*CALCULATION_KEY_COLUMNS).schema)
    target_attrs = attribute_columns(target.columns)
    all_attrs = sorted(set(target_attrs) | set(batch_attrs))
    dates = CALCULATION_KEY_COLUMNS[1:]
    old = target.select(KEY, *dates, cell_map(target_attrs).alias("__cells"))
    new = batch.select(F.col(KEY).alias("__key"), *[F.col(c).alias(f"__new_{c}") for c in dates], cell_map(batch_attrs).alias("__new_cells"))
    matched = old.join(new, F.col(KEY) == F.col("__key"), "left")
    changes = F.map_zip_with("__cells", "__new_cells", lambda _, o, n: n.isNotNull() & (n != F.coalesce(o, F.lit(NOT_APPLICABLE))))
    differs = F.exists(F.map_values(changes), lambda changed: changed)
    for c in dates:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"__new_{c}"))
    update = F.col("__key").isNotNull() & (F.col("last_modified_date") < ts_lit(guard_before)) & differs
    if keep_newer:
        update = update & (F.col("__new_last_modified_date") >= F.col("last_modified_date"))
    cells = F.when(update, F.map_zip_with("__cells", "__new_cells", lambda _, o, n: F.coalesce(n, o))).otherwise(F.col("__cells"))
    merged = matched.select(KEY, *[F.when(update, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) for c in dates], cells.alias("__cells"))
    inserted = new.join(target.select(KEY), F.col(KEY) == F.col("__key"), "left_anti")
    rows = merged.union(inserted.select("__key", *[f"__new_{c}" for c in dates], "__new_cells"))
    return spread_cells(rows, "__cells", [KEY, *dates], all_attrs)


def cell_map(names: Sequence[str]) -> Column:
    """A wide row's attributes as one map, so that later steps need no expression per column."""
    if not names:
        return F.create_map().cast("map<string,string>")
    return F.from_json(F.to_json(F.expr(f"struct({', '.join(map(quoted, names))})")), "map<string,string>")


def known_cells(table: DataFrame) -> DataFrame:
    """A wide table's rows with only their filled cells, as a map: equal rows stay equal when columns are added."""
    cells = F.map_filter(cell_map(attribute_columns(table.columns)), lambda _, value: value != NOT_APPLICABLE)
    return table.select(*CALCULATION_KEY_COLUMNS, cells.alias("cells"))


def spread_cells(rows: DataFrame, cells: str, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """A map of attributes as one column per name; what it lacks or holds empty is 'not applicable'.

    The map is written as one JSON object and read back with one field per name, which costs no
    expression per column and so holds any number of names."""
    if not names:
        return rows.select(*keys)
    wide = T.StructType([T.StructField(n, T.StringType()) for n in names])
    spread = rows.select(*keys, F.inline(F.array_repeat(F.from_json(F.to_json(cells), wide), 1)))
    return spread.selectExpr(*keys, *filled_columns(names))


def load_window(target: DataFrame | None, mode: str, start, end=None, as_of=None) -> tuple[dt.date, dt.date]:
    """[start, end) of a load: automatic mode reads from the day of the target's newest
    modification (``start`` when it is empty or missing) to ``as_of`` + 1 day; explicit mode
    reads [start, end + 1 day)."""
    if mode == "a":
        as_of = as_date(as_of) if as_of is not None else dt.date.today()
        return high_water_mark(target, "last_modified_date", as_date(start)), as_of + dt.timedelta(days=1)
    return as_date(start), as_date(end) + dt.timedelta(days=1)


# The wide target is stored partitioned by the month its documents were created in. A
# document's versions usually follow its creation closely, so a batch touches few months and
# only those are rewritten. Columns added by a batch are written only into the partitions it
# rewrites; readers merge the Parquet schemas and show 'not applicable' where a partition
# predates a column.
TARGET_PARTITION = "created_month"


def target_partition(created: Column) -> Column:
    return F.date_format(created, "yyyyMM")


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The target's files with their schemas merged and the partition column, or None if it
    does not exist yet."""
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path)
        stored.schema
    except AnalysisException as err:
        if any(code in str(err) for code in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise
    return stored


def as_table(stored: DataFrame) -> DataFrame:
    """Stored files as the wide table: fixed columns, then attributes sorted by name, with
    'not applicable' where a partition predates a column."""
    attrs = sorted(c for c in attribute_columns(stored.columns) if c != TARGET_PARTITION)
    return stored.selectExpr(*CALCULATION_KEY_COLUMNS, *[f"coalesce({q}, '{NOT_APPLICABLE}') AS {q}" for q in map(quoted, attrs)])


def read_target(spark: SparkSession, path: str) -> DataFrame | None:
    """The wide target as one table, or None if it does not exist yet."""
    stored = read_stored(spark, path)
    return None if stored is None else as_table(stored)


def write_target(table: DataFrame, path: str) -> DataFrame:
    """Write a whole wide table (a first load, or a copy of an existing table) partitioned by
    creation month, and return it as stored."""
    write_full_refresh(table.withColumn(TARGET_PARTITION, target_partition(F.col("created_date"))), path, [TARGET_PARTITION])
    return read_target(table.sparkSession, path)


def _month_filter(months: set) -> Column:
    named = sorted(m for m in months if m is not None)
    month = F.col(TARGET_PARTITION).cast("string")
    cond = month.isin(*named) if named else F.lit(False)
    return cond | month.isNull() if None in months else cond


def merge_into_target(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    guard_before: dt.datetime,
    stored: DataFrame | None = None,
    keep_newer: bool = False,
) -> DataFrame:
    """Merge a staged wide batch into the partitioned target at ``path``; only the creation
    months holding a batch document (before or after the merge) are read and rewritten.
    ``stored`` may pass the target's files as already read. Returns the whole table."""
    stored = stored if stored is not None else read_stored(spark, path)
    if stored is None:
        return write_target(merge_changed(None, batch, guard_before), path)
    located = stored.select(KEY, TARGET_PARTITION).join(batch.select(KEY), KEY, "left_semi")
    # Partition values are read back as numbers; compare them as text.
    months = {r[0] for r in located.select(F.col(TARGET_PARTITION).cast("string")).distinct().collect()}
    months |= {r[0] for r in batch.select(target_partition(F.col("created_date"))).distinct().collect()}
    merged = merge_changed(as_table(stored.where(_month_filter(months))), batch, guard_before, keep_newer)
    rewritten = stage(merged.withColumn(TARGET_PARTITION, target_partition(F.col("created_date"))), "calculation-merge")
    overwrite_partitions(rewritten, path, [TARGET_PARTITION])
    filled = {r[0] for r in rewritten.select(TARGET_PARTITION).distinct().collect()}
    empty_partitions(spark, rewritten.schema, path, TARGET_PARTITION, sorted(months - filled, key=str))
    return read_target(spark, path)


def load_calculation_inputs(
    spark: SparkSession, target_path: str, calculations: DataFrame, mode: str, start, end=None, as_of=None
) -> DataFrame:
    """One load of calculation documents into the wide table at ``target_path``; returns
    the table. A missing target is treated as empty and created; an empty batch changes
    nothing."""
    return load_documents(spark, target_path, lambda lo, hi: documents_in_window(calculations, lo, hi), mode, start, end, as_of)


def load_documents(
    spark: SparkSession, target_path: str, modified: Callable[[dt.date, dt.date], DataFrame], mode: str, start, end=None, as_of=None
) -> DataFrame:
    """One load from accepted documents; ``modified(lo, hi)`` gives those modified in [lo, hi)."""
    with temporary_copies(spark):
        stored = read_stored(spark, target_path)
        target = None if stored is None else as_table(stored)
        lo, hi = load_window(target, mode, start, end, as_of)
        batch, _names = batch_rows(modified(lo, hi), lo, hi)
        if batch.limit(1).count() > 0:
            return merge_into_target(spark, target_path, batch, dt.datetime.combine(hi, dt.time()), stored)
        if target is None:
            return write_target(small_frame(spark, [], batch.select(*CALCULATION_KEY_COLUMNS).schema), target_path)
        return target


def attribute_name_stats(docs: DataFrame) -> DataFrame:
    """Per normalised name: distinct raw spellings, distinct documents, and whether it
    clashes with a fixed column."""
    rows = explode_inputs(docs)
    return rows.groupBy("inputs_name").agg(
        F.count_distinct("name").alias("spellings"),
        F.count_distinct(KEY).alias("documents"),
    ).withColumn("clashes_fixed", F.col("inputs_name").isin(*CALCULATION_KEY_COLUMNS))


def value_history(docs: DataFrame) -> DataFrame:
    """Per document and normalised name: how many versions carry it and how often its value
    (raw names joined as in the pivot) changed from the previous version carrying it.

    Versions are the distinct parsed documents ordered by modification time. Comparing each
    version with the previous one needs that order, but a window per (document, name) would
    put a document with a huge number of versions in one task. So the cells are range
    partitioned on (document, name, time) - a long history spreads over consecutive
    partitions - and staged; the previous cell is found inside each partition, and for the
    first row of a group in a partition, from the last row of that group in the partition
    before (a window over at most one row per partition)."""
    versions = docs.select(KEY, "created_date", "last_modified_date", "inputs").distinct()
    versions = versions.withColumn("__version", F.xxhash64(F.to_json(F.struct("created_date", "inputs"))))
    group = [KEY, "inputs_name"]
    order = ["last_modified_date", "__version"]
    cells = (
        explode_inputs(versions)
        .groupBy(*group, *order)
        .agg(joined_cell(F.col("inputs_value")).alias("cell"))
    )
    ranged = stage(
        cells.repartitionByRange(*group, *order).withColumn("__part", F.spark_partition_id()),
        "value-history-ranged",
    )
    in_part = Window.partitionBy("__part", *group).orderBy(*order)
    ranked = ranged.withColumn("__prev", F.lag("cell").over(in_part)).withColumn(
        "__first", F.row_number().over(in_part) == 1
    )
    last_in_part = ranged.groupBy("__part", *group).agg(F.max_by("cell", F.struct(*order)).alias("__last"))
    carried = last_in_part.withColumn(
        "__carried", F.lag("__last").over(Window.partitionBy(*group).orderBy("__part"))
    ).select("__part", *group, "__carried")
    joined = ranked.join(carried, ["__part", *group], "left")
    prev = F.when(F.col("__first"), F.col("__carried")).otherwise(F.col("__prev"))
    return (
        joined.withColumn("__changed", (prev.isNotNull() & (prev != F.col("cell"))).cast("int"))
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("__changed").cast("bigint").alias("changes"))
    )
