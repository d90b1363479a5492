"""The typed attribute table, and the nightly run of all jobs."""

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import pytest

from ledgerflow.jobs import calculations, nightly, rounds
from ledgerflow.plans import calculation_types
from ledgerflow.session import run_folder
from ledgerflow.sources.sinks import replace_partitions
from ledgerflow.sources.tables import read_named

DAY = dt.datetime(2024, 5, 1)
KEYS = "calculation_oid string, created_date timestamp_ntz, last_modified_date timestamp_ntz"


def kinds(value):
    """The types that a value fits."""
    found = {"boolean"} if value in ("true", "false") else set()
    if re.fullmatch("-?(0|[1-9][0-9]*)", value) and -(2**63) <= int(value) < 2**63:
        found.add("bigint")
    if re.fullmatch(r"-?(0|[1-9][0-9]{0,17})([.][0-9]{1,18})?", value):
        found.add("decimal")
    if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        try:
            dt.date.fromisoformat(value)
            found.add("date")
        except ValueError:
            pass
    return found


def profile(columns):
    """Type and counts of each column of plain lists of cells."""
    rows = set()
    for name, cells in columns.items():
        values = [v for v in cells if v not in ("not applicable", "unknown")]
        fitting = [t for t in ("boolean", "bigint", "decimal", "date") if values and all(t in kinds(v) for v in values)]
        numbers = sum(bool(kinds(v) & {"bigint", "decimal"}) for v in values)
        rows.add((name, (fitting or ["string"])[0], len(values), len(set(values)), numbers))
    return rows


def test_types_of_made_up_columns(spark):
    columns = {
        "flag": ["true", "false", "unknown"], "flag x": ["true", "True", "false"], "n": ["-5", "9223372036854775807", "0"],
        "over": ["9223372036854775808", "1", "2"], "code": ["01024", "1", "2"], "price": ["1.50", "-2", "not applicable"],
        "long": ["1.1234567890123456789", "1", "2"], "day": ["2024-02-29", "unknown", "2024-01-01"], "no day": ["2023-02-29", "2024-01-01", "1"],
        "line": ["1\n", "2", "3"], "none": ["not applicable"] * 3, "text": ["x" * 100, "x" * 100, "x" * 101], "empty": ["", " 1", "1e3"],
    }
    rows = [(str(i), DAY, DAY, *[cells[i] for cells in columns.values()]) for i in range(3)]
    table = spark.createDataFrame(rows, KEYS + "".join(f", `{c}` string" for c in columns))
    found = calculation_types.attribute_types(table).collect()
    assert {tuple(r) for r in found} == profile(columns) and len(found) == len(columns)
    typed = calculation_types.write_typed(table, {r.attribute: r.type for r in found}, f"{run_folder(spark, 'typed')}/t").orderBy("calculation_oid").collect()
    assert [r["price"] for r in typed] == [Decimal("1.5"), Decimal(-2), None] and [r["flag"] for r in typed] == [True, False, None]
    assert [r["day"] for r in typed] == [dt.date(2024, 2, 29), None, dt.date(2024, 1, 1)] and typed[0]["none"] == "not applicable"
    empty = calculation_types.attribute_types(table.limit(0)).collect()
    assert {tuple(r) for r in empty} == profile(dict.fromkeys(columns, []))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_types_of_a_loaded_table(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = calculations.load_calculation_inputs_range(spark, folder)
    attributes = rows.columns[3:]
    cells = dict(zip(attributes, zip(*[r[3:] for r in rows.collect()])))
    assert {tuple(r) for r in calculations.type_calculation_inputs(spark, folder).collect()} == profile(cells)


def difference(before, after):
    return len(before), len(after), (Counter(after) - Counter(before)).total(), (Counter(before) - Counter(after)).total()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_nightly_run_reports_changes(spark, request, tables):
    folder = request.getfixturevalue(tables)
    report = {r.job: r for r in nightly.nightly_refresh(spark, folder).collect()}
    assert len(report) == 5 and all(r.state == "done" for r in report.values())
    rows = lambda table: [tuple(r) for r in table.collect()]
    before = rows(read_named(spark, folder, "staged_rounds").select(*rounds.ROUND_TARGET_COLUMNS))
    assert tuple(report["load_rounds_auto"])[2:] == difference(before, rows(rounds.load_rounds_auto(spark, folder)))
    known = lambda table: [frozenset((c, v) for c, v in r.asDict().items() if v != "not applicable") for r in table.collect()]
    before = known(read_named(spark, folder, "calculation_inputs"))
    assert tuple(report["load_calculation_inputs_auto"])[2:] == difference(before, known(calculations.load_calculation_inputs_auto(spark, folder)))
    june = read_named(spark, folder, "fact_overview").where("shard_date between '2024-06-01' and '2024-06-30'").count()
    assert tuple(report["export_monthly_facts_auto"])[2:] == (0, june, june, 0)


def test_replaced_partitions_that_ended_are_gone(spark):
    path = f"{run_folder(spark, 'replace')}/t"
    table = lambda rows: spark.createDataFrame(rows, "v int, kind string, day date")
    day = lambda n: dt.date(2024, 1, n)
    for rows in ([(1, "a", day(1)), (2, "a", day(2)), (3, "b", None)], [(4, "a", day(2)), (5, "b", day(1))]):
        replace_partitions(table(rows), path, ["kind", "day"])
        assert {tuple(r) for r in spark.read.schema("v int, kind string, day date").parquet(path).collect()} == set(rows)
