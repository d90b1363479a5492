import datetime as dt
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerflow.jobs import calculations as jobs
from ledgerflow.plans import calculation_inputs as ci
from ledgerflow.session import checkpoint_root, run_folder
from ledgerflow.streaming import landed_documents as landing

from . import calc_oracle as model
from .compare import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def calc_dir(request, data_root):
    import os

    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def raw(calc_dir):
    return [d["json_string"] for d in pq.read_table(f"{calc_dir}/calculations.parquet").to_pylist()]


@pytest.fixture(scope="module")
def docs(raw):
    return model.accepted(raw)


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def _key(d):
    return tuple(sorted((k, str(v)) for k, v in d.items()))


def test_parse_matches_model(spark, calc_dir, raw):
    got = {(r.calculation_oid, r.created_date, r.last_modified_date,
            tuple((i.name, i.value) for i in r.inputs) if r.inputs is not None else None, r.reject_reason)
           for r in jobs.parse_calculation_documents(spark, calc_dir).collect()}
    want = set()
    for js in set(raw):
        oid, c, m, inputs, reason = model.parse(js)
        want.add((oid, c, m, tuple(inputs) if inputs is not None else None, reason))
    assert got == want


def test_long_and_pivot_match_model(spark, calc_dir, docs):
    long = model.long_rows(docs, dt.date(2024, 6, 1), dt.date(2024, 7, 1))
    got = {tuple(r) for r in jobs.calculation_inputs_long(spark, calc_dir).collect()}
    assert got == long
    table, names = model.pivot(long)
    out = jobs.pivot_calculation_inputs(spark, calc_dir)
    assert out.columns == [*model.FIXED, *names]
    assert sorted(map(_key, _dicts(out))) == sorted(map(_key, table))


def _target_rows(calc_dir):
    t = pq.read_table(f"{calc_dir}/calculation_inputs.parquet")
    return t.to_pylist(), [c for c in t.column_names if c not in model.FIXED]


def test_range_load_and_merge_match_model(spark, calc_dir, docs):
    target, target_names = _target_rows(calc_dir)
    rows, names = model.batch(docs, dt.date(2024, 6, 1), dt.date(2024, 6, 16))
    want, all_names = model.merge(target, target_names, rows, names, dt.datetime(2024, 6, 16))
    for job in (jobs.load_calculation_inputs_range, jobs.merge_calculation_inputs):
        out = job(spark, calc_dir)
        assert out.columns == [*model.FIXED, *all_names]
        assert sorted(map(_key, _dicts(out))) == sorted(map(_key, want))


def test_auto_load_matches_model(spark, calc_dir, docs):
    target, target_names = _target_rows(calc_dir)
    start = max(r["last_modified_date"] for r in target).date()
    rows, names = model.batch(docs, start, dt.date(2024, 7, 1))
    want, _ = model.merge(target, target_names, rows, names, dt.datetime(2024, 7, 1))
    assert sorted(map(_key, _dicts(jobs.load_calculation_inputs_auto(spark, calc_dir)))) == sorted(map(_key, want))


def test_initial_load_then_noop(spark, calc_dir, docs):
    rows, names = model.batch(docs, dt.date(2024, 6, 1), dt.date(2024, 7, 1))
    out = jobs.load_calculation_inputs_initial(spark, calc_dir)
    assert out.columns == [*model.FIXED, *names]
    assert sorted(map(_key, _dicts(out))) == sorted(map(_key, rows.values()))


def test_high_water_mark_matches_sql(spark, calc_dir):
    assert_same_rows(jobs.calculation_high_water_mark(spark, calc_dir), duck(calc_dir), jobs.CALCULATION_HIGH_WATER_MARK_SQL)


def test_merge_rules_on_small_rows(spark, tmp_path):
    # Made-up wide rows for the test.
    t0 = dt.datetime(2024, 1, 1)
    target = spark.createDataFrame(
        [("a", t0, t0, "1", "x"), ("b", t0, t0, "2", "y")],
        "calculation_oid string, created_date timestamp_ntz, last_modified_date timestamp_ntz, p string, q string",
    )
    batch = spark.createDataFrame(
        [("a", t0, dt.datetime(2024, 1, 2), "9", "new"), ("c", t0, t0, "3", "z")],
        "calculation_oid string, created_date timestamp_ntz, last_modified_date timestamp_ntz, p string, r string",
    )
    out = {r.calculation_oid: r.asDict() for r in ci.merge_changed(target, batch, dt.datetime(2024, 1, 5)).collect()}
    assert out["a"]["p"] == "9" and out["a"]["q"] == "x" and out["a"]["r"] == "new"
    assert out["b"]["r"] == "not applicable" and out["c"]["q"] == "not applicable"
    # The guard: a target row modified at or after the window end is left alone.
    out = {r.calculation_oid: r.asDict() for r in ci.merge_changed(target, batch, t0).collect()}
    assert out["a"]["p"] == "1"
    with pytest.raises(ValueError, match="repeats"):
        ci.merge_changed(target, batch.unionByName(batch), t0)


def test_names_normalise_and_values_join(spark):
    # Made-up documents for the test.
    docs = spark.createDataFrame(
        [('{"_id":{"$oid":"u1"},"created_date":{"$date":1704067200000},"last_modified_date":{"$date":"1704153600123"},'
          '"inputs":[{"name":"a.b","value":"y"},{"name":"a b","value":"x"},{"name":"N-1","value":1.50},{"name":"z","value":null},'
          '{"name":"e","value":""},{"name":null,"value":3}]}',),
         ('{"_id":{"$oid":""}}',), ('{"_id":{"$oid":"u2"},"last_modified_date":{"$date":1.5}}',), ('{"_id": ',)],
        "json_string string",
    )
    parsed = ci.parse_documents(docs)
    reasons = sorted(str(r.reject_reason) for r in parsed.collect())
    assert reasons == ["None", "bad_modified_date", "malformed_json", "missing_oid"]
    batch, names = ci.batch_rows(ci.accepted_documents(docs), dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    row = batch.collect()[0].asDict()
    assert names == ["a_b", "e", "n__1", "z"]
    assert (row["a_b"], row["e"], row["n__1"], row["z"]) == ("xy", "not applicable", "1.5", "unknown")
    assert row["last_modified_date"] == dt.datetime(2024, 1, 2, 0, 0, 0, 123000)


def test_attribute_names_new_names_and_history_match_model(spark, calc_dir, docs):
    names = {}
    for js, oid, c, m, inputs in docs:
        for n, _ in inputs:
            if n is not None:
                names.setdefault(model.norm(n), [set(), set()])
                names[model.norm(n)][0].add(n)
                names[model.norm(n)][1].add(oid)
    got = {(r.inputs_name, r.spellings, r.documents, r.clashes_fixed) for r in jobs.calculation_attribute_names(spark, calc_dir).collect()}
    assert got == {(n, len(s), len(d), n in model.FIXED) for n, (s, d) in names.items()}

    june = {model.norm(n) for d in model.in_window(docs, dt.date(2024, 6, 1), dt.date(2024, 7, 1)) for n, _ in d[4] if n is not None}
    cols = {c.lower() for c in pq.read_table(f"{calc_dir}/calculation_inputs.parquet").column_names}
    assert {r.inputs_name for r in jobs.new_calculation_attributes(spark, calc_dir).collect()} == {n for n in june if n.lower() not in cols}

    versions = {}
    for js, oid, c, m, inputs in docs:
        versions.setdefault(oid, set()).add((m, c, tuple(inputs)))
    want = {}
    for oid, vs in versions.items():
        prev = {}
        for m, c, inputs in sorted(vs, key=lambda v: (v[0], repr(v))):
            by_name = {}
            for n, v in inputs:
                if n is not None:
                    by_name.setdefault(model.norm(n), []).append(v if v is not None else "unknown")
            for n, cell in model.cells(by_name).items():
                cell = "".join(sorted(set(by_name[n])))
                cnt = want.setdefault((oid, n), [0, 0])
                cnt[0] += 1
                if n in prev and prev[n] != cell:
                    cnt[1] += 1
                prev[n] = cell
    got = {(r.calculation_oid, r.inputs_name): [r.versions, r.changes] for r in jobs.calculation_value_history(spark, calc_dir).collect()}
    assert got == want


def test_check_target_matches_sql(spark, calc_dir):
    assert_same_rows(jobs.check_calculation_target(spark, calc_dir), duck(calc_dir), jobs.CHECK_CALCULATION_TARGET_SQL)


def test_merge_rewrites_only_touched_months(spark, tmp_path):
    import os

    # Made-up wide rows for the test.
    t1, t2 = dt.datetime(2024, 1, 10), dt.datetime(2024, 2, 10)
    schema = "calculation_oid string, created_date timestamp_ntz, last_modified_date timestamp_ntz, p string"
    target = spark.createDataFrame([("a", t1, t1, "1"), ("b", t2, t2, "2"), ("c", t2, t2, "3")], schema)
    path = str(tmp_path / "wide")
    ci.write_target(target, path)
    january = sorted(os.listdir(os.path.join(path, "created_month=202401")))
    # "b" gets a new value and a new column; "c" moves to March (its creation time changed).
    batch = spark.createDataFrame(
        [("b", t2, dt.datetime(2024, 2, 20), "9", "x"), ("c", dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2), "3", "y")],
        schema + ", q string",
    )
    out = {r.calculation_oid: r.asDict() for r in ci.merge_into_target(spark, path, batch, dt.datetime(2024, 4, 1)).collect()}
    assert sorted(os.listdir(os.path.join(path, "created_month=202401"))) == january
    assert out["a"]["q"] == "not applicable" and out["b"]["p"] == "9" and out["b"]["q"] == "x"
    assert out["c"]["created_date"] == dt.datetime(2024, 3, 1) and len(out) == 3


def test_window_prefilter_keeps_every_document_of_the_window(spark, calc_dir):
    from ledgerflow.sources.tables import read_named

    calcs = read_named(spark, calc_dir, "calculations")
    lo, hi = dt.date(2024, 6, 1), dt.date(2024, 6, 16)
    direct = ci.in_window(ci.accepted_documents(calcs), lo, hi)
    fast = ci.documents_in_window(calcs, lo, hi)
    assert sorted(map(repr, fast.collect())) == sorted(map(repr, direct.collect()))
    # Made-up documents: quoted and spaced times and an escaped key all stay in the window.
    odd = spark.createDataFrame(
        [('{"_id":{"$oid":"a"},"last_modified_date":{"$date":" 1717243200000"}}',),
         ('{"_id":{"$oid":"b"},"last_modified_date":{"\\u0024date":1717243200000}}',),
         ('{"_id":{"$oid":"c"},"last_modified_date":{"$date":1}}',)],
        "json_string string",
    )
    assert sorted(r.calculation_oid for r in ci.documents_in_window(odd, lo, hi).collect()) == ["a", "b"]


def test_daily_calculation_replay_matches_model(spark, calc_dir, docs):
    target, target_names = _target_rows(calc_dir)
    names = target_names
    for day in range(20, 31):
        as_of = dt.date(2024, 6, day)
        start = max(r["last_modified_date"] for r in target).date()
        rows, batch_names = model.batch(docs, start, as_of + dt.timedelta(days=1))
        if rows:
            target, names = model.merge(target, names, rows, batch_names, dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time()))
    out = jobs.replay_calculation_batches(spark, calc_dir)
    assert out.columns == [*model.FIXED, *sorted(names)]
    assert sorted(map(_key, _dicts(out))) == sorted(map(_key, target))


def test_value_history_across_range_partitions(spark):
    # Made-up versions of one document: 400 versions whose value flips every 7th version,
    # split over many range partitions; a second document with a single version.
    rows = []
    for i in range(400):
        ms = 1704067200000 + i * 1000
        rows.append((f'{{"_id":{{"$oid":"hot"}},"last_modified_date":{{"$date":{ms}}},"inputs":[{{"name":"A","value":{i // 7}}}]}}',))
    rows.append(('{"_id":{"$oid":"cold"},"last_modified_date":{"$date":1704067200000},"inputs":[{"name":"A","value":1}]}',))
    docs = ci.accepted_documents(spark.createDataFrame(rows, "json_string string").repartition(13))
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        got = {(r.calculation_oid, r.inputs_name): (r.versions, r.changes) for r in ci.value_history(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == {("hot", "a"): (400, 399 // 7), ("cold", "a"): (1, 0)}


def test_attribute_name_queries_match_sql(spark, calc_dir):
    con = duck(calc_dir)
    assert_same_rows(jobs.calculation_attribute_names(spark, calc_dir), con, jobs.CALCULATION_ATTRIBUTE_NAMES_SQL)
    assert_same_rows(jobs.new_calculation_attributes(spark, calc_dir), con, jobs.NEW_CALCULATION_ATTRIBUTES_SQL)


def test_long_and_pivot_match_sql(spark, calc_dir):
    con = duck(calc_dir)
    assert_same_rows(jobs.calculation_inputs_long(spark, calc_dir), con, jobs.CALCULATION_INPUTS_LONG_SQL)
    assert_same_rows(jobs.pivot_calculation_inputs(spark, calc_dir), con, jobs.PIVOT_CALCULATION_INPUTS_SQL)


def made_up_document(oid, values, day):
    """A document version modified on a day of May 2024, as JSON text."""
    items = ",".join(f'{{"name":"{n}","value":"{v}"}}' for n, v in values.items())
    millis = 1714521600000 + (day - 1) * 86_400_000
    return (f'{{"_id":{{"$oid":"{oid}"}},"created_date":{{"$date":1714521600000}},"last_modified_date":{{"$date":{millis}}},"inputs":[{items}]}}',)


def load_days(spark, target, load, days):
    for day in days:
        out = load(target, dt.date(2024, 5, day), dt.date(2024, 5, day))
    return {r[ci.KEY]: r.asDict() for r in out.collect()}


def test_a_load_adds_many_names_at_once(spark):
    many = {f"n{i}": f"v{i}" for i in range(400)} | {"it`s": "odd"}
    docs = spark.createDataFrame([made_up_document("a", {"n1": "old", "gone": "x"}, 1), made_up_document("b", {"n2": "b2"}, 1), made_up_document("a", many, 2)], "json_string string")
    target = f"{run_folder(spark, 'many-names')}/table"
    rows = load_days(spark, target, lambda t, lo, hi: ci.load_calculation_inputs(spark, t, docs, "m", lo, hi), [1, 2])
    assert len(rows["a"]) == 3 + 402
    assert {n: rows["a"][n] for n in many} == many and rows["a"]["gone"] == "x"
    assert rows["b"]["n2"] == "b2" and rows["b"]["n3"] == rows["b"]["it`s"] == "not applicable"


def test_loads_from_landed_documents_read_only_their_days(spark):
    docs = spark.createDataFrame([made_up_document(f"d{i % 5}", {"k": f"v{i}"}, 1 + i // 4) for i in range(20)] + [("{",)], "json_string string")
    folder = run_folder(spark, "landed")
    for part in (docs, docs.limit(7)):  # a repeated batch adds nothing
        landing.land_batch(part, f"{folder}/landed", f"{folder}/quarantine")
    assert landing.read_landed(spark, f"{folder}/landed").count() == 20
    assert spark.read.parquet(f"{folder}/quarantine").count() == 1
    raw = load_days(spark, f"{folder}/raw", lambda t, lo, hi: ci.load_calculation_inputs(spark, t, docs, "m", lo, hi), [1, 3, 4])
    landed = load_days(spark, f"{folder}/from-landed", lambda t, lo, hi: landing.load_landed_inputs(spark, t, f"{folder}/landed", "m", lo, hi), [1, 3, 4])
    assert landed == raw
    plan = landing.landed_between(spark, f"{folder}/landed", dt.date(2024, 5, 3), dt.date(2024, 5, 4))._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*modified_day", plan) and "from_json" not in plan


def test_loads_leave_no_staged_data(spark):
    docs = spark.createDataFrame([made_up_document("a", {"k": "1"}, 1)], "json_string string")
    root = Path(checkpoint_root(spark).removeprefix("file:")) / "ledgerflow"
    files = lambda: set(root.rglob("*.parquet"))
    before = files()
    table = ci.load_calculation_inputs(spark, f"{run_folder(spark, 'left')}/left/table", docs, "m", dt.date(2024, 5, 1), dt.date(2024, 5, 1))
    assert table.count() == 1
    assert {p for p in files() - before if "/left/table/" not in str(p)} == set()
