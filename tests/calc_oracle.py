"""A plain-Python model of the calculation-input rules, used to check the Spark jobs on
small tables (brute force over collected rows)."""

from __future__ import annotations

import datetime as dt
import json
import re

EPOCH = dt.datetime(1970, 1, 1)
FIXED = ["calculation_oid", "created_date", "last_modified_date"]
NA = "not applicable"


def norm(name: str) -> str:
    return name.replace("-", "__").replace(".", "_").replace(" ", "_").lower()


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def millis(v):
    s = v if isinstance(v, str) else (str(v) if isinstance(v, int) and not isinstance(v, bool) else None)
    if s is None or not re.fullmatch(r"-?\d+", s.strip()):
        return None
    return EPOCH + dt.timedelta(milliseconds=int(s.strip()))


def parse(js: str):
    """(oid, created, modified, [(name, value)], reason)"""
    try:
        d = json.loads(js)
    except ValueError:
        return None, None, None, None, "malformed_json"
    if not isinstance(d, dict):
        return None, None, None, None, "missing_oid"
    oid = (d.get("_id") or {}).get("$oid") if isinstance(d.get("_id"), dict) else None
    if oid in (None, ""):
        return None, None, None, None, "missing_oid"
    lmd_raw = (d.get("last_modified_date") or {}).get("$date") if isinstance(d.get("last_modified_date"), dict) else None
    lmd = millis(lmd_raw)
    if lmd is None:
        return None, None, None, None, "bad_modified_date"
    cd = d.get("created_date")
    created = millis(cd.get("$date")) if isinstance(cd, dict) else None
    inputs = [(i.get("name"), text(i.get("value"))) for i in (d.get("inputs") or [])]
    return text(oid), created, lmd, inputs, None


def accepted(json_strings):
    out = []
    for js in json_strings:
        oid, c, m, inputs, reason = parse(js)
        if reason is None:
            out.append((js, oid, c, m, inputs))
    return out


def in_window(docs, lo: dt.date, hi: dt.date):
    lo_t, hi_t = dt.datetime.combine(lo, dt.time()), dt.datetime.combine(hi, dt.time())
    return [d for d in docs if lo_t <= d[3] < hi_t]


def long_rows(docs, lo, hi):
    best = {}
    for js, oid, c, m, inputs in in_window(docs, lo, hi):
        for name, value in inputs:
            if name is None:
                continue
            v = value if value is not None else "unknown"
            key = (oid, name)
            cand = (m, v, c, norm(name))
            if key not in best or cand > best[key]:
                best[key] = cand
    return {(oid, n, v, c, m) for (oid, _), (m, v, c, n) in best.items()}


def cells(rows_by_name):
    out = {}
    for n, values in rows_by_name.items():
        joined = "".join(sorted(set(values)))
        out[n] = joined if joined != "" else NA
    return out


def pivot(long):
    names = sorted({r[1] for r in long})
    groups = {}
    for oid, n, v, c, m in long:
        groups.setdefault((oid, c, m), {}).setdefault(n, []).append(v)
    table = []
    for (oid, c, m), by_name in groups.items():
        cs = cells(by_name)
        table.append({"calculation_oid": oid, "created_date": c, "last_modified_date": m, **{n: cs.get(n, NA) for n in names}})
    return table, names


def batch(docs, lo, hi):
    newest = {}
    for d in in_window(docs, lo, hi):
        if d[1] not in newest or (d[3], d[0]) > (newest[d[1]][3], newest[d[1]][0]):
            newest[d[1]] = d
    names = sorted({norm(n) for d in newest.values() for n, _ in d[4] if n is not None})
    rows = {}
    for js, oid, c, m, inputs in newest.values():
        by_name = {}
        for n, v in inputs:
            if n is not None:
                by_name.setdefault(norm(n), []).append(v if v is not None else "unknown")
        cs = cells(by_name)
        rows[oid] = {"calculation_oid": oid, "created_date": c, "last_modified_date": m, **{n: cs.get(n, NA) for n in names}}
    return rows, names


def merge(target_rows, target_names, batch_rows, batch_names, guard: dt.datetime):
    """MERGE semantics: every target row is matched on its own (a target that repeats an id
    keeps and updates each copy); unmatched batch rows are inserted."""
    names = sorted(set(target_names) | set(batch_names))
    out = [{**{n: NA for n in names}, **r} for r in target_rows]
    present = {r["calculation_oid"] for r in out}
    for t in out:
        s = batch_rows.get(t["calculation_oid"])
        if s is None:
            continue
        differs = any(t[c] != s[c] for c in ["created_date", "last_modified_date", *batch_names])
        if t["last_modified_date"] < guard and differs:
            t.update({c: s[c] for c in ["created_date", "last_modified_date", *batch_names]})
    out += [{**{n: NA for n in names}, **s} for oid, s in batch_rows.items() if oid not in present]
    return out, names
