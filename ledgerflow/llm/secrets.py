"""Secret scans by assignment-aware lexing.

Three fixed patterns find keyword assignments, access keys and long hexadecimal strings. On top
of them a small lexer reads source and configuration syntax (``name = "literal"``,
``"name": "literal"``, ``name: literal``, ``name := literal``) into name-literal pairs, carries
constants from one name to the next (``a = "..."`` then ``password = a``) and scores each literal
by how sensitive the names are that receive it.

Null and empty texts have no spans. Every occurrence counts, repeated ones too."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame

from .spans import Covered, in_order, scan_documents

KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# A run shorter than the least length can't pass, so the pattern asks for that length at once.
HEX = re.compile(r"[0-9a-f]{24,}")

OPERATOR = re.compile(r"=>|:=|[=:]")
NAME_BEFORE = re.compile(r"([A-Za-z_$][A-Za-z0-9_.$-]*)(?:[\"'`]?\]?)\Z")
# What stands between the colon and the equals sign of a typed declaration.
TYPE = re.compile(r"[ \t]*+[&*]*+(?:'[a-z_]++[ \t]++)?[A-Za-z_][\w.]*+(?:[ \t]*+(?:\[[^\n=]*+|<[^\n=]*+|[|?!&][ \t]*+[\w.]*+))*+[ \t]*+")
VALUE_AFTER = re.compile(r"[ \t]*+(?:\"((?:[^\"\\\n]|\\.)*+)\"|'((?:[^'\\\n]|\\.)*+)'|`([^`\n]*+)`|([^\s,;\"'`(){}\[\]]++))")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
LONGEST_NAME = 128

# How strongly a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "bearer": 0.8, "auth": 0.6, "private": 0.5, "signing": 0.5,
    "encryption": 0.5, "access": 0.4, "api": 0.4, "key": 0.5,
}
PLACEHOLDER = re.compile(r"example|changeme|placeholder|dummy|redacted|your|xxx|\*\*\*|^[<$%{]", re.IGNORECASE)


def name_score(name: str) -> float:
    """Sensitivity of a name from its parts, at most 1: ``dbPassword`` 1.0, ``api_key`` 0.9, ``title`` 0."""
    return min(1.0, sum(SENSITIVE.get(p.lower(), 0.0) for p in NAME_PARTS.findall(name)))


def literal_score(value: str) -> float:
    """How much a literal looks like a generated secret: 0 for short, plain or placeholder text."""
    if len(value) < 8 or PLACEHOLDER.search(value) or " " in value:
        return 0.0
    kinds = sum(any(f(c) for c in value) for f in (str.isdigit, str.islower, str.isupper))
    if kinds < 2:
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return min(1.0, bits / 3.0)


def assignments(text: str) -> list[tuple[str, str, int, int, bool]]:
    """Name-value pairs ``(name, value, start, end, quoted)`` in text order.

    ``name: type = value`` gives the value to ``name``; if the word in the type's place sounds
    sensitive, as in ``error: password = value``, it gets the value as well."""
    found, position = [], 0
    declared: tuple[str, int, int] | None = None  # the last name before a colon, where the colon ends, and the pairs before it
    for op in OPERATOR.finditer(text):
        if op.start() < position:
            continue  # inside the previous literal
        end = op.start()
        if op[0] == ":" and text[end - 1 : end] == "?":
            end -= 1  # an optional field
        while end > position and text[end - 1] in " \t":
            end -= 1
        name = NAME_BEFORE.search(text[max(0, end - LONGEST_NAME) : end])
        names = [name[1]] if name else []
        if op[0] == "=" and declared and TYPE.fullmatch(text, declared[1], op.start()):
            names = [declared[0], *(n for n in names if name_score(n))]
            del found[declared[2] :]  # the type isn't a value
        declared = (name[1], op.end(), len(found)) if name and op[0] == ":" else None
        value = VALUE_AFTER.match(text, op.end()) if names else None
        if value:
            group = value.lastindex
            found += [(n, value[group], *value.span(group), group < 4) for n in names]
            position = value.end() if group < 4 else position
    return found


def sensitive_literals(text: str, least: float = 0.6) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    constants: dict[str, tuple[str, int, int]] = {}
    spans = set()
    for name, value, start, end, quoted in assignments(text):
        literal = (value, start, end)
        if not quoted and value in constants:
            literal = constants[value]
        constants[name] = literal
        if name_score(name) * literal_score(literal[0]) >= least:
            spans.add(literal[1:])
    return sorted(spans)


def find_secrets(text: str) -> list[tuple[str, int, int, bool]]:
    """All spans of one text: those of the fixed patterns, then literals none of them covers."""
    spans = [("assign", *m.span(), True) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span(), True) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span(), True) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        covered = Covered(s[1:3] for s in spans)
        spans += [("literal", a, b, False) for a, b in sensitive_literals(text) if not covered.holds(a, b)]
    return in_order(spans, KINDS)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every whole text: ``id_col`` and ``spans`` (see ``spans.SPAN``)."""
    return scan_documents(docs, id_col, text_col, find_secrets)
