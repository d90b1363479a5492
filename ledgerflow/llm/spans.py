"""Shared form of text scanners: spans found in documents, and digests of them.

A span is ``(kind, start, end, base)``: code point offsets with an exclusive end, and whether
one of the fixed patterns found it (``base``) or the scanner's own method added it."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:int,end:int,base:boolean>>"


class Covered:
    """Stretches of a text that are already taken, for lookups that don't visit them all."""

    def __init__(self, stretches: Iterable[tuple[int, int]]):
        ordered = sorted(stretches)
        self.starts = [start for start, _ in ordered]
        self.ends = list(accumulate((end for _, end in ordered), max))

    def holds(self, start: int, end: int) -> bool:
        """Whether one stretch holds all of this one."""
        i = bisect_right(self.starts, start)
        return i > 0 and self.ends[i - 1] >= end

    def meets(self, start: int, end: int) -> bool:
        """Whether a stretch overlaps this one."""
        i = bisect_left(self.starts, end)
        return i > 0 and self.ends[i - 1] > start


def scan_documents(docs: DataFrame, id_col: str, text_col: str, find: Callable[[str], list[tuple]], item: str = SPAN) -> DataFrame:
    """Apply ``find`` to every whole text and return ``id_col`` with its ``spans``.

    A null text counts as empty. Other columns of ``docs`` are not read."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "spans": [find(t) if t else [] for t in batch["text"]]})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(scan, f"id {id_type}, spans {item}").withColumnRenamed("id", id_col)


def count_kind(spans: Column, kind: str) -> Column:
    """How many base spans have this kind."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest_columns(spans: Column, counts: Sequence[tuple[str, str]]) -> list[Column]:
    """One count per ``(column, kind)``, the SHA-256 of the base spans and the text of all spans."""
    return [
        *[count_kind(spans, kind).alias(name) for name, kind in counts],
        F.sha2(span_text(F.filter(spans, lambda s: s["base"])), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
    ]


def in_order(spans: Iterable[tuple], kinds: Sequence[str]) -> list[tuple]:
    """Sort spans by start, then by the position of their kind in ``kinds``."""
    rank = {k: i for i, k in enumerate(kinds)}
    return sorted(spans, key=lambda s: (s[1], rank[s[0]], s[2]))
