"""Removal of repeated passages by content-defined chunks of lines.

A document's lines are joined into chunks whose borders depend only on the lines beside them, so the
same passage is cut alike wherever it stands: a rolling hash over the hashes of neighbouring lines
decides, the likelier the more words a line has, and a line of ten words or more is a chunk of its
own. So a passage loses only a few words at its ends to chunks that hold other lines, too. Chunks
that occur more than once anywhere are compared byte for byte. Runs of repeated chunks that hold
enough words are removed, except from the document with the smallest id, which keeps its first copy.

Null texts stay null, empty ones empty. Short repeated lines stay where they are."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

LONG_LINE_WORDS = 10


def line_chunks(text: str) -> list[list[str]]:
    """Lines of a text in chunks of about ten words or one longer line; a border falls where a
    rolling hash of two lines says so."""
    chunks: list[list[str]] = []
    previous, closed = 0, True
    for line in text.split("\n"):
        own = xxhash.xxh3_64_intdigest(line)
        words = len(line.split(None, LONG_LINE_WORDS))
        long = words >= LONG_LINE_WORDS
        if closed or long or ((31 * previous + own) >> 33) % LONG_LINE_WORDS < words:
            chunks.append([])
        chunks[-1].append(line)
        previous, closed = own, long
    return chunks


def chunk_key(lines: list[str]) -> int:
    """A signed 64-bit hash of a chunk's text."""
    return xxhash.xxh3_64_intdigest("\n".join(lines)) - (1 << 63)


def repeated_chunks(rows: DataFrame) -> DataFrame:
    """Keys of chunks that occur more than once, with the id that keeps its first copy (``owner``).

    Chunks of one key must have equal bytes: their least and greatest texts are the same."""

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, text in zip(batch["id"], batch["text"]):
                keyed: dict[int, list] = {}
                for lines in line_chunks(text):
                    keyed.setdefault(chunk_key(lines), [doc, "\n".join(lines), 0])[2] += 1
                found += [(key, *row) for key, row in keyed.items() if row[1].strip()]
            yield pd.DataFrame(found, columns=["key", "id", "chunk", "n"])

    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInPandas(chunks, f"key long, id {id_type}, chunk string, n long")
    grouped = found.groupBy("key").agg(F.min("id").alias("owner"), F.sum("n").alias("n"), F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
    return grouped.where("n > 1 and least = greatest").select("key", "owner")


def without_repeats(text: str, owned: dict[int, bool], least_words: int) -> tuple[str, int]:
    """The text without long runs of repeated chunks, and how many lines went.

    ``owned`` tells of each repeated chunk whether this document keeps its first copy."""
    kept: list[str] = []
    run: list[str] = []
    seen: set[int] = set()
    removed = 0

    def close() -> int:
        long_enough = sum(len(line.split()) for line in run) >= least_words
        if not long_enough:
            kept.extend(run)
        gone = len(run) if long_enough else 0
        run.clear()
        return gone

    for lines in line_chunks(text):
        key = chunk_key(lines)
        if key in owned and (not owned[key] or key in seen):
            run.extend(lines)
        else:
            removed += close()
            kept.extend(lines)
        seen.add(key)
    removed += close()
    return "\n".join(kept), removed


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 30, other_cols: Sequence[str] = ()) -> DataFrame:
    """``id_col``, ``text`` without repeated passages, ``removed_lines`` and ``other_cols`` of every row.

    Rows without an id keep their text as it is."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(k, doc) for doc, text in zip(batch["id"], batch["text"]) for k in {chunk_key(c) for c in line_chunks(text)}]
            yield pd.DataFrame(found, columns=["key", "id"])

    filled = rows.where("text is not null and id is not null")
    repeats = repeated_chunks(filled)
    owned = (
        filled.mapInPandas(keys, f"key long, id {id_type}")
        .join(repeats, "key")
        .groupBy("id")
        .agg(F.collect_list(F.struct("key", (F.col("id") == F.col("owner")).alias("owned"))).alias("repeats"))
    )

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                (text, 0) if text is None or repeats is None else without_repeats(text, {r["key"]: r["owned"] for r in repeats}, least_words)
                for text, repeats in zip(batch["text"].to_pylist(), batch["repeats"].to_pylist())
            ]
            changed = [pa.array([r[0] for r in results], pa.string()), pa.array([r[1] for r in results], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["id"], *changed, batch["others"]], ["id", "text", "removed_lines", "others"])

    others = F.struct(F.lit(True).alias("_"), *other_cols)
    joined = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), others.alias("others")).join(owned, "id", "left")
    schema = StructType([joined.schema["id"], StructField("text", StringType()), StructField("removed_lines", LongType()), joined.schema["others"]])
    cleaned = joined.mapInArrow(rebuild, schema)
    return cleaned.select(F.col("id").alias(id_col), "text", "removed_lines", *[F.col("others")[c].alias(c) for c in other_cols])
