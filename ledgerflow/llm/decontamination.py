"""Benchmark decontamination by a prefix-filtered set join, in DataFrame functions only.

Benchmark items are cut into windows of consecutive words. A document contains a window only if it
contains the window's rarest word, so that word is the window's necessary prefix: documents are
joined to windows on it alone. Length and position bounds then drop windows that can't lie in the
document, and the rest is compared word by word at the exact place.

A document without words (null or empty text) is never hit; an item without words has no window.
Items with equal windows all count. Repeated documents get equal results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stage

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text as an array: runs of letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_WORD), "")


def benchmark_windows(benchmark: DataFrame, window_words: int, id_col: str, text_col: str) -> DataFrame:
    """Distinct windows: ``text`` (its lower-case words), ``length`` and the ``items`` it comes from."""
    items = benchmark.select(
        F.col(id_col).cast("string").alias("item"), words_of(F.translate(F.col(text_col), UPPER, LOWER)).alias("words")
    ).where(F.size("words") > 0)
    last_start = F.greatest(F.size("words") - window_words, F.lit(0)) + 1
    starts = items.select("item", "words", F.explode(F.sequence(F.lit(1), last_start)).alias("start"))
    windows = starts.select("item", F.slice("words", F.col("start"), window_words).alias("words"))
    return windows.groupBy(F.array_join("words", " ").alias("text"), F.size("words").alias("length")).agg(
        F.collect_set("item").alias("items")
    )


def rarest_words(windows: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """Each window with its ``rarest`` word, counted over all documents, and that word's ``place``."""
    placed = windows.select("text", F.posexplode(F.split("text", " ")).alias("place", "word"))
    placed = placed.withColumn("word", F.lower("word"))
    asked = stage(placed.select("word").distinct(), "window-words")
    in_docs = docs.select(F.explode(words_of(F.col(text_col))).alias("word")).select(F.lower("word").alias("word"))
    counts = in_docs.join(asked, "word").groupBy("word").count()
    ranked = placed.join(counts, "word", "left").groupBy("text").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), F.col("word"), F.col("place"))).alias("first")
    )
    return windows.join(ranked, "text").select("text", "length", "items", F.col("first.word").alias("rarest"), F.col("first.place").alias("place"))


def covered_words(hits: Column) -> Column:
    """How many word positions the ``(start, length)`` ranges of an array cover together."""
    return F.aggregate(
        F.array_sort(F.transform(hits, lambda h: F.struct(h["start"].alias("start"), h["length"].alias("length")))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda a, h: F.struct(
            (a["n"] + F.greatest(h["start"] + h["length"] - F.greatest(a["end"], h["start"]), F.lit(0))).alias("n"),
            F.greatest(a["end"], h["start"] + h["length"]).alias("end"),
        ),
        lambda a: a["n"],
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark windows in every whole document.

    Returns ``id_col``, ``n_words`` and ``hits``: an array of ``(start, length, items)``, one for
    each place where a window occurs, with ``start`` counted in words from 0."""
    windows = benchmark_windows(benchmark, window_words, item_col, item_text_col)
    # Stored, so that Spark knows its size and may send it to the executors by its own threshold.
    ranked = stage(rarest_words(windows, docs, text_col), "ranked-windows")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    words = texts.select("id", words_of(F.col("text")).alias("words"))
    placed = words.select("id", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("place")
    candidates = (
        placed.join(ranked, F.lower("word") == F.col("rarest"))
        .where((start >= 0) & (start + F.col("length") <= F.col("n")))
        .groupBy("id")
        .agg(F.collect_list(F.struct(start.alias("start"), "length", ranked["text"], "items")).alias("candidates"))
    )
    both = texts.join(candidates, "id", "left").select("id", words_of(F.col("text")).alias("words"), "candidates")
    at_place = lambda words, c: F.translate(F.array_join(F.slice(words, c["start"] + 1, c["length"]), " "), UPPER, LOWER)
    # The words are bound once for each document; as a column, they could be split again for each candidate.
    confirmed = F.transform(
        F.array("words"), lambda words: F.filter(F.coalesce("candidates", F.array()), lambda c: at_place(words, c) == c["text"])
    )[0]
    hits = F.transform(confirmed, lambda c: F.struct(c["start"].alias("start"), c["length"].alias("length"), c["items"].alias("items")))
    return both.select(F.col("id").alias(id_col), F.size("words").cast("long").alias("n_words"), hits.alias("hits"))
