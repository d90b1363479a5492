"""Turns raw documents into packed training sequences.

Each stage reads what the one before it kept. All but the last return the columns of the documents
table; the last returns the packed pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import find_contamination
from ledgerflow.llm.language import UNDETERMINED, identify_language, learn_languages
from ledgerflow.llm.lines import remove_repeated_passages
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.similar_documents import similar_documents
from ledgerflow.sources.sinks import stage
from ledgerflow.sources.tables import read_named


def with_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``: the ``doc_id``, or a number beyond ordinary ids made from the text where there is none."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn("row_key", F.coalesce(F.col("doc_id").cast("long"), made))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; the others get the language found where theirs is missing.

    Where no document is labelled, no language can be learned and all documents stay."""
    model = learn_languages(docs)
    if not model.languages:
        return docs
    keyed = with_key(docs)
    found = identify_language(keyed, model, id_col="row_key").groupBy("row_key").agg(F.min("lang_pred").alias("lang_pred"))
    known = keyed.join(found, "row_key").where(F.col("lang_pred") != UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; documents of which nothing remains go."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    cleaned = remove_repeated_passages(with_key(docs), id_col="row_key", other_cols=others).where("trim(text) <> ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id, and one row of each id."""
    keyed = with_key(docs)
    kept = similar_documents(keyed, id_col="row_key").where(F.col("row_key") == F.col("component_id"))
    found = keyed.join(kept.select("row_key"), "row_key", "left_semi")
    # Only rows that share their id are gathered, so the other texts don't move again.
    repeated = keyed.groupBy("row_key").count().where("count > 1").select("row_key")
    single = found.join(repeated, "row_key", "left_anti").select(*docs.columns)
    first = found.join(repeated, "row_key", "left_semi").groupBy("row_key").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return single.unionByName(first.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold any window of a benchmark item."""
    keyed = with_key(docs)
    hit = find_contamination(keyed, read_named(spark, sf_dir, "benchmark"), id_col="row_key").where(F.size("hits") > 0)
    return keyed.join(hit.select("row_key"), "row_key", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what remains into sequences of at most 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read again."""
    docs = read_named(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
