"""The operators applied to stored tables: each function takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_named
from .decontamination import covered_words, find_contamination
from .language import identify_language, is_held_out, learn_languages
from .licences import scan_licences
from .lines import remove_repeated_passages
from .nearest_vectors import nearest_vectors
from .packing import pack_documents
from .pages import extract_main_text
from .personal_data import scan_personal_data
from .secrets import scan_secrets
from .similar_documents import similar_documents
from .spans import digest_columns
from .vectors import near_duplicate_vectors


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors with a cosine of at least 0.95: links of each, and the component it belongs to."""
    found = near_duplicate_vectors(read_named(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_named(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_language(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and where they stand."""
    found = scan_secrets(read_named(spark, tables_dir, "documents"))
    counts = [("n_assign", "assign"), ("n_access", "access"), ("n_hex", "hex")]
    return found.select("doc_id", *digest_columns(F.col("spans"), counts))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_named(spark, tables_dir, "pages")
    found = extract_main_text(pages.withColumn("page", F.struct("page_id", "url")), id_col="page")
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in windows of benchmark items, and of which items."""
    found = find_contamination(read_named(spark, tables_dir, "documents"), read_named(spark, tables_dir, "benchmark"))
    found = found.withColumn("items", F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"])))))
    return found.select(
        "doc_id",
        "n_words",
        covered_words(F.col("hits")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose five-word shingles overlap by three quarters or more, as components."""
    return similar_documents(read_named(spark, tables_dir, "documents"))


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already has."""
    return remove_repeated_passages(read_named(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of at most 1024 tokens."""
    return pack_documents(read_named(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in every document, where, and how their wording differs from the template."""
    found = scan_licences(read_named(spark, tables_dir, "documents"))
    return found.select("doc_id", F.size("spans").cast("long").alias("n_licences"), F.col("spans").alias("licences"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and where it stands."""
    found = scan_personal_data(read_named(spark, tables_dir, "documents"))
    counts = [("n_email", "email"), ("n_ip", "ip"), ("n_card", "card"), ("n_phone", "phone")]
    return found.select("doc_id", *digest_columns(F.col("spans"), counts))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_named(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
