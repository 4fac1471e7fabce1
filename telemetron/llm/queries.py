"""Corpus jobs: each reads tables from a folder and applies one operator to all of their rows."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.llm import (
    decontamination,
    filter_audit,
    lattice_lm,
    licenses,
    line_dedup,
    online_packing,
    paragraph_dedup,
    quality,
    secrets_scan,
    simhash,
    surrogates,
    token_matrices,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return line_dedup.without_boilerplate(_documents(spark, folder)).select("doc.doc_id", "doc.text", "lines_removed")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of likely secrets in every document."""
    kinds = F.array(*map(F.lit, ("assign", "access", "hex", "random")))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    return secrets_scan.scan(_documents(spark, folder)).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("known", "random"))).alias("spans"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.quality_verdicts(_documents(spark, folder)).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies after packing, with a checksum of its ids."""
    return online_packing.pack_documents(_documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, folder))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items whose passages occur in each document, and the words that they cover there."""
    found = decontamination.find_passages(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that occur, exactly or nearly, more than once in the corpus."""
    return paragraph_dedup.repeated_paragraphs(_documents(spark, folder))


def token_matrices_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return token_matrices.token_matrices(_documents(spark, folder))


def filter_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in each language, at every step of every order."""
    return filter_audit.filter_interactions(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document, learned from the six of seven documents that are not held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return lattice_lm.score_texts(_documents(spark, folder), held_out)


def text_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every web page and document.

    Pages lie in the folders of their addresses, documents in one folder for
    each source.  ``doc_id`` is the number of the page or document; ``table``
    tells which of the two.
    """
    address = F.regexp_replace(F.regexp_replace("url", "[?#].*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        F.lit("pages").alias("table"), F.col("page_id").alias("id"), address.alias("path"), F.col("html").alias("text"))
    docs = _documents(spark, folder).select(
        F.lit("documents").alias("table"), F.col("doc_id").alias("id"),
        F.concat_ws("/", F.coalesce("source", F.lit("")), F.col("doc_id").cast("string")).alias("path"), "text")
    found = licenses.license_scan(pages.unionByName(docs).select(F.struct("table", "id").alias("doc_id"), "path", "text"))
    return found.select(F.col("doc_id.id").alias("doc_id"), "doc_id.table", "path", "license", "cosine", "inherited_from")


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in place of personal data.

    The setting ``telemetron.surrogate.key`` holds the secret key, which gives
    the same surrogates in every run.  Where it is unset, each run takes a new
    random one.
    """
    key = spark.conf.get("telemetron.surrogate.key", None) or secrets.token_hex(32)
    return surrogates.pseudonymize(_documents(spark, folder), key).select("doc.doc_id", "doc.text", "replaced")
