"""Prepare a document corpus for training: filter, clean, deduplicate, decontaminate and pack it.

Each stage takes a session, the documents that its predecessor left, and the
folder of the input tables, and returns a DataFrame.  All but the last return
the columns of ``documents``.  ``run`` writes every stage's result as Parquet
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.llm.decontamination import find_passages
from telemetron.llm.line_dedup import without_boilerplate
from telemetron.llm.online_packing import pack_documents
from telemetron.llm.quality import quality_verdicts
from telemetron.llm.simhash import near_duplicates
from telemetron.llm.staging import numbered, stage


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_verdicts(docs, carry=("*",)).where("kept").select("doc.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many sources share; ``n_chars`` follows the new text."""
    cleaned = without_boilerplate(docs)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("lines_removed") > 0, F.length("doc.text").cast(docs.schema["n_chars"].dataType))
        cleaned = cleaned.withColumn("doc", F.col("doc").withField("n_chars", F.coalesce(n_chars, "doc.n_chars")))
    return cleaned.select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every near-duplicate group."""
    rows = numbered(docs, "documents")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    return _without(rows, groups.where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark passage."""
    rows = numbered(docs, "documents")
    found = find_passages(rows.select(F.col("row").alias("doc_id"), "doc.text"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(rows, found.where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return pack_documents(docs)


def _without(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose number is not a ``doc_id`` of ``found``."""
    dropped = stage(found.select(F.col("doc_id").alias("row")), "dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder`` and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
