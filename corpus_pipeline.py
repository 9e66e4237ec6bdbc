"""Prepares a corpus of documents for training: five stages, each stored before the next.

Toxic documents go, one document of each class of near-duplicates stays, documents with
benchmark passages go, personal data is replaced, and the rest is encoded as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import decontamination, near_duplicates, personal_data, queries, tokens, toxicity
from fundlens.sources.storage import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learns from the labels of ``sf_dir`` and keeps documents that score under 0.7; null and empty texts score 0."""
    return toxicity.without_toxic(docs, queries.learned_toxicity(docs, queries.table(spark, sf_dir, "labels")), queries.TOXIC)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each class of near-duplicates.

    Rows are told apart by a number of their own, not by doc_id: exact repeats of a row go,
    and a text stays if only its id is repeated.  Null and empty texts resemble nothing and stay.
    """
    document = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("document")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), document), "pipeline")
    classes = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    copies = stored(classes.where("doc_id != class_id").select(F.col("doc_id").alias("row")), "pipeline")
    return rows.join(copies, "row", "left_anti").select("document.*")


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents of which less than a twentieth is text of the benchmark in ``sf_dir``."""
    return decontamination.without_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps all documents, with surrogates in their texts and ``n_chars`` brought up to date."""
    changed = personal_data.replace_personal_data(docs, queries.SURROGATE_KEY)
    n_chars = F.when(F.col("replaced") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return changed.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens): all documents as token ids."""
    encoded = tokens.encode(docs, queries.rank_file())
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("personal_data", replace_private_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` of ``sf_dir``; each result is stored and read again."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
