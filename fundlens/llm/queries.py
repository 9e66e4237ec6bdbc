"""Runnable jobs over the text tables: one function per query, each taking ``(spark, folder)``.

``folder`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``
as ``{name}.parquet``.  Each job reads its whole tables and returns one summary row per
document, page, section or match; the operators themselves return texts and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import (
    decontamination,
    licenses,
    line_quality,
    main_text,
    near_duplicates,
    personal_data,
    tokens,
    top_k,
    toxicity,
    url_trust,
    whitening,
)

#: Documents that score at least this much are taken for toxic.
TOXIC = 0.7
#: Stands in for a secret that a production run passes as the environment variable.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "fundlens")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def rank_file() -> bytes:
    return tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def held_out() -> Column:
    """A third of the documents, whose labels are kept for measuring accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def learned_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The model of the labels that are not held out."""
    known = F.broadcast(toxicity.label_sample(labels.where(~held_out())))  # 12,000 ids at most
    return toxicity.learn(documents.select("doc_id", "text").join(known, "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, with the held-out third marked."""
    documents = table(spark, folder, "documents")
    scores = toxicity.toxicity(documents, learned_toxicity(documents, table(spark, folder, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    vectors = top_k.quantised(table(spark, folder, "embeddings"))
    return top_k.top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, 10)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    found = licenses.license_scan(table(spark, folder, "documents"))
    joined = {c: F.array_join(c, ",") for c in ("base_labels", "labels")}
    return found.withColumns(joined)


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of each document, for budgets by section."""
    return tokens.section_tokens(table(spark, folder, "documents"), rank_file())


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document is in."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with surrogates for its personal data and secrets."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return personal_data.replace_personal_data(documents, SURROGATE_KEY)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    texts = main_text.main_text(table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's URL judged by the rules, or else by the links between hosts that the pages hold."""
    pages = table(spark, folder, "pages")
    judged = url_trust.judge(pages, url_trust.page_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, with a digest of the items found in it."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each document, with digests of its ids and of the decoded bytes."""
    encoded = tokens.encode(table(spark, folder, "documents"), rank_file())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on up to eight main directions with variance 1, one row for each direction."""
    vectors = table(spark, folder, "embeddings")
    model = whitening.fit(vectors, 8)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    error = whitening.identity_error(vectors, model)
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"),
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Simple measures of each document, and whether enough of it is left without its source's boilerplate."""
    return line_quality.line_quality(table(spark, folder, "documents"))
