"""The text operators applied to the tables of a data folder.

Each function takes the session and a folder with ``documents.parquet``,
``labels.parquet``, ``pages.parquet``, ``embeddings.parquet`` and ``benchmark.parquet``, and returns
a row for every document, page or vector (the search returns the best matches of its queries, the
audit of filters a row for every step of every order).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm import clustering, decontamination, filter_audit, html_text, licenses, mixing, packing, repetition, simhash
from tabreg.llm import toxicity, unigram_count, url_filter
from tabreg.sources.tables import read_table

#: Words of a shingle and most differing bits for near-duplicates.
SHINGLE_WORDS, MAX_DISTANCE = 3, 2
TRAINING_TOKENIZER, END_ID, SEQUENCE_TOKENS = "word_bpe_49k.json", 1, 2048


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(documents(spark, data_dir), "doc_id", "text", SHINGLE_WORDS, MAX_DISTANCE)


def repetition_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document, and whether it is kept."""
    return repetition.repetition_quality(documents(spark, data_dir).select("doc_id", "text"), "text").select("doc_id", "quality.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences."""
    return packing.pack(documents(spark, data_dir), "doc_id", "text", tokenizer_file(TRAINING_TOKENIZER), END_ID, SEQUENCE_TOKENS)


def held_out(doc_id: str) -> Column:
    """A fifth of all documents, by a checksum of the id; their labels are never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id"))
    return toxicity.fit_toxicity(docs, labels, "doc_id", "text", "toxic")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out labels."""
    docs = documents(spark, data_dir)
    score = toxicity.toxicity_score(toxicity_model(spark, docs, data_dir), docs["text"])
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics get tempered shares."""
    docs = documents(spark, data_dir).select("doc_id", "text", "source", "lang")
    return mixing.mix(docs, "doc_id", "text", "source", "lang").select("doc_id", "source", "lang", "mix.*")


#: Hosts and path beginnings that are allowed or blocked.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
PIECES = "piece_bpe_32k.model"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(documents(spark, data_dir), "doc_id", "text")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), "url", rules).drop("url")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document under the piece vocabulary's scores."""
    docs = documents(spark, data_dir)
    return docs.select("doc_id", unigram_count.token_count(tokenizer_file(PIECES), docs["text"]).alias("n_tokens"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    found = pages.select("page_id", "url", html_text.main_text(pages["html"]).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with its distance and the inertia."""
    return clustering.cluster_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in every order, per language."""
    return filter_audit.audit_filters(documents(spark, data_dir), read_table(spark, data_dir, "labels"), "doc_id", "text", "lang")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark's items, and in which."""
    items = read_table(spark, data_dir, "benchmark")
    found = decontamination.find_passages(documents(spark, data_dir), "doc_id", "text", items, "item_id", "text")
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
