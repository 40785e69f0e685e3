"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and calls one operator
of ``tabreg.llm``.  ``run`` writes every stage's result as Parquet to shared storage
and goes on from there, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm import mixing, packing, queries, repetition, simhash, toxicity
from tabreg.session import new_work_dir, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5; the model learns from the folder's labels."""
    model = queries.toxicity_model(spark, docs, sf_dir)
    return docs.where(toxicity.toxicity_score(model, docs["text"]) < 0.5)


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and don't mostly repeat themselves."""
    judged = repetition.repetition_quality(docs, "text", "repetition_")
    return judged.where("repetition_quality.kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_each(docs, "doc_id", "text", queries.SHINGLE_WORDS, queries.MAX_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that no source, language or topic dominates."""
    return mixing.mix(docs, "doc_id", "text", "source", "lang").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining token in training sequences."""
    tokenizer = queries.tokenizer_file(queries.TRAINING_TOKENIZER)
    return packing.pack(docs, "doc_id", "text", tokenizer, queries.END_ID, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = queries.documents(spark, sf_dir), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name.replace(' ', '-')}")
    return docs
