"""From raw documents to training tokens: five stages, each working on what the one before kept.

Toxic documents go, one document of each near-duplicate group stays, personal data is replaced, the
sources are mixed to their weights in training order, and the result is encoded. Each stage's result
is written as Parquet and read again, so a lost executor or a stopped run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeshelf.llm import bpe, mixing, pii, simhash, toxicity
from storeshelf.llm.queries import tokenizer_file
from storeshelf.llm.text import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5."""
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.filter_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of SimHash near-duplicates."""
    return simhash.keep_one_per_group(docs, stored(simhash.near_duplicate_groups(docs), "groups"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and terms that give it away replaced by their kind."""
    text = pii.sanitised(F.col("text"), F.col("pii_spans"))
    return pii.find_personal_data(docs).withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, once per copy, in training order."""
    return mixing.training_order(docs, mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of ids and decoded text."""
    return bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
