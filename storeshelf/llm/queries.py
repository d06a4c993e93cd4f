"""The document jobs as functions of (spark, data_dir): each runs one operator over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeshelf.llm import (bpe, cotraining, embedding_dedup, mixing, ngram_lm, pii, quality_rules, resampling,
                            simhash, token_files, toxicity, vector_search)
from storeshelf.llm.text import held_out, read_table
from storeshelf.session import work_dir


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and the keep verdict of line-first cleaning."""
    return quality_rules.clean_lines(read_table(spark, data_dir, "documents"), with_text=False)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document the training mix takes, sorted by first position in the run."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return (mixed.withColumn("position", F.get("positions", F.lit(0)))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id")
            .select("doc_id", "size", "source_size", "target", "taken", "position"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dedup.embedding_groups(read_table(spark, data_dir, "embeddings"))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded documents."""
    return bpe.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                                with_ids=False)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the entities, and all spans."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("pii_spans", lambda s: s["kind_no"] < len(pii.KINDS))
    counts = [pii.count_kind(F.col("pii_spans"), kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.span_list(base), 256).alias("base_sha256"),
                        pii.span_list(F.col("pii_spans")).alias("spans"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids and report each one's place and digest from the files."""
    path = work_dir(spark, "token_files")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return token_files.read_tokens(spark.read.parquet(path))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores from co-trained classifiers; one fold of the labels is left for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(0))
    return (cotraining.score_quality(docs, cotraining.train_quality(docs, labels))
            .withColumn("held_out", held_out(0)))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents under a model learned from four fifths of them."""
    scores = ngram_lm.score_documents(read_table(spark, data_dir, "documents"), ~held_out(1))
    return scores.select("doc_id", held_out(1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside one fold."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out(0)))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_telling")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their wording resembles the benchmark's."""
    return resampling.draw_like(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return vector_search.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
