"""The corpus jobs: each reads the ``documents`` table of a folder and returns one row per document.

Vocabulary files lie in the folder that the environment variable TOKENIZER_DIR
names on the machine that starts the job; tasks get their content from there.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (bpe, exact_dedup, jaccard_join, language_model, line_dedup, merkle, mixing, personal_data,
                          sharding, token_files, toxicity, whitening)
from tidemark.llm.text import read_documents
from tidemark.session import scratch_dir


def vocabulary(name: str) -> str:
    """Content of a vocabulary file."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_dedup.mark_repeats(read_documents(spark, data_dir)).drop("repeated")


def token_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids, and say where each document stands in the files."""
    path = scratch_dir(spark, "tokens")
    token_files.write_tokens(read_documents(spark, data_dir), vocabulary("word_bpe_49k.json"), path)
    return token_files.read_documents_back(spark, path)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the texts decoded from them."""
    return bpe.round_trip_digests(read_documents(spark, data_dir), vocabulary("byte_bpe_50k.json"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of each document."""
    return mixing.mix_sources(read_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement of every document in one of 40 shards of equal row counts."""
    return sharding.assign_shards(read_documents(spark, data_dir), 40)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    groups = jaccard_join.similar_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def fold(parts: int) -> Column:
    """A fixed part, from 0 on, of each document by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    scored = toxicity.score_toxicity(read_documents(spark, data_dir), labels, fold(5) != 0)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the long lines that many documents repeat."""
    cleaned = line_dedup.drop_repeated_lines(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of all documents and of edited copies, and how like they are."""
    return merkle.compare_with_edits(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    scored = language_model.score_texts(read_documents(spark, data_dir), fold(10) != 0, fold(10) == 1)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading four whitened components of every embedding."""
    return whitening.whiten(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document, with the words that disclose it."""
    base = F.filter("spans", lambda x: x["kind"].isin(*[kind.name for kind in personal_data.KINDS]))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = personal_data.find_personal_data(read_documents(spark, data_dir))
    return found.select("doc_id", *[count(kind.name) for kind in personal_data.KINDS], F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
