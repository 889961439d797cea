"""Prepares a document corpus for language-model training, from raw documents to token ids.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns the documents that it keeps. The last stage
adds token ids. `run` writes every stage's result to the shared checkpoint
folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.bpe import encode_and_decode
from cadenza.llm.decontamination import drop_leaks
from cadenza.llm.exact_dedup import drop_copies
from cadenza.llm.frames import save_step, table
from cadenza.llm.near_dedup import drop_near_copies
from cadenza.llm.toxicity import drop_toxic, fit_toxicity, training_rows


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled documents finds toxic."""
    return drop_toxic(docs, fit_toxicity(training_rows(docs, table(spark, sf_dir, "labels"))))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    return drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token_ids, n_tokens and whether decoding gives the text back. TOKENIZER_DIR names the tokenizer's folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = encode_and_decode(docs, path)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.withColumn("n_tokens", F.size("token_ids")).withColumn("round_trip", same).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table and return the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
