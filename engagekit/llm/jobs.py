"""Jobs ``job(spark, tables_dir)`` that run the corpus operators over whole tables.

Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import (decontam, dedup, jaccard, licences, minhash, ngram_model, packing,
                            quality, token_files, tokens)
from engagekit.llm.personal_data import find_personal_data
from engagekit.session import run_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_index(spark: SparkSession, docs: DataFrame) -> str:
    """An empty digest index of this run, for as many texts as ``docs`` has."""
    name = f"text_digests_{uuid4().hex[:12]}"
    dedup.open_index(spark, name, run_path(spark, name), docs.count())
    return name


def rated_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = table(spark, tables_dir, "labels")
    return labels.select("doc_id", quality.grade_of(F.col("quality"), F.col("toxic")).alias("grade"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which known licence each document is or names."""
    return licences.find_licences(table(spark, tables_dir, "documents"),
                                  licences.known_licences(spark))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and whether it exceeds 2,048 tokens."""
    return tokens.count_tokens(table(spark, tables_dir, "documents"),
                               tokenizer("word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontam.find_benchmark(table(spark, tables_dir, "documents"),
                                   table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of each document and whether it is selected for training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.train_quality(docs, rated_grades(spark, tables_dir))
    return (quality.score_quality(docs, model).drop("text")
            .withColumn("selected", F.col("top_probability") >= 0.5))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text, against a new index."""
    docs = table(spark, tables_dir, "documents")
    return dedup.deduplicate(docs, new_index(spark, docs))


def token_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as coded token ids and read them back."""
    path = run_path(spark, "corpus")
    token_files.write_tokens(table(spark, tables_dir, "documents"), path,
                             tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_tokens(spark, path, digest_only=True)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents in sequences of 4,096 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"),
                        end_id=1)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return jaccard.near_duplicates(table(spark, tables_dir, "documents"))


def minhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document by MinHash, and which one is kept."""
    return minhash.minhash_duplicates(table(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a bigram model of the others."""
    return ngram_model.score_texts(table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in each document."""
    return find_personal_data(table(spark, tables_dir, "documents"))
