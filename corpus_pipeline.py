"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), works on all documents that the stage before
kept, and returns documents with their columns unchanged; the last returns the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagekit.llm import decontam, dedup, jaccard, jobs, packing, quality
from engagekit.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic and poor texts, as a model of the rated documents sees them."""
    model = quality.train_quality(docs, jobs.rated_grades(spark, tables_dir))
    return quality.select_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return dedup.keep_first_copies(docs, jobs.new_index(spark, docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontam.drop_contaminated(docs, jobs.table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the remaining documents in sequences of 4,096 tokens."""
    return packing.pack(docs, jobs.tokenizer("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next reads it."""
    docs = jobs.table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
