"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the
stage before it kept.  ``run`` writes every stage's result as Parquet and reads
it again for the next one, so a failed run loses one stage at most.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attainlens.llm import packing, quality_rules, simhash, toxicity
from attainlens.llm.common import table, tokenizer_path
from attainlens.session import work_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    good = quality_rules.quality_verdicts(docs).where("kept").select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("hash"))
    return docs.join(good, same, "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier finds toxic; all stay, with a warning, if no labels tell the classes apart."""
    model = toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels"))
    if not model.trained:
        warnings.warn("no labelled documents of both classes to learn toxicity from: all documents are kept")
        return docs
    return docs.where(toxicity.toxicity_score(spark, model, F.col("text")) < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_bits=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = table(spark, tables_dir, "documents")
    folder = work_path(spark, "corpus_pipeline", fresh=True)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
