"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attainlens.session import checkpoint_root

#: A word is a run of characters other than ASCII white space.
ASCII_SPACE = r"[\x20\x09-\x0D]+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def materialised(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, on the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def sorted_join(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the corpus.

    Spark would broadcast a side that is small once compressed, but unpacked it can fill the driver's memory.
    """
    return left.join(right.hint("merge"), on, how)


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """A stable bucket of an id, the same on every run: crc32 of its decimal text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets
