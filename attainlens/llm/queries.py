"""Corpus jobs: each applies one operator to its whole table.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attainlens.llm import bpe, divergence, exact_search, main_text, packing, prefix_trie, quality_model
from attainlens.llm import simhash, token_counts, toxicity, web_archive
from attainlens.llm.common import id_bucket, table, tokenizer_path
from attainlens.session import work_path

#: Scores from here on count as label 1.
THRESHOLD = 0.3


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with the byte-level network; a fifth of the labels is held out of training."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    model = quality_model.fit_quality(docs, labels.where(~held_out))
    return _scored(docs, held_out, quality_model.quality_score(spark, model, F.col("text")))


def document_encoding(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; both results as digests."""
    path = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    encoded = table(spark, tables_dir, "documents").select(
        "doc_id", bpe.encoding(spark, F.col("text"), path).alias("e"))
    return encoded.select("doc_id", "e.n_tokens", F.sha2("e.ids", 256).alias("ids_sha256"),
                          F.sha2("e.decoded", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with the subword classifier; a quarter of the labels is held out of training."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = id_bucket(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return _scored(docs, held_out, toxicity.toxicity_score(spark, model, F.col("text")))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of 4096 tokens as possible."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizer_dir))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archive back and describe the records found there."""
    path = work_path(spark, "web_archive", fresh=True)
    web_archive.write_archive(table(spark, tables_dir, "pages"), path)
    records = web_archive.read_archive(spark, path)
    return records.select("page_id", F.length("payload").cast("long").alias("payload_bytes"),
                          F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = exact_search.grid_vectors(table(spark, tables_dir, "embeddings"))
    found = exact_search.top_k(vectors, F.col("id") % 100 == 0, k=10)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose fingerprints differ in at most four bits."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Count the tokens of every document, and mark those over a model's limit."""
    path = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    text = F.col("text")
    return (table(spark, tables_dir, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    token_counts.token_count(spark, text, path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's words differ from its language's, and from those of each other source."""
    return divergence.source_divergence(table(spark, tables_dir, "documents"), min_documents=3, top_terms=200)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, tables_dir, "pages")
    return (pages.select("page_id", "url", main_text.extracted_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The openings that conversations share, with conversations rebuilt on common ones."""
    turns = prefix_trie.ordered_turns(table(spark, tables_dir, "conversations"))
    return prefix_trie.prefix_trie(prefix_trie.with_shared_openings(turns))
