"""The corpus operators applied to stored tables.

Each function takes (spark, data folder) and reads the tables ``documents``,
``embeddings``, ``pages`` or ``benchmark`` there.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import (
    context_tree,
    decontamination,
    filter_audit,
    language,
    licences,
    mixing,
    repeated_passages,
    set_links,
    source_audit,
    token_counts,
    top_scores,
    vector_links,
    web_archive,
)
from clicklens.settings import run_dir
from clicklens.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def duckdb_sql(name: str) -> str:
    """DuckDB SQL that computes the rows of an operator's query over the stored tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text()


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 4096 tokens.

    Each run starts an empty cache, so what it does never depends on earlier runs.
    """
    tokenizer = f"file://{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = read(spark, data_dir, "documents")
    counts = token_counts.token_counts(docs, "doc_id", "text", tokenizer, run_dir(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document by 35-word passage de-duplication, and a digest of what stays."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.without_repeated_passages(docs, "text", 35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with licence sentences, and the licences that these name."""
    return licences.find_licences(read(spark, data_dir, "documents"), "doc_id", "text")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of sources to target weights takes of every document."""
    mix, sizes = mixing.mix_sources(read(spark, data_dir, "documents"), "doc_id", "text", "source")
    taken = mix.groupBy("id").agg(F.sum("n_words").alias("taken"))
    return sizes.join(taken, "id", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record type, size and digest of every page, as read back from the archives it was written to."""
    path = run_dir(spark, "page-archive")
    web_archive.write_archive(read(spark, data_dir, "pages"), path, "2026-01-01T00:00:00Z")
    return (
        web_archive.read_archive(spark, path)
        .where("last")
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept for testing, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read(spark, data_dir, "documents")
    found = language.identify_languages(docs, "doc_id", "text", "lang", ~held_out(3, 1))
    return found.withColumnRenamed("id", "doc_id").select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold half or more of a benchmark item, with the item."""
    docs, benchmark = read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    return decontamination.contaminated(docs, "doc_id", "text", benchmark, "item_id", "text").withColumnsRenamed(
        {"id": "doc_id", "item": "item_id"}
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under models of six sevenths of them."""
    scores = context_tree.score_texts(read(spark, data_dir, "documents"), "doc_id", "text", ~held_out(7, 2))
    scores = scores.withColumnRenamed("id", "doc_id")
    return scores.select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings of one label with a cosine of 0.93 or more."""
    vectors = read(spark, data_dir, "embeddings")
    return vector_links.link_vectors(vectors, "vec_id", "embedding", "label", 0.93).withColumnRenamed("id", "vec_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of documents that share 80% or more of their five-word shingles."""
    docs = read(spark, data_dir, "documents")
    return set_links.link_texts(docs, "doc_id", "text").withColumnRenamed("id", "doc_id")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, pair by pair and term by term."""
    return source_audit.audit_sources(read(spark, data_dir, "documents"), "text", "lang", "source")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth embedding."""
    return top_scores.top_scores(read(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove of each source, for every order of applying them."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    return filter_audit.audit_filters(docs, "doc_id", "text", "source", labels)
