"""Token counts of whole texts through a digest cache.

A cache table holds one count per (content digest, tokenizer digest). Texts
are looked up by digest; only distinct texts that the cache lacks are
encoded, and their counts are appended for later runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.shared import bound_batches, store
from clicklens.sources import fs

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """The bytes of a tokenizer file, small enough to travel with every task."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


def read_cache(spark: SparkSession, cache: str) -> DataFrame:
    if not fs.exists(spark, cache):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache)


def encode_texts(texts: DataFrame, model: bytes) -> DataFrame:
    """Token counts of (content, text) rows with a SentencePiece model.

    Begin, end and other special tokens are not added, and nothing is cut or
    padded; their spellings inside a text are read as ordinary text.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            counts = [len(processor.encode(text.as_py())) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({"content": batch["content"], "n_tokens": pa.array(counts, pa.int64())})

    return bound_batches(texts.select("content", "text")).mapInArrow(encode, "content binary, n_tokens long")


def token_counts(docs: DataFrame, id_column: str, text_column: str, tokenizer: str, cache: str) -> DataFrame:
    """Count the tokens of every text: (id, n_bytes, n_tokens), one row per row of ``docs``.

    ``tokenizer`` names a SentencePiece model file, ``cache`` the folder of
    the cache table, made on first use; one run at a time may add to it.
    Null texts count as empty and have no tokens. Repeated rows and equal
    texts get equal counts and are encoded once. Other columns are ignored.
    """
    spark = docs.sparkSession
    model = read_tokenizer(spark, tokenizer)
    version = hashlib.sha256(model).hexdigest()
    text: Column = F.coalesce(docs[text_column], F.lit(""))
    texts = docs.select(docs[id_column].alias("id"), text.alias("text"))
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))
    known = read_cache(spark, cache).where(F.col("tokenizer") == version)

    # Digests are looked up without their texts. Copies of a text collapse
    # within each task before the one left of each is shuffled.
    sizes = store(texts.select("id", "content", F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")
    lacking = store(sizes.select("content").distinct().join(known, "content", "left_anti"), "uncounted-digests")
    missing = texts.select("content", "text").dropDuplicates(["content"]).join(lacking, "content", "left_semi")
    encode_texts(missing, model).select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode(
        "append"
    ).parquet(cache)

    counts = read_cache(spark, cache).where(F.col("tokenizer") == version).select("content", "n_tokens")
    return sizes.join(counts, "content").select(F.col("id").alias(id_column), "n_bytes", "n_tokens")
