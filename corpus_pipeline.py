"""Preparation of a training corpus from raw documents.

Each stage takes all documents that the one before it kept, as a table, and
returns what it keeps; the last returns the shards of the mixed corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import decontamination, language, mixing, repeated_passages, set_links
from clicklens.llm.shared import store
from clicklens.sources.tables import table_path

# Texts whose language is less certain than this are not running text.
MIN_LANGUAGE_SCORE = 0.5


def without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` less the rows whose doc_id is in ``rejected``."""
    return docs.join(store(rejected.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def without_copied_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of those that have the same doc_id and text.

    Only rows whose doc_id occurs again are shuffled with their texts.
    """
    again = store(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    copied = docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(again, "doc_id", "left_anti").union(copied).select(docs.columns)


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language of the labelled ones."""
    found = language.identify_languages(docs, "doc_id", "text", "lang", F.lit(True)).withColumnRenamed("id", "doc_id")
    unclear = (F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE)
    return without(docs, found.where(unclear), "unclear-language")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by similarity, keep the one with the smallest id."""
    # A copied row has the id that is kept, so the links alone would keep both.
    docs = without_copied_rows(docs)
    found = set_links.link_texts(docs, "doc_id", "text").withColumnRenamed("id", "doc_id")
    return without(docs, found.where("not kept"), "near-duplicates")


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere too."""
    cut = repeated_passages.without_repeated_passages(docs, "text", keep_layout=True)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold half or more of a benchmark item."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    leaks = decontamination.contaminated(docs, "doc_id", "text", benchmark, "item_id", "text")
    return without(docs, leaks.withColumnRenamed("id", "doc_id"), "benchmark-leaks")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shards of text blocks, sources weighing as the mix's targets say."""
    mix, _ = mixing.mix_sources(docs, "doc_id", "text", "source")
    return mixing.mixed_texts(mix, docs, "doc_id", "text").withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", in_known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
