"""Prepares a document table for training, stage by stage.

Each stage reads what its predecessor kept, written as Parquet to shared storage.  The
stages before the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcraft.llm import bpe_codec, decontaminate, language, line_dedup, ngram_join
from panelcraft.llm.bpe import tokenizer_file
from panelcraft.llm.components import result_of


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text in a language."""
    return language.keep_known_languages(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that repeat an earlier line, and documents left empty by that."""
    return line_dedup.drop_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return ngram_join.keep_one_of_each_group(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold too much text of benchmark items."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token identifiers of every document, and the text decoded from them."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    coded = docs.select("doc_id", "lang", "source", bpe_codec.encode_and_decode("text", tokenizer).alias("r"))
    return coded.select("doc_id", "lang", "source", "r.*")


STAGES = [
    ("language identification", known_languages),
    ("line removal", unrepeated_lines),
    ("n-gram join", one_of_each_group),
    ("benchmark decontamination", uncontaminated),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = result_of(lambda: stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
