"""Turn raw documents into packed training windows, stage by stage.

Each stage takes (spark, docs, tables) and works on all documents that the stage before it kept. `run`
writes every stage's result to the shared folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterisk.llm import decontamination, line_templates, packing, quality_rules, simhash
from siterisk.llm.jobs import default_tokenizer
from siterisk.llm.storage import stored
from siterisk.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, read_table(spark, tables, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without recurring lines; `n_chars` follows the text."""
    cleaned = line_templates.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates: shingles of 3 words, at most 2 differing bits."""
    return simhash.keep_one_of_each(docs, size=3, distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontamination.without_leaks(docs, read_table(spark, tables, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Windows of at most 2048 tokens."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables))
    return docs
