"""Corpus jobs over the tables of a folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterisk.llm import (
    decontamination,
    grade_model,
    line_templates,
    packing,
    page_text,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
    url_filter,
    warc,
)
from siterisk.llm.storage import new_folder
from siterisk.sources.tables import read_table

URL_RULES = [
    url_filter.UrlRule("allow", "com", "/"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
]


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, default_tokenizer()).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document in training windows of 2048 tokens, with a checksum of each piece's token ids."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    pieces = packing.pack(docs, default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text measures of every document, and whether it passes the fixed and the risk-controlled rules."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    return quality_rules.judge(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL: fixed rules first, then the words of host and path."""
    pages = read_table(spark, tables, "pages")
    judged = url_filter.judge(pages.select("page_id", "url"), URL_RULES, pages, "html")
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts of the three base kinds, a checksum of their places, and all places."""
    found = secret_scan.scan(read_table(spark, tables, "documents"))
    kinds = [r.kind for r in secret_scan.BASE_RULES]
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("found", lambda x: x["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(secret_scan.as_text(base), 256).alias("base_sha256"),
        secret_scan.as_text(F.col("found")).alias("spans"),
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and report what reading them back yields."""
    folder = new_folder(spark)
    warc.write_archives(read_table(spark, tables, "pages"), folder, "page_id", "url", "html")
    return warc.read_records(spark, folder).withColumnRenamed("id", "page_id")


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines and sentences that recur across documents."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return line_templates.drop_boilerplate(docs)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; kept if it is probably good."""
    labels = read_table(spark, tables, "labels")
    rating = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    graded = grade_model.grade(docs, labels.select("doc_id", rating.alias("grade")))
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def leaked_benchmark_questions(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark question, also with other numbers, names or units."""
    return decontamination.leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, without menus, adverts, notices, forms and readers' comments."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    found = page_text.extract(pages, page_text.learn(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))
