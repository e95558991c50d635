"""Intake jobs: workbooks and ZIP uploads into typed feeds, site features and monitoring records.

The operators take DataFrames with the files' bytes in `content`, read from a table or, by `workbook_files`
and `archive_files`, from a folder. The queries apply them to the tables of a folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterisk.functions.cleaning import parse_number
from siterisk.operators import reports, sites
from siterisk.operators.broadcast import broadcast_if_small
from siterisk.operators.feeds import EVENT_FEEDS, FEEDS, SUBJECT_METRICS, conform_feed
from siterisk.session import materialize, output_root, source_tag
from siterisk.sources import archives, listing, workbook
from siterisk.sources.tables import read_table

TYPED_FEED_COLUMNS = {
    "study_folder": "string",
    "feed": "string",
    "file_id": "bigint",
    "subject_id": "string",
    "site_id": "string",
    "country": "string",
    "region": "string",
    "project_name": "string",
    "open_issue_count": "double",
    "discrepancy_id": "string",
    "require_coding_flag": "boolean",
    "days_missing": "double",
    "audit_action": "string",
    "days_outstanding": "double",
}


def features_from_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    smap = sites.subject_map(feeds[SUBJECT_METRICS.table])
    return sites.site_features({s.table: feeds[s.table] for s in EVENT_FEEDS}, smap)


def decoded_feed_workbooks(workbooks: DataFrame) -> DataFrame:
    """First-sheet rows of the workbook that supplies each feed of each study, with the `feeds` it supplies.

    Every chosen workbook is decoded once, also if it serves several feeds or is damaged.
    """
    chosen = listing.feed_file_match(workbooks).groupBy("file_id").agg(F.collect_set("feed").alias("feeds"))
    files = workbooks.select("file_id", "study_folder", "path", "content").join(broadcast_if_small(chosen), "file_id")
    return materialize(workbook.decode_sheet(files))


def features_from_workbooks(workbooks: DataFrame) -> DataFrame:
    """Site features from the feeds in the workbooks themselves."""
    raw = workbook.raw_workbook_feeds(decoded_feed_workbooks(workbooks))
    return features_from_feeds({spec.table: conform_feed(raw[spec.table], spec) for spec in FEEDS})


def load_typed_feeds(workbooks: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write each feed as a typed table below `root` and the damaged workbooks to `rejects`; read the feeds back."""
    spark = workbooks.sparkSession
    decoded = decoded_feed_workbooks(workbooks)
    rejects = decoded.where(F.col("error").isNotNull()).select("study_folder", "file_id", "path", F.col("error").alias("reason"))
    rejects.write.mode("overwrite").parquet(f"{root}/rejects")
    feeds = {}
    for spec in FEEDS:
        rows = conform_feed(workbook.raw_from_cells(decoded, spec), spec, ("file_id",))
        rows.write.mode("overwrite").parquet(f"{root}/{spec.short}")
        feeds[spec.short] = spark.read.schema(rows.schema).parquet(f"{root}/{spec.short}")
    return feeds


def workbook_typed_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the eight typed feeds held in the study workbooks, and return their rows in one shape."""
    root = f"{output_root(spark)}/workbook_feeds/{source_tag(base_dir)}"
    parts = []
    for feed, rows in load_typed_feeds(read_table(spark, base_dir, "study_workbooks"), root).items():
        rows = rows.withColumn("feed", F.lit(feed))
        value = lambda name, kind: F.col(name) if name in rows.columns else F.lit(None).cast(kind)
        parts.append(rows.select(*[value(n, k).alias(n) for n, k in TYPED_FEED_COLUMNS.items()]))
    return reduce(DataFrame.unionByName, parts)


def workbook_sheet_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sheet of every study workbook with its raw headers and row count."""
    files = read_table(spark, base_dir, "study_workbooks").where(~F.col("file_name").startswith(listing.LOCK_PREFIX))
    return workbook.sheet_profile(files.select("file_id", "content"))


def workbook_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-sheet rows of every study workbook, cells by normalised header; one row with the error for a damaged one."""
    files = read_table(spark, base_dir, "study_workbooks").where(~F.col("file_name").startswith(listing.LOCK_PREFIX))
    rows = workbook.decode_sheet(files.select("study_folder", "path", "file_name", "content"))
    kept = rows.where((F.col("row_number") > 0) | F.col("error").isNotNull())
    return kept.select("study_folder", "path", "file_name", "sheet", "row_number", "cells", "error")


def workbook_site_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site features of the studies that delivered workbooks."""
    return features_from_workbooks(read_table(spark, base_dir, "study_workbooks"))


def workbook_feed_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study folder: usable rows in each feed's chosen workbook and how many event feeds arrived."""
    decoded = decoded_feed_workbooks(read_table(spark, base_dir, "study_workbooks"))
    return reports.study_feed_coverage(workbook.raw_workbook_feeds(decoded))


def ingest_archives(uploads: DataFrame, raw_root: str) -> DataFrame:
    """Keep raw copies of the workbooks in the archives, and list what each archive held.

    The listing has the first-sheet row count of each workbook, and a row with its status for each damaged
    workbook or archive. Archives are told apart by `archive`.
    """
    raw = archives.keep_raw_copies(uploads, raw_root)
    decoded = workbook.decode_sheet(raw.where("status = 'ok'").select("archive", "member", "sha256", "content"))
    rows = decoded.groupBy("archive", "member", "sha256").agg(
        F.count_if(F.col("row_number") > 0).alias("rows"), F.max("error").alias("decode_error")
    )
    found = raw.select("archive", "member", "study_folder", "file_name", "size_bytes", "sha256", "status")
    return found.join(rows, ["archive", "member", "sha256"], "left")


def uploaded_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table of uploads, each archive named by its id."""
    uploads = read_table(spark, base_dir, "upload_archives")
    return uploads.select(F.col("archive_id").cast("string").alias("archive"), "archive_id", F.col("uploaded_at").alias("received_at"), "content")


def zip_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract the workbooks of all uploads into the raw zone and list them, with whether each can be read.

    An archive that is damaged anywhere gives no rows here but one in `rejects`, with the reason.
    """
    root = f"{output_root(spark)}/raw_zone/{source_tag(base_dir)}"
    found = materialize(ingest_archives(uploaded_archives(spark, base_dir), f"{root}/workbooks"))
    archive_id = F.col("archive").cast("bigint").alias("archive_id")
    damaged = found.where("status <> 'ok'").groupBy("archive").agg(F.min("status").alias("reason"))
    damaged.select(archive_id, "reason").write.mode("overwrite").parquet(f"{root}/rejects")
    sound = found.join(damaged, "archive", "left_anti")
    return sound.select(archive_id, "member", "size_bytes", "sha256", F.col("decode_error").isNull().alias("readable"))


def folder_members(spark: SparkSession, folder: str) -> DataFrame:
    """The workbooks below a folder in the shape of `extract_members`; each arrives when it was last changed."""
    return workbook.workbook_files(spark, folder).select(
        F.lit(folder).alias("archive"),
        F.col("path").alias("member"),
        "study_folder",
        "file_name",
        F.length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
        F.lit("ok").alias("status"),
        F.col("modified_at").cast("timestamp_ntz").alias("received_at"),
        "content",
    )


def decoded_members(members: DataFrame) -> DataFrame:
    """First-sheet rows of the extracted workbooks, cells by harmonised column name."""
    readable = members.where("status = 'ok'").drop("study_folder", "size_bytes", "sha256", "status")
    return workbook.decode_sheet(readable, columns=listing.harmonize_lookup())


def monitoring_records(decoded: DataFrame, *keys: str) -> DataFrame:
    """Decoded rows as monitoring records, after the columns `keys`.

    The dataset is the workbook's name without its ending. A visit date is a date cell or text like
    2024-06-30, a metric value a number or text that reads as one; anything else there is null.
    """
    cell = lambda name: F.col("cells").getItem(name)
    date = cell("visit_date")
    is_date = F.array_contains("dates", "visit_date") | date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    special = {"visit_date": F.when(is_date, F.substring(date, 1, 10).try_cast("date")), "metric_value": parse_number(cell("metric_value"))}
    return workbook.data_rows(decoded).select(
        *keys,
        F.regexp_replace("file_name", r"\.[^.]*$", "").alias("dataset"),
        *[special.get(c, cell(c)).alias(c) for c in listing.HARMONISED_COLUMNS],
        "received_at",
    )


def damaged_files(members: DataFrame, decoded: DataFrame) -> DataFrame:
    """One row for each archive or workbook that cannot be read, with the reason."""
    unpacked = members.where("status <> 'ok'").select("archive", "member", F.col("status").alias("reason"))
    return unpacked.unionByName(decoded.where(F.col("error").isNotNull()).select("archive", "member", F.col("error").alias("reason")))


def archive_record_harmonize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitoring records from the workbooks in all uploads; the damaged files are written to `rejects`."""
    members = archives.extract_members(uploaded_archives(spark, base_dir))
    members = materialize(members)
    decoded = materialize(decoded_members(members))
    damaged_files(members, decoded).write.mode("overwrite").parquet(f"{output_root(spark)}/archive_records/{source_tag(base_dir)}/rejects")
    return monitoring_records(decoded, "archive_id", "member")
