"""Workbook-listing queries over the `study_files` table in `base_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siterisk.sources import listing
from siterisk.sources.tables import read_table


def study_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "study_files")


def study_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study folders holding workbook files, with file counts."""
    return listing.study_discovery(study_files(spark, base_dir))


def feed_file_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """The workbook chosen per study for each of the eight feeds."""
    return listing.feed_file_match(study_files(spark, base_dir))


def workbook_schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw header row of every workbook's first sheet, one row per position."""
    return listing.workbook_schema_profile(study_files(spark, base_dir))


def file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbook metadata and basic structural validation."""
    return listing.file_manifest(study_files(spark, base_dir))


def header_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw headers normalised to lower-case snake case."""
    return listing.header_normalize(workbook_schema_profile(spark, base_dir))


def drop_unnamed_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable columns per workbook, unnamed and blank headers dropped, repeats suffixed."""
    return listing.drop_unnamed_columns(study_files(spark, base_dir))


def feed_header_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header variants of each candidate feed workbook resolved to canonical feed columns."""
    return listing.feed_header_mapping(study_files(spark, base_dir))


def schema_harmonize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbook headers mapped to the nine harmonised monitoring column names."""
    return listing.schema_harmonize(study_files(spark, base_dir))


def required_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbooks lacking a required subject, site or visit-date column."""
    return listing.required_fields(study_files(spark, base_dir))


def feed_delivery_gaps(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per study and feed: the newest workbook delivery, its age, and whether the feed is overdue."""
    return listing.feed_delivery_gaps(study_files(spark, base_dir), as_of)
