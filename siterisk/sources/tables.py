"""Read the study tables that a landing job has already written as Parquet.

A table named `name` lives at `<base_dir>/<name>.parquet`. Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "subject_metrics",
    "open_issues",
    "sae_discrepancies",
    "coding_report",
    "missing_pages",
    "missing_labs",
    "inactivated_forms",
    "visit_projection",
)
OTHER_TABLES = ("studies", "study_files", "monitoring_records")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_feed_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The eight raw feed tables keyed by table name."""
    return {name: read_table(spark, base_dir, name) for name in FEED_TABLES}
