"""Curated-zone publishing and the alert log.

The curated zone uses dynamic partition overwrite: a write replaces exactly the
datasets it holds rows for. A list of the datasets of each write, made last, tells readers
which of the zone's folders are current. A run's alerts have a folder of their own, which a
rerun replaces whole, also when it raises no alert.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siterisk.sinks.artifacts import CSV_OPTIONS

CURATED = "curated/monitoring_records"
CURATED_CSV = "curated_csv/monitoring_records"
QUALITY_REPORT = "reports/quality_score"
SNAPSHOTS = "curated/current_datasets"
ALERT_LOG = "logs/alerts"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
#: Files that a task writes at once; with more datasets than that, it sorts the rest.
OPEN_FILES = 100

ALERT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("escalate", T.BooleanType()),
        T.StructField("task", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)


def _dynamic(df: DataFrame, partition: str):
    """Dynamic-overwrite writer partitioned by `partition`.

    The rebalance hint clusters rows by the partition value so each task writes
    few files; adaptive execution splits an oversized value (a dataset holding a
    third of all rows) across tasks and merges small ones.
    """
    balanced = df.hint("rebalance", partition)
    return balanced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition)


def publish_curated(records: DataFrame, quality: DataFrame, root: str) -> None:
    """Curated Parquet by dataset (each written dataset replaced whole), a CSV copy, and the quality report.

    Datasets that `records` no longer has keep their folders but are gone for readers.
    """
    _dynamic(records, "dataset").parquet(f"{root}/{CURATED}")
    _copy_as_csv(records, root)
    _dynamic(quality, "dataset").parquet(f"{root}/{QUALITY_REPORT}")
    newest = _snapshots(records.sparkSession, root)
    number = (newest.agg(F.max("number")).first()[0] or 0) + 1 if newest else 1
    # Two slots take turns, so the list before stays readable while this one is written.
    current = records.agg(F.lit(number).cast("long").alias("number"), F.collect_set("dataset").alias("datasets"))
    current.write.mode("overwrite").parquet(f"{root}/{SNAPSHOTS}/{number % 2}")


def _copy_as_csv(records: DataFrame, root: str) -> None:
    """The CSV copy of the datasets in `records`, made from their curated files.

    Those hold one dataset each, so the records need neither another shuffle nor a sort: a task keeps a file open
    for each dataset it meets.
    """
    spark = records.sparkSession
    # Folders name an empty dataset as they name a null one.
    written = records.select(F.nullif("dataset", F.lit("")).alias("_written")).distinct()
    zone = spark.read.schema(records.schema).parquet(f"{root}/{CURATED}")
    copied = zone.join(F.broadcast(written), F.col("dataset").eqNullSafe(F.col("_written")), "left_semi")
    before = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, OPEN_FILES)
    try:
        writer = copied.select(*records.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("dataset").options(**CSV_OPTIONS).csv(f"{root}/{CURATED_CSV}")
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)


def _snapshots(spark: SparkSession, root: str) -> DataFrame | None:
    """The number and the datasets of the last writes, a row for each; None before the first."""
    try:
        return spark.read.schema("number long, datasets array<string>").parquet(f"{root}/{SNAPSHOTS}/*")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_curated(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The curated records of the current datasets. The declared schema keeps dataset names such as `007` as text."""
    zone = spark.read.schema(schema).parquet(f"{root}/{CURATED}")
    snapshots = _snapshots(spark, root)
    if snapshots:
        newest = snapshots.agg(F.max_by("datasets", "number").alias("datasets"))
        zone = zone.join(F.broadcast(newest.select(F.explode("datasets").alias("dataset"))), "dataset", "left_semi")
    return zone.select(*schema.names)


def append_alert_log(alerts: DataFrame, run_id: str, root: str) -> None:
    """Write one run's alerts as JSON lines under `run_id=<id>`, replacing only that run."""
    alerts.write.mode("overwrite").json(f"{root}/{ALERT_LOG}/run_id={quote(run_id, safe=' ')}")


def read_alert_log(spark: SparkSession, root: str) -> DataFrame:
    log = spark.read.schema(ALERT_LOG_SCHEMA).json(f"{root}/{ALERT_LOG}")
    return log.select("run_id", "dataset", "alert_type", "value", "escalate", "task")
