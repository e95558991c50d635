"""Streaming freshness and daily counts over arriving monitoring records.

No watermark is set on purpose: a record that arrives months late still
counts, so the streamed result always equals the batch answer. State holds one
entry per dataset and visit day, so it grows with the calendar, not with the number of records.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterisk.operators.quality import DEFAULTS, Thresholds, _as_of
from siterisk.streaming.upsert_log import batch_writer, read_latest

FRESHNESS_COLUMNS = ("dataset", "records", "last_received_at", "last_visit_date", "age_days", "stale")
DAY = ["dataset", "visit_date"]
DAILY_COLUMNS = ("dataset", "visit_date", "records")


@dataclass(frozen=True)
class StreamSource:
    """A folder that records land in, with an optional file-name glob and a per-batch file cap."""

    folder: str
    glob: str | None = None
    max_files_per_trigger: int | None = None

    def tag(self) -> str:
        return hashlib.sha1(f"{self.folder}|{self.glob}".encode()).hexdigest()[:12]


def read_records_stream(spark: SparkSession, source: StreamSource) -> DataFrame:
    batch = spark.read
    # By default, files a week older than the newest one would be ignored.
    stream = spark.readStream.option("maxFileAge", "36500d")
    if source.glob:
        batch = batch.option("pathGlobFilter", source.glob)
        stream = stream.option("pathGlobFilter", source.glob)
    schema = batch.parquet(source.folder).schema
    if source.max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", source.max_files_per_trigger)
    # As a pattern, the path may name a folder of part files or a single file.
    parent, _, name = source.folder.rstrip("/").rpartition("/")
    return stream.schema(schema).parquet(f"{parent}/{{{name}}}")


def freshness_from_days(days: DataFrame, as_of=None, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per dataset: rows, latest arrival, latest visit not after `as_of`, its age and staleness, from `arrivals_by_day`."""
    day = _as_of(as_of)
    agg = days.groupBy("dataset").agg(
        F.sum("records").alias("records"),
        F.max("received_at").alias("last_received_at"),
        F.max(F.when(F.col("visit_date") <= day, F.col("visit_date"))).alias("last_visit_date"),
    )
    age = F.datediff(day, F.col("last_visit_date")).cast("int")
    return agg.select(
        "dataset",
        "records",
        "last_received_at",
        "last_visit_date",
        age.alias("age_days"),
        F.coalesce(age > F.lit(t.freshness_days), F.lit(True)).alias("stale"),
    )


def arrivals_by_day(records: DataFrame) -> DataFrame:
    """Rows and latest arrival per dataset and visit day, null days included: all that freshness needs on any date."""
    return records.groupBy("dataset", "visit_date").agg(
        F.count(F.lit(1)).alias("records"), F.max("received_at").alias("received_at")
    )


def daily_count_aggregate(records: DataFrame) -> DataFrame:
    """Rows per dataset and non-null visit day; a late row adds to its own day."""
    return (
        records.where(F.col("visit_date").isNotNull())
        .groupBy("dataset", "visit_date")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def run_upsert_stream(aggregate: DataFrame, keys: list[str], out_dir: str, checkpoint: str) -> None:
    """Process everything available, micro-batch by micro-batch, then stop; resumable from `checkpoint`."""
    query = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(batch_writer(out_dir, keys))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_folder(root: str, name: str, source: StreamSource) -> str:
    return f"{root}/streams/{name}-{source.tag()}"


def records_freshness_stream(spark: SparkSession, source: StreamSource, root: str, as_of=None) -> DataFrame:
    """Run (or resume) the freshness stream and return its result as of any date, which the stored state doesn't depend on."""
    folder = stream_folder(root, "arrivals", source)
    run_upsert_stream(arrivals_by_day(read_records_stream(spark, source)), DAY, f"{folder}/table", f"{folder}/checkpoint")
    days = read_latest(spark, f"{folder}/table", DAY, ("dataset", "visit_date", "records", "received_at"))
    return freshness_from_days(days, as_of)


def dataset_daily_counts_stream(spark: SparkSession, source: StreamSource, root: str) -> DataFrame:
    """Run (or resume) the daily-count stream and return its current result table."""
    folder = stream_folder(root, "daily_counts", source)
    run_upsert_stream(daily_count_aggregate(read_records_stream(spark, source)), DAY, f"{folder}/table", f"{folder}/checkpoint")
    return read_latest(spark, f"{folder}/table", DAY, DAILY_COLUMNS)
