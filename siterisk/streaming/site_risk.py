"""Current rule-based risk of every site, kept up to date while feed deliveries arrive.

The state is a table with one row per subject and discrepancy, all at their study's latest data cut. Each
micro-batch merges its own sums into the state that the batch before it left. Rows of older cuts only prove that
a subject was seen, so the state grows with the subjects and not with the deliveries. State and result lie in two
slots that take turns: a batch reads one slot and writes the other, so a batch repeated after a stop counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterisk.operators.sites import STUDY_SITE_KEY, subject_measures
from siterisk.operators.trend import CUT, delivered_rows, labelled_cuts
from siterisk.streaming.monitoring_streams import StreamSource, read_records_stream, stream_folder

KEYS = ("study_folder", CUT, "subject_id", "discrepancy_id")
RESULT_COLUMNS = (*STUDY_SITE_KEY, CUT, "risk_score_rule", "risk_label")


def at_latest_cut(measures: DataFrame) -> DataFrame:
    """Subjects' measures at their study's latest cut; those of older cuts become 0."""
    sums = [c for c in measures.columns if c not in KEYS]
    latest = measures.groupBy("study_folder").agg(F.max(CUT).alias("_latest"))
    current = F.col(CUT) == F.col("_latest")
    moved = measures.join(latest, "study_folder").select(
        "study_folder",
        F.col("_latest").alias(CUT),
        "subject_id",
        F.when(current, F.col("discrepancy_id")).alias("discrepancy_id"),
        *[F.when(current, F.col(c)).otherwise(F.lit(0)).alias(c) for c in sums],
    )
    return moved.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in sums])


def merge_batch(batch: DataFrame, batch_id: int, smap: DataFrame, folder: str) -> None:
    """Merge one micro-batch into the state and write the sites' current risk."""
    spark = batch.sparkSession
    measures = subject_measures(delivered_rows(batch), CUT)
    slot, other = batch_id % 2, 1 - batch_id % 2
    if batch_id > 0:
        measures = measures.unionByName(spark.read.schema(measures.schema).parquet(f"{folder}/state/slot={other}"))
    state = at_latest_cut(measures)
    state.write.mode("overwrite").parquet(f"{folder}/state/slot={slot}")
    state = spark.read.schema(state.schema).parquet(f"{folder}/state/slot={slot}")
    result = labelled_cuts(state, smap).select(*RESULT_COLUMNS, F.lit(batch_id).cast("long").alias("batch"))
    result.write.mode("overwrite").parquet(f"{folder}/result/slot={slot}")


def current_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the latest finished micro-batch."""
    results = spark.read.parquet(f"{folder}/result")
    newest = results.agg(F.max("batch")).first()[0]
    return results.where(F.col("batch") == F.lit(newest)).select(*RESULT_COLUMNS)


def site_risk_stream(spark: SparkSession, source: StreamSource, smap: DataFrame, root: str) -> DataFrame:
    """Run (or resume) the stream over all deliveries that have arrived and return every site's current risk."""
    folder = stream_folder(root, "site_risk", source)
    query = (
        read_records_stream(spark, source)
        .writeStream.foreachBatch(lambda batch, batch_id: merge_batch(batch, batch_id, smap, folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_risk(spark, folder)
