"""Monitoring jobs that write: streams, the curated zone, the alert log and the end-to-end run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterisk.operators import quality as qa
from siterisk.plans import intake
from siterisk.plans.monitoring import records
from siterisk.session import materialize, output_root, released, share, source_tag
from siterisk.sinks import zones
from siterisk.sources import archives, listing
from siterisk.sources.tables import read_table, table_path
from siterisk.streaming import monitoring_streams as ms

RECORD_COLUMNS = [
    "dataset",
    "subject_id",
    "site_id",
    "visit_date",
    "visit_name",
    "adverse_event",
    "serious_adverse_event",
    "record_status",
    "metric_name",
    "metric_value",
    "received_at",
]


def _records_source(base_dir: str) -> ms.StreamSource:
    return ms.StreamSource(table_path(base_dir, "monitoring_records"))


def records_freshness_stream(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Dataset freshness kept current by a resumable stream over the arriving records."""
    return ms.records_freshness_stream(spark, _records_source(base_dir), output_root(spark), as_of)


def dataset_daily_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily record counts per dataset kept current by a resumable stream."""
    return ms.dataset_daily_counts_stream(spark, _records_source(base_dir), output_root(spark))


def curated_zone_export(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Publish the records to the curated zone with a CSV copy and per-dataset quality reports; read them back.

    Each input folder has its own zone, so rewriting the same input replaces
    its datasets and never mixes in another input's partitions.
    """
    root = f"{output_root(spark)}/zones/{source_tag(base_dir)}"
    recs = records(spark, base_dir).select(*RECORD_COLUMNS)
    zones.publish_curated(recs, qa.quality_score(recs, as_of), root)
    return zones.read_curated(spark, root, recs.schema)


def default_run_id(as_of=None) -> str:
    day = as_of or qa.DEFAULT_AS_OF
    return f"monitoring-{day.isoformat() if isinstance(day, dt.date) else day}"


def alert_log_write(spark: SparkSession, base_dir: str, as_of=None, run_id: str | None = None) -> DataFrame:
    """Write this run's alerts and tasks to the JSON-lines alert log (replacing only this run) and read the log."""
    root = output_root(spark)
    m = qa.DatasetMeasures.of(records(spark, base_dir), as_of, keep=share)
    zones.append_alert_log(qa.alerts_and_tasks_from(m.quality(), m.risk()), run_id or default_run_id(as_of), root)
    return zones.read_alert_log(spark, root)


@dataclass
class MonitoringResults:
    """Named results of one monitoring run."""

    intake: DataFrame
    missing_required: DataFrame
    quality: DataFrame
    freshness: DataFrame
    site_kpis: DataFrame
    anomalies: DataFrame
    shifts: DataFrame
    risk: DataFrame
    priority: DataFrame
    explanations: DataFrame
    alerts: DataFrame
    summary: DataFrame


def monitoring_results(files: DataFrame, missing_required: DataFrame, recs: DataFrame, as_of=None, n: int = 10) -> MonitoringResults:
    """Quality, operations, anomalies, risk, explanations and alerts of the records, beside the intake checks given."""
    # The records are scanned a fixed number of times: one profile pass, one
    # duplicate pass, two outlier passes (statistics, then the check) and one
    # daily-count pass. Everything else derives from these per-dataset tables,
    # which hold one row per dataset and are computed once for every report.
    m = qa.DatasetMeasures.of(recs, as_of, keep=materialize)
    quality = materialize(m.quality())
    fresh = materialize(m.freshness())
    anomalies = materialize(m.anomalies())
    shifts = materialize(qa.sudden_shifts(recs, as_of))
    risk = materialize(qa.composite_from(quality, fresh, anomalies))
    explanations = materialize(qa.explanations_from(m.missingness(), m.duplicates, fresh, anomalies, shifts, quality, risk))
    alerts = materialize(qa.alerts_and_tasks_from(quality, risk))
    alert_counts = alerts.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("alerts"), F.max(F.col("escalate").cast("int")).cast("boolean").alias("escalate")
    )
    summary = (
        quality.select("dataset", "quality_score", "quality_breach")
        .join(fresh.select("dataset", "last_visit_date", "age_days", "stale"), "dataset", "left")
        .join(anomalies.select("dataset", "rows", F.col("z").alias("row_count_z"), "anomaly"), "dataset", "left")
        .join(risk.select("dataset", "risk"), "dataset", "left")
        .join(explanations.select("dataset", "reasons"), "dataset", "left")
        .join(alert_counts, "dataset", "left")
        .select(
            "dataset",
            "rows",
            "quality_score",
            "quality_breach",
            "last_visit_date",
            "age_days",
            "stale",
            "row_count_z",
            "anomaly",
            "risk",
            F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"),
            F.coalesce("alerts", F.lit(0)).cast("int").alias("alerts"),
            F.coalesce("escalate", F.lit(False)).alias("escalate"),
        )
    )
    return MonitoringResults(
        intake=files,
        missing_required=missing_required,
        quality=quality,
        freshness=fresh,
        site_kpis=qa.site_kpis(recs, as_of),
        anomalies=anomalies,
        shifts=shifts,
        risk=risk,
        priority=qa.risk_priority_from(risk, n),
        explanations=explanations,
        alerts=alerts,
        summary=summary,
    )


def write_reports(results: MonitoringResults, run: str, root: str) -> None:
    """Write the run's reports below `root` and its alerts to the alert log, replacing those of the same run."""
    reports = reports_folder(root, run)
    results.summary.write.mode("overwrite").parquet(f"{reports}/dataset_summary")
    results.intake.write.mode("overwrite").parquet(f"{reports}/file_manifest")
    results.missing_required.write.mode("overwrite").parquet(f"{reports}/missing_required_fields")
    results.explanations.write.mode("overwrite").parquet(f"{reports}/risk_explanations")
    results.site_kpis.write.mode("overwrite").parquet(f"{reports}/site_kpis")
    zones.append_alert_log(results.alerts, run, root)


def reports_folder(root: str, run: str) -> str:
    return f"{root}/reports/runs/run_id={run}"


def run_monitoring(spark: SparkSession, base_dir: str, as_of=None, run_id: str | None = None) -> MonitoringResults:
    """The monitoring job end to end: results are computed, reports written and alerts logged for this run."""
    files = read_table(spark, base_dir, "study_files")
    results = monitoring_results(listing.file_manifest(files), listing.required_fields(files), records(spark, base_dir), as_of)
    write_reports(results, run_id or default_run_id(as_of), output_root(spark))
    return results


def monitoring_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the monitoring job and return its per-dataset summary as written."""
    with released():
        run_monitoring(spark, base_dir)
    return spark.read.parquet(f"{reports_folder(output_root(spark), default_run_id())}/dataset_summary")


def monitor_members(members: DataFrame, root: str, as_of=None, run_id: str | None = None) -> MonitoringResults:
    """The monitoring job on workbooks of monitoring data: `extract_members` or `folder_members` gives its input.

    Below `root` it leaves the damaged files with their reasons, the curated records with their quality, the
    reports and the alert log. Damaged files never stop it.
    """
    decoded = materialize(intake.decoded_members(members))
    rejects = materialize(intake.damaged_files(members, decoded))
    rejects.write.mode("overwrite").parquet(f"{root}/rejects")
    recs = materialize(intake.monitoring_records(decoded))
    lacking = listing.required_fields(decoded.where("row_number = 0"), ("archive", "member"))
    results = monitoring_results(members.select("archive", "member", "size_bytes", "sha256", "status"), lacking, recs, as_of)
    zones.publish_curated(recs, results.quality, root)
    write_reports(results, run_id or default_run_id(as_of), root)
    return results


def summary_with_alerts(results: MonitoringResults) -> DataFrame:
    """One row per dataset: volume, quality, age, anomaly, risk, the reasons for it and the alerts raised."""
    raised = results.alerts.groupBy("dataset").agg(F.array_sort(F.collect_set("alert_type")).alias("_alerts"))
    measures = ["rows", "quality_score", "quality_breach", "age_days", "stale", "anomaly", "risk", "reasons"]
    return results.summary.join(raised, "dataset", "left").select(
        "dataset", *measures, F.coalesce("_alerts", F.array().cast("array<string>")).alias("alerts")
    )


def monitoring_report(members: DataFrame, root: str, as_of=None) -> DataFrame:
    """Run the monitoring job on workbooks of monitoring data and return its report per dataset as written."""
    report = f"{reports_folder(root, default_run_id(as_of))}/dataset_report"
    with released():
        summary_with_alerts(monitor_members(members, root, as_of)).write.mode("overwrite").parquet(report)
    return members.sparkSession.read.parquet(report)


def archive_monitoring_run(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The monitoring job from the uploaded archives on: raw copies first, then records, checks, risk and alerts."""
    root = f"{output_root(spark)}/archive_monitoring/{source_tag(base_dir)}"
    with released():
        return monitoring_report(archives.keep_raw_copies(intake.uploaded_archives(spark, base_dir), f"{root}/raw"), root, as_of)


def folder_monitoring_run(spark: SparkSession, folder: str, root: str, as_of=None) -> DataFrame:
    """The same job from a folder of workbooks."""
    return monitoring_report(intake.folder_members(spark, folder), root, as_of)
