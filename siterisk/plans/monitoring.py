"""Monitoring-quality queries over the `monitoring_records` table in `base_dir`.

`as_of` is the reporting date; thresholds come from `Thresholds`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siterisk.operators import quality as qa
from siterisk.session import share
from siterisk.sources.tables import read_table


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "monitoring_records")


def column_missingness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing rate of each monitored column within each dataset."""
    return qa.column_missingness(records(spark, base_dir))


def missingness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing-cell rate per dataset, flagged above the threshold."""
    return qa.missingness(records(spark, base_dir))


def duplicate_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of exactly repeated records per dataset, flagged above the threshold."""
    return qa.duplicate_rate(records(spark, base_dir))


def value_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of metric values beyond three sample deviations of their measure's mean."""
    return qa.value_outliers(records(spark, base_dir)).select("dataset", "n_values", "outliers", "outlier_rate")


def site_value_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites whose values of a measure differ from those of all sites."""
    return qa.site_value_anomalies(records(spark, base_dir))


def protocol_deviations(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Share of records missing a required value or dated after `as_of`."""
    return qa.protocol_deviations(records(spark, base_dir), as_of)


def protocol_check_report(spark: SparkSession, base_dir: str, checks=None, as_of=None) -> DataFrame:
    """Failures of each protocol check per dataset; `checks` maps names to conditions that break the protocol."""
    return qa.protocol_check_report(records(spark, base_dir), checks, as_of)


def quality_score(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """One data-quality score per dataset from its four rates."""
    return qa.quality_score(records(spark, base_dir), as_of)


def freshness(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Days since each dataset's latest visit, flagged stale beyond the limit."""
    return qa.freshness(records(spark, base_dir), as_of)


def file_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct subjects per dataset."""
    return qa.file_row_counts(records(spark, base_dir))


def site_kpis(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Records, subjects, records per subject and last visit per site."""
    return qa.site_kpis(records(spark, base_dir), as_of)


def row_count_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Datasets whose row count is unusual against the others."""
    return qa.row_count_anomalies(records(spark, base_dir))


def sudden_shifts(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Days on which a dataset's daily record count jumps or drops sharply."""
    return qa.sudden_shifts(records(spark, base_dir), as_of)


def measures(spark: SparkSession, base_dir: str, as_of=None) -> qa.DatasetMeasures:
    """The three per-dataset passes over the records, each computed once.

    They hold one row per dataset; without sharing them, every report built on
    them would re-run its own scans, since differently pruned aggregates cannot
    share an exchange.
    """
    return qa.DatasetMeasures.of(records(spark, base_dir), as_of, keep=share)


def composite_risk(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Quality, staleness and volume anomaly combined into one risk per dataset."""
    return measures(spark, base_dir, as_of).risk()


def risk_priority(spark: SparkSession, base_dir: str, as_of=None, n: int = 10) -> DataFrame:
    """The n riskiest datasets, numbered for follow-up."""
    return qa.risk_priority_from(composite_risk(spark, base_dir, as_of), n)


def _explanations(recs: DataFrame, as_of=None) -> DataFrame:
    m = qa.DatasetMeasures.of(recs, as_of, keep=share)
    fresh, anomalies, quality = m.freshness(), m.anomalies(), m.quality()
    return qa.explanations_from(
        m.missingness(),
        m.duplicates,
        fresh,
        anomalies,
        qa.sudden_shifts(recs, as_of),
        quality,
        qa.composite_from(quality, fresh, anomalies),
    )


def risk_explanations(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Plain-words reasons why each dataset breached a threshold."""
    return _explanations(records(spark, base_dir), as_of)


def alerts_and_tasks(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Risk and quality alerts with suggested tasks, escalated when both apply."""
    m = measures(spark, base_dir, as_of)
    return qa.alerts_and_tasks_from(m.quality(), m.risk())


def late_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many records arrive more than two weeks after their visit, per dataset."""
    return qa.late_record_report(records(spark, base_dir))


def site_distinct_subjects_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cheap distinct-subject estimate per site."""
    return qa.site_distinct_subjects_approx(records(spark, base_dir))


def metric_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each measure per dataset."""
    return qa.metric_quantiles_approx(records(spark, base_dir))
