"""Site-risk queries over the Parquet feed tables in `base_dir`.

Each function takes `(spark, base_dir)` and returns a lazy DataFrame; all
studies go through one plan with `study_folder` in every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterisk.operators import feeds as fd
from siterisk.operators import reports, rules, sites
from siterisk.session import output_root, source_tag
from siterisk.sources.tables import read_feed_tables, read_table


def _conformed(spark: SparkSession, base_dir: str, spec: fd.FeedSpec) -> DataFrame:
    return fd.conform_feed(read_table(spark, base_dir, spec.table), spec)


def conformed_event_feeds(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {spec.table: _conformed(spark, base_dir, spec) for spec in fd.EVENT_FEEDS}


def feed_subject_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subject rows of the EDC metrics feed with a resolved site; rows without subject or site are dropped."""
    return _conformed(spark, base_dir, fd.SUBJECT_METRICS)


def feed_open_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-subject open issue counts; unparseable counts are 0."""
    return _conformed(spark, base_dir, fd.OPEN_ISSUES)


def feed_sae(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serious adverse event discrepancies per subject."""
    return _conformed(spark, base_dir, fd.SAE)


def feed_coding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coding report rows with the require-coding yes flag."""
    return _conformed(spark, base_dir, fd.CODING)


def feed_missing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing CRF pages with their days overdue (null when unparseable)."""
    return _conformed(spark, base_dir, fd.MISSING_PAGES)


def feed_missing_labs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing lab entries, one row per gap."""
    return _conformed(spark, base_dir, fd.MISSING_LABS)


def feed_inactivated_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit trail of inactivated forms and folders."""
    return _conformed(spark, base_dir, fd.INACTIVATED_FORMS)


def feed_visit_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projected visits with days outstanding; negatives (not yet due) kept."""
    return _conformed(spark, base_dir, fd.VISIT_PROJECTION)


def subject_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each study's subjects with their site key: the dimension every feed joins to."""
    return sites.subject_map(feed_subject_metrics(spark, base_dir))


def subject_site_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned event-feed row with the site key its study's subject map gives it."""
    return sites.subject_site_join(conformed_event_feeds(spark, base_dir), subject_map(spark, base_dir))


def _measures(spark: SparkSession, base_dir: str, tables: tuple[str, ...] | None = None) -> DataFrame:
    feeds = conformed_event_feeds(spark, base_dir)
    if tables is not None:
        feeds = {t: feeds[t] for t in tables}
    return sites.site_measures(feeds, subject_map(spark, base_dir))


def site_open_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total open data-review issues per study site."""
    m = _measures(spark, base_dir, (fd.OPEN_ISSUES.table,))
    return sites.single_measure(m, "n_open", {"open_issues": F.col("open_issues")})


def site_sae_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct SAE discrepancy IDs per study site."""
    m = _measures(spark, base_dir, (fd.SAE.table,))
    return sites.single_measure(m, "n_sae", {"sae_events": F.col("sae_events")})


def site_coding_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coding rows flagged as requiring coding, per study site."""
    m = _measures(spark, base_dir, (fd.CODING.table,))
    return sites.single_measure(m, "n_coding", {"coding_backlog": F.col("coding_backlog")})


def site_missing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing pages per study site and their mean days missing."""
    m = _measures(spark, base_dir, (fd.MISSING_PAGES.table,))
    return sites.single_measure(
        m, "missing_pages", {"missing_pages": F.col("missing_pages"), "avg_missing_days": F.col("avg_missing_days")}
    )


def site_missing_labs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing lab entries per study site, duplicates included."""
    m = _measures(spark, base_dir, (fd.MISSING_LABS.table,))
    return sites.single_measure(m, "missing_labs", {"missing_labs": F.col("missing_labs")})


def site_inactivated_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inactivated forms and folders per study site, whatever the audit action."""
    m = _measures(spark, base_dir, (fd.INACTIVATED_FORMS.table,))
    return sites.single_measure(m, "inactivated_forms", {"inactivated_forms": F.col("inactivated_forms")})


def site_visit_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days outstanding of projected visits per study site."""
    m = _measures(spark, base_dir, (fd.VISIT_PROJECTION.table,))
    return sites.single_measure(m, "n_visits", {"avg_days_outstanding": F.col("avg_days_outstanding")})


def feature_outer_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven measures merged into one row per study site, absent measures null."""
    return sites.feature_outer_merge(_measures(spark, base_dir))


def site_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight risk features per study site, absent measures 0.0."""
    return sites.zero_fill(feature_outer_merge(spark, base_dir))


def site_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per site across studies: the earliest study's row."""
    return sites.site_dedup(site_features(spark, base_dir))


def rule_risk_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated sites with the weighted rule score and the binary risk label."""
    return rules.add_rule_labels(site_dedup(spark, base_dir))


def site_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operational alert messages per site (no model probability)."""
    return rule_risk_labels(spark, base_dir).select(*sites.STUDY_SITE_KEY, rules.alerts().alias("alerts"))


def alert_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert count and any-alert flag per site."""
    df = rules.add_alert_summary(site_alerts(spark, base_dir))
    return df.select(*sites.STUDY_SITE_KEY, "alert_count", "alert_flag")


def site_narrative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-sentence plain-language risk summary per site (no model probability)."""
    return rule_risk_labels(spark, base_dir).select(
        *sites.STUDY_SITE_KEY, rules.urgent().alias("urgent"), rules.narrative().alias("ai_insight")
    )


def top_risk_sites_by_rules(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The n sites with the highest rule score, with their alerts."""
    labelled = rule_risk_labels(spark, base_dir).withColumn("alerts", rules.alerts())
    top = rules.top_n(labelled, F.col("risk_score_rule").desc_nulls_last(), n)
    return top.select(
        "rank", *sites.STUDY_SITE_KEY, "risk_score_rule", "risk_label", "alerts"
    )


def study_feed_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study: usable rows of each feed and the number of event feeds that arrived."""
    return reports.study_feed_coverage(read_feed_tables(spark, base_dir))


def feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw feed rows rejected or blanked by validation, by feed, study and reason.

    The rejected rows themselves are kept for review under
    `<output root>/quarantine/<input>`, partitioned by feed. Each input folder
    has its own, which a rerun replaces whole; the counts are those of the rows
    written.
    """
    rejected = reports.quarantined_rows(read_feed_tables(spark, base_dir))
    folder = quarantine_folder(spark, base_dir)
    rejected.hint("rebalance", "feed").write.mode("overwrite").partitionBy("feed").parquet(folder)
    kept = spark.read.schema(rejected.schema).parquet(folder)
    return kept.groupBy("feed", "study_folder", "reason").agg(F.count(F.lit(1)).alias("rows"))


def quarantine_folder(spark: SparkSession, base_dir: str) -> str:
    """Where `feed_quarantine` keeps the rejected rows of one input folder."""
    return f"{output_root(spark)}/quarantine/{source_tag(base_dir)}"


def unmapped_subject_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows and subjects that no subject list maps to a site, per study and feed."""
    return reports.unmapped_subject_totals(conformed_event_feeds(spark, base_dir), subject_map(spark, base_dir))


def subject_site_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subjects placed at more than one site key within a study."""
    return reports.subject_site_conflicts(subject_map(spark, base_dir))


def study_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based risk per study, scored before cross-study dedup."""
    return reports.study_risk_summary(rules.add_rule_labels(site_features(spark, base_dir)))


def country_risk_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based site risk rolled up to countries."""
    return reports.country_risk_rollup(rule_risk_labels(spark, base_dir))


def sae_review_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """SAE discrepancies per site still pending review or with an open action."""
    return reports.sae_review_backlog(_conformed(spark, base_dir, fd.SAE_REVIEW), subject_map(spark, base_dir))


def site_enrolment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct subjects per study site by enrolment status."""
    return reports.site_enrolment_status(feed_subject_metrics(spark, base_dir))


def visit_overdue_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projected visits per study site that are overdue, and how far."""
    return reports.visit_overdue_by_site(feed_visit_projection(spark, base_dir), subject_map(spark, base_dir))


def coding_status_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coding workload per study site by coding status."""
    return reports.coding_status_by_site(_conformed(spark, base_dir, fd.CODING_STATUS), subject_map(spark, base_dir))


def missing_page_forms(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The forms with the most missing pages in each study."""
    return reports.missing_page_forms(_conformed(spark, base_dir, fd.MISSING_PAGE_FORMS), subject_map(spark, base_dir), n)
