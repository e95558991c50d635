"""Operational reports over the conformed feeds and the scored sites."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siterisk.operators.feeds import EVENT_FEEDS, FEEDS, FEEDS_BY_TABLE, quarantine_reason, row_is_usable
from siterisk.operators.sites import mapped_studies

# Subject status groups of the enrolment report, matched on the trimmed lower-case status.
ENROLMENT_STATUSES = (
    ("screening", "screening"),
    ("enrolled", "enrolled"),
    ("on_treatment", "on treatment"),
    ("follow_up", "follow-up"),
    ("completed", "completed"),
    ("discontinued", "discontinued"),
    ("screen_failure", "screen failure"),
)
PENDING_REVIEW = "pending for review"
OPEN_ACTION = "open"

SITE_KEY_COLUMNS = ["study_folder", "site_id", "country", "region", "project_name"]
OVERDUE_LONG_DAYS = 30
# Coding statuses of the coding report, matched on the trimmed lower-case status.
CODING_STATUSES = (("coded", "coded term"), ("uncoded", "uncoded term"), ("pending", "pending"))


def study_feed_coverage(raw: dict[str, DataFrame]) -> DataFrame:
    """Per study found in any raw feed table: usable rows per feed and how many event feeds arrived.

    One scan per table and a single aggregation; the usable test is the same
    expression that `conform_feed` filters on.
    """
    parts = [
        raw[spec.table].select(
            "study_folder", F.lit(spec.short).alias("feed"), row_is_usable(raw[spec.table], spec).alias("usable")
        )
        for spec in FEEDS
        if spec.table in raw
    ]
    rows = reduce(DataFrame.unionByName, parts)
    counts = rows.groupBy("study_folder").agg(
        *[F.count_if((F.col("feed") == spec.short) & F.col("usable")).alias(f"{spec.short}_rows") for spec in FEEDS]
    )
    present = sum((F.col(f"{spec.short}_rows") > 0).cast("int") for spec in EVENT_FEEDS)
    return counts.withColumn("feeds_present", present.cast("int"))


def quarantined_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """The rejected raw rows themselves, with feed, study and reason, kept for review as JSON text."""
    parts = []
    for table, df in raw.items():
        spec = FEEDS_BY_TABLE[table]
        parts.append(
            df.select(
                F.lit(table).alias("feed"),
                "study_folder",
                quarantine_reason(df, spec).alias("reason"),
                F.to_json(F.struct(*df.columns)).alias("row_json"),
            )
        )
    rows = reduce(DataFrame.unionByName, parts)
    return rows.where(F.col("reason").isNotNull())


def unmapped_subject_totals(feeds: dict[str, DataFrame], smap: DataFrame) -> DataFrame:
    """Per study with a subject map and event feed: rows and distinct subjects that no map row covers.

    Rows are first counted per (study, subject), one column per feed, with
    map-side partial aggregation: a hot subject collapses to one row, and the
    table is already partitioned the way the anti join needs. The counts are
    unpivoted to (study, feed) only after the join; studies without a subject
    map are dropped last, on the tiny per-study table.
    """
    parts = [df.select(F.lit(t).alias("feed"), "study_folder", "subject_id") for t, df in feeds.items()]
    rows = reduce(DataFrame.unionByName, parts)
    tables = list(feeds)
    per_subject = rows.groupBy("study_folder", "subject_id").agg(
        *[F.count_if(F.col("feed") == t).alias(f"_n{i}") for i, t in enumerate(tables)]
    )
    unmapped = per_subject.join(
        smap.select("study_folder", "subject_id").distinct(), ["study_folder", "subject_id"], "left_anti"
    )
    pairs = F.array(*[F.struct(F.lit(t).alias("feed"), F.col(f"_n{i}").alias("n")) for i, t in enumerate(tables)])
    long = unmapped.select("study_folder", F.inline(pairs)).where(F.col("n") > 0)
    totals = long.groupBy("study_folder", "feed").agg(
        F.sum("n").alias("unmapped_rows"), F.count(F.lit(1)).alias("unmapped_subjects")
    )
    return totals.join(mapped_studies(smap), "study_folder", "inner")


def subject_site_conflicts(smap: DataFrame) -> DataFrame:
    """Subjects that a study's subject list places at two or more site keys."""
    grouped = smap.groupBy("study_folder", "subject_id").agg(
        F.count(F.lit(1)).alias("map_rows"), F.array_sort(F.collect_set("site_id")).alias("site_ids")
    )
    return grouped.where(F.col("map_rows") >= 2)


def study_risk_summary(scored_study_sites: DataFrame) -> DataFrame:
    """Per study: mapped sites, high-risk sites and the mean and maximum rule score."""
    rows = scored_study_sites.where(F.col("site_id").isNotNull())
    return rows.groupBy("study_folder").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count_if(F.col("risk_label") == 1).alias("high_risk_sites"),
        F.avg("risk_score_rule").alias("mean_score"),
        F.max("risk_score_rule").alias("max_score"),
    )


def country_risk_rollup(labelled_sites: DataFrame) -> DataFrame:
    """Per country exactly as given: sites, high-risk sites, SAE events and mean rule score."""
    rows = labelled_sites.where(F.col("site_id").isNotNull())
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count_if(F.col("risk_label") == 1).alias("high_risk_sites"),
        F.sum("sae_events").alias("sae_events"),
        F.avg("risk_score_rule").alias("mean_score"),
    )


def sae_review_backlog(sae_rows: DataFrame, smap: DataFrame) -> DataFrame:
    """Per study site: SAE review rows, those still pending review or with an open action, and pending IDs.

    Statuses are compared trimmed and lower-cased, so case and trailing-space
    variants count together. Site attribution follows the subject map, as for
    the site features; studies without a subject map are skipped.
    """
    review = F.lower(F.trim(F.col("review_status")))
    action = F.lower(F.trim(F.col("action_status")))
    per_subject = (
        sae_rows.withColumn("_pending", F.coalesce(review == PENDING_REVIEW, F.lit(False)))
        .withColumn("_open", F.coalesce(action == OPEN_ACTION, F.lit(False)))
        .groupBy("study_folder", "subject_id", "discrepancy_id", "_pending")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("_open").alias("n_open"))
    )
    return _to_sites(
        per_subject,
        smap,
        [
            F.sum("n").alias("sae_rows"),
            F.sum(F.when(F.col("_pending"), F.col("n")).otherwise(F.lit(0))).alias("pending_review_rows"),
            F.sum("n_open").alias("open_action_rows"),
            F.count_distinct(F.when(F.col("_pending"), F.col("discrepancy_id"))).alias("pending_discrepancies"),
        ],
    )


def site_enrolment_status(subjects: DataFrame) -> DataFrame:
    """Per study site: distinct subjects in total and per status group; other or missing statuses count as `other`.

    Rows are first reduced to distinct (site, subject, status group), map-side,
    so the per-group counts are plain counts and only the total needs one
    distinct aggregate (several distinct aggregates would copy every row once
    per aggregate).
    """
    status = F.lower(F.trim(F.col("subject_status")))
    group = F.lit("other")
    for name, value in reversed(ENROLMENT_STATUSES):
        group = F.when(status == value, F.lit(name)).otherwise(group)
    key = ["study_folder", "site_id", "country", "region", "project_name"]
    distinct = subjects.select(*key, "subject_id", group.alias("_group")).distinct()
    names = [name for name, _ in ENROLMENT_STATUSES] + ["other"]
    return distinct.groupBy(*key).agg(
        F.count_distinct("subject_id").alias("subjects"),
        *[F.count_if(F.col("_group") == n).alias(n) for n in names],
    )


def _to_sites(per_subject: DataFrame, smap: DataFrame, aggs: list) -> DataFrame:
    """Roll per-subject partials up to study sites through the subject map (unmapped into the null key).

    The per-subject table is already combined map-side, so the join sees one
    row per subject however many feed rows it had. Studies without a subject
    map are dropped last, on the small per-site table.
    """
    joined = per_subject.join(smap, ["study_folder", "subject_id"], "left")
    out = joined.groupBy(*SITE_KEY_COLUMNS).agg(*aggs)
    return out.join(mapped_studies(smap), "study_folder", "inner")


def visit_overdue_by_site(visits: DataFrame, smap: DataFrame, long_days: int = OVERDUE_LONG_DAYS) -> DataFrame:
    """Per study site: projected visits, those overdue (days outstanding > 0), those overdue beyond `long_days`, and the most days outstanding."""
    days = F.col("days_outstanding")
    per_subject = visits.groupBy("study_folder", "subject_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(days > 0).alias("overdue"),
        F.count_if(days > F.lit(long_days)).alias("overdue_long"),
        F.max(days).alias("longest"),
    )
    return _to_sites(
        per_subject,
        smap,
        [
            F.sum("n").alias("projected_visits"),
            F.sum("overdue").alias("overdue_visits"),
            F.sum("overdue_long").alias(f"overdue_over_{long_days}_days"),
            F.max("longest").alias("max_days_outstanding"),
        ],
    )


def coding_status_by_site(coding: DataFrame, smap: DataFrame) -> DataFrame:
    """Per study site: coding rows by status (coded, uncoded, pending, other), statuses compared trimmed and lower-cased."""
    status = F.lower(F.trim(F.col("coding_status")))
    known = F.lit(False)
    partials = [F.count(F.lit(1)).alias("coding_rows")]
    for name, value in CODING_STATUSES:
        hit = F.coalesce(status == value, F.lit(False))
        known = known | hit
        partials.append(F.count_if(hit).alias(name))
    partials.append(F.count_if(~known).alias("other"))
    per_subject = coding.groupBy("study_folder", "subject_id").agg(*partials)
    names = ["coding_rows", *[n for n, _ in CODING_STATUSES], "other"]
    return _to_sites(per_subject, smap, [F.sum(c).alias(c) for c in names])


def missing_page_forms(pages: DataFrame, smap: DataFrame, n: int = 5) -> DataFrame:
    """Per study with a subject map: the n forms with the most missing pages, ties by form name.

    Counting is one aggregation by (study, form); the window then ranks one row
    per form within a study, so its partitions are bounded by the number of
    forms, not by the number of pages.
    """
    per_form = (
        pages.join(mapped_studies(smap), "study_folder", "inner")
        .groupBy("study_folder", "form_name")
        .agg(F.count(F.lit(1)).alias("missing_pages"), F.avg("days_missing").alias("avg_days_missing"))
    )
    order = Window.partitionBy("study_folder").orderBy(F.col("missing_pages").desc(), F.col("form_name").asc_nulls_last())
    ranked = per_form.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select("study_folder", "rank", "form_name", "missing_pages", "avg_days_missing")
