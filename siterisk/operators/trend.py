"""Rule-based site risk at each data cut, from feeds that are delivered again and again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterisk.functions.cleaning import clean_identifier, parse_number, trimmed_or_null, yes_flag
from siterisk.operators.broadcast import broadcast_if_small
from siterisk.operators.feeds import CODING, MISSING_PAGES, OPEN_ISSUES, SAE, VISIT_PROJECTION
from siterisk.operators.rules import add_rule_labels
from siterisk.operators.sites import FEATURES, STUDY_SITE_KEY, feature_outer_merge, site_totals, subject_measures, zero_fill

CUT = "data_cut"


def delivered_rows(cuts: DataFrame) -> DataFrame:
    """Delivered cells, cleaned as their feeds are. Rows without a subject stay: they still prove that the cut exists."""
    feed, value = F.col("feed"), F.col("value")
    number = F.when(feed == OPEN_ISSUES.table, F.coalesce(parse_number(value), F.lit(0.0))).when(
        feed.isin(MISSING_PAGES.table, VISIT_PROJECTION.table), parse_number(value)
    )
    return cuts.select(
        "feed",
        "study_folder",
        CUT,
        clean_identifier("subject").alias("subject_id"),
        number.alias("value"),
        ((feed == CODING.table) & yes_flag(value)).alias("flag"),
        F.when(feed == SAE.table, trimmed_or_null(value)).alias("discrepancy_id"),
    )


def labelled_cuts(subjects: DataFrame, smap: DataFrame) -> DataFrame:
    """Features, rule score and label per site and data cut, from measures per subject; unmapped subjects are left out."""
    totals = site_totals(subjects.join(smap, ["study_folder", "subject_id"]), CUT)
    return add_rule_labels(zero_fill(feature_outer_merge(totals, CUT)))


def site_history(cuts: DataFrame, smap: DataFrame) -> DataFrame:
    """Every site that any cut names, at every data cut of its study: features, score and label, 0 where it has no rows.

    `previous_score` and `next_label` are those of the study's neighbouring cuts, null beyond its first and last;
    `cuts_left` counts the later ones. One row per site holds its cuts in a map, which is as long as the calendar of
    deliveries, so neighbours need no sort by site.
    """
    labelled = labelled_cuts(subject_measures(delivered_rows(cuts), CUT), smap)
    measures = [*FEATURES, "risk_score_rule", "risk_label"]
    by_site = labelled.groupBy(*STUDY_SITE_KEY).agg(F.map_from_entries(F.collect_list(F.struct(CUT, F.struct(*measures)))).alias("_seen"))
    calendar = cuts.groupBy("study_folder").agg(F.array_sort(F.collect_set(CUT)).alias("_cuts"))
    rows = by_site.join(calendar, "study_folder").select("*", F.posexplode("_cuts").alias("_at", CUT))

    def at(cut: Column, name: str) -> Column:
        zero = F.lit(0) if name == "risk_label" else F.lit(0.0)
        return F.coalesce(F.try_element_at("_seen", cut)[name], zero)

    before, after = F.get("_cuts", F.col("_at") - 1), F.get("_cuts", F.col("_at") + 1)
    return rows.select(
        *STUDY_SITE_KEY,
        CUT,
        *[at(F.col(CUT), m).alias(m) for m in measures],
        F.when(before.isNotNull(), at(before, "risk_score_rule")).alias("previous_score"),
        F.when(after.isNotNull(), at(after, "risk_label")).alias("next_label"),
        (F.size("_cuts") - 1 - F.col("_at")).alias("cuts_left"),
    )


def discrepancy_history(cuts: DataFrame) -> DataFrame:
    """First and last delivery that lists each SAE discrepancy, how many between them do not, and when it was gone.

    A delivery is a data cut for which the study has any row of the SAE feed, also one without a subject.
    `resolved_cut` is the next delivery after the last that lists it, null while it is open. Only one row
    for each discrepancy and one calendar for each study are joined.
    """
    rows = cuts.where(F.col("feed") == SAE.table).select(
        "study_folder", CUT, clean_identifier("subject").alias("subject_id"), trimmed_or_null("value").alias("discrepancy_id")
    )
    calendar = rows.groupBy("study_folder").agg(F.array_sort(F.collect_set(CUT)).alias("_cuts"))
    found = (
        rows.where(F.col("subject_id").isNotNull() & F.col("discrepancy_id").isNotNull())
        .groupBy("study_folder", "subject_id", "discrepancy_id")
        .agg(F.min(CUT).alias("first_cut"), F.max(CUT).alias("last_cut"), F.size(F.collect_set(CUT)).alias("_listed"))
    )
    place = lambda cut: F.array_position("_cuts", F.col(cut))
    resolved = F.get("_cuts", place("last_cut").cast("int"))
    return found.join(broadcast_if_small(calendar), "study_folder").select(
        "study_folder",
        "subject_id",
        "discrepancy_id",
        "first_cut",
        "last_cut",
        (place("last_cut") - place("first_cut") + 1 - F.col("_listed")).alias("missed_cuts"),
        resolved.alias("resolved_cut"),
        F.date_diff(F.coalesce(resolved, "last_cut"), "first_cut").alias("days_open"),
    )
