"""Subject-to-site mapping and the eight per-site risk features.

Plan shape, chosen for scale: the seven event feeds are unioned into one long
table and pre-aggregated per (study, subject, discrepancy) with map-side partial
aggregation, so a subject that holds a third of all rows collapses to a handful
of rows before any shuffle. The small per-subject table is then joined once to
the subject map and grouped once by site. Seven joins, seven aggregations and
six full outer joins become one join and two aggregations, and the plan size
does not depend on the number of studies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterisk.operators.feeds import (
    CODING,
    INACTIVATED_FORMS,
    MISSING_LABS,
    MISSING_PAGES,
    OPEN_ISSUES,
    SAE,
    VISIT_PROJECTION,
)

SITE_KEY = ("site_id", "country", "region", "project_name")
STUDY_SITE_KEY = ("study_folder",) + SITE_KEY
FEATURES = (
    "open_issues",
    "sae_events",
    "coding_backlog",
    "missing_pages",
    "missing_labs",
    "inactivated_forms",
    "avg_missing_days",
    "avg_days_outstanding",
)
DEDUP_KEY = ("site_id", "country", "project_name")

# The measure each event feed contributes, and the value column it carries.
_FEED_VALUE = {
    OPEN_ISSUES.table: "open_issue_count",
    MISSING_PAGES.table: "days_missing",
    VISIT_PROJECTION.table: "days_outstanding",
}


def subject_map(subjects: DataFrame) -> DataFrame:
    """Distinct (study, subject, site key) rows from the conformed subject list.

    A subject at two sites of a study gives two rows; repeats give one. The
    distinct runs map-side first, so many copies of one row collapse before
    any shuffle; the join then re-partitions the already distinct rows.
    """
    return subjects.select("study_folder", "subject_id", *SITE_KEY).distinct()


def mapped_studies(smap: DataFrame) -> DataFrame:
    """Studies with at least one subject-map row; other studies score nothing."""
    return smap.select("study_folder").distinct()


def _long_feed_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Conformed event-feed rows in one shape: feed, study, subject and measure inputs."""
    parts = []
    for table, df in feeds.items():
        value = F.col(_FEED_VALUE[table]) if table in _FEED_VALUE else F.lit(None)
        flag = F.col("require_coding_flag") if table == CODING.table else F.lit(False)
        disc = F.col("discrepancy_id") if table == SAE.table else F.lit(None)
        parts.append(
            df.select(
                F.lit(table).alias("feed"),
                "study_folder",
                "subject_id",
                value.cast("double").alias("value"),
                flag.cast("boolean").alias("flag"),
                disc.cast("string").alias("discrepancy_id"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def subject_site_join(feeds: dict[str, DataFrame], smap: DataFrame) -> DataFrame:
    """Every conformed feed row with the site key of each matching map row.

    Matching is on (study_folder, subject_id) only, never across studies; a row
    without a match keeps one row with a null site key.
    """
    parts = [df.select(F.lit(t).alias("feed"), "study_folder", "subject_id") for t, df in feeds.items()]
    rows = reduce(DataFrame.unionByName, parts)
    joined = rows.join(smap, ["study_folder", "subject_id"], "left")
    return joined.select("feed", "study_folder", "subject_id", *SITE_KEY)


def _is(table: str) -> Column:
    return F.col("feed") == F.lit(table)


def subject_measures(long: DataFrame, *by: str) -> DataFrame:
    """Partial sums and counts per (study, subject, discrepancy id) and the columns `by`, from rows of all feeds in one shape."""
    v = F.col("value")
    return long.groupBy("study_folder", *by, "subject_id", "discrepancy_id").agg(
        F.count_if(_is(OPEN_ISSUES.table)).alias("n_open"),
        F.sum(F.when(_is(OPEN_ISSUES.table), v)).alias("s_open"),
        F.count_if(_is(SAE.table)).alias("n_sae"),
        F.count_if(_is(CODING.table)).alias("n_coding"),
        F.count_if(_is(CODING.table) & F.col("flag")).alias("n_flagged"),
        F.count_if(_is(MISSING_PAGES.table)).alias("n_pages"),
        F.sum(F.when(_is(MISSING_PAGES.table), v)).alias("s_days"),
        F.count(F.when(_is(MISSING_PAGES.table), v)).alias("c_days"),
        F.count_if(_is(MISSING_LABS.table)).alias("n_labs"),
        F.count_if(_is(INACTIVATED_FORMS.table)).alias("n_forms"),
        F.count_if(_is(VISIT_PROJECTION.table)).alias("n_visits"),
        F.sum(F.when(_is(VISIT_PROJECTION.table), v)).alias("s_out"),
        F.count(F.when(_is(VISIT_PROJECTION.table), v)).alias("c_out"),
    )


def site_totals(subjects: DataFrame, *by: str) -> DataFrame:
    """Row counts per feed and raw measures per site and the columns `by`, from subjects' measures joined to their sites."""
    return subjects.groupBy(*STUDY_SITE_KEY, *by).agg(
        F.sum("n_open").alias("n_open"),
        F.sum("s_open").alias("open_issues"),
        F.sum("n_sae").alias("n_sae"),
        F.count_distinct("discrepancy_id").alias("sae_events"),
        F.sum("n_coding").alias("n_coding"),
        F.sum("n_flagged").alias("coding_backlog"),
        F.sum("n_pages").alias("missing_pages"),
        F.try_divide(F.sum("s_days"), F.sum("c_days")).alias("avg_missing_days"),
        F.sum("n_labs").alias("missing_labs"),
        F.sum("n_forms").alias("inactivated_forms"),
        F.sum("n_visits").alias("n_visits"),
        F.try_divide(F.sum("s_out"), F.sum("c_out")).alias("avg_days_outstanding"),
    )


def site_measures(feeds: dict[str, DataFrame], smap: DataFrame) -> DataFrame:
    """Per (study, site key): row counts per feed and the raw measures.

    Unmapped subjects fall into their study's all-null site key. Studies with
    no subject-map rows are dropped after aggregation, where the table is small.
    """
    joined = subject_measures(_long_feed_rows(feeds)).join(smap, ["study_folder", "subject_id"], "left")
    agg = site_totals(joined)
    # An inner join with the (small, distinct) study list rather than a semi
    # join: Catalyst would push a semi join below the aggregate and the union,
    # repeating the study scan once per feed. Both sides are small here (one
    # row per site, one per study), so adaptive execution picks the strategy.
    return agg.join(mapped_studies(smap), "study_folder", "inner")


# Which row count tells whether a site has rows in the feed behind each feature.
_PRESENCE = {
    "open_issues": "n_open",
    "sae_events": "n_sae",
    "coding_backlog": "n_coding",
    "missing_pages": "missing_pages",
    "missing_labs": "missing_labs",
    "inactivated_forms": "inactivated_forms",
    "avg_missing_days": "missing_pages",
    "avg_days_outstanding": "n_visits",
}


def feature_outer_merge(measures: DataFrame, *by: str) -> DataFrame:
    """One row per study site (and the columns `by`) found in any feed; a feature is null where the site has no rows in its feed."""
    cols = [F.when(F.col(_PRESENCE[f]) > 0, F.col(f)).cast("double").alias(f) for f in FEATURES]
    return measures.select(*STUDY_SITE_KEY, *by, *cols)


def zero_fill(features: DataFrame) -> DataFrame:
    """Every null feature becomes 0.0."""
    return features.withColumns({f: F.coalesce(F.col(f), F.lit(0.0)) for f in FEATURES})


def site_features(feeds: dict[str, DataFrame], smap: DataFrame) -> DataFrame:
    """The eight risk features per study site, with absent measures as 0.0."""
    return zero_fill(feature_outer_merge(site_measures(feeds, smap)))


def single_measure(measures: DataFrame, presence: str, columns: dict[str, Column]) -> DataFrame:
    """Rows of one feed's measure: sites with rows in that feed, and the named columns."""
    return measures.where(F.col(presence) > 0).select(
        *STUDY_SITE_KEY, *[c.alias(n) for n, c in columns.items()]
    )


def site_dedup(features: DataFrame) -> DataFrame:
    """One row per (site_id, country, project_name) across studies, nulls equal.

    The kept row has the lowest study_folder, then a non-null region before a
    null one, then the lowest region. A min over a struct is a partial
    aggregate, so a hot site key never lands whole in one task.
    """
    cols = [c for c in features.columns if c not in DEDUP_KEY]
    order = F.struct(
        F.col("study_folder").alias("_study"),
        F.col("region").isNull().alias("_region_null"),
        F.col("region").alias("_region"),
        *[F.col(c) for c in cols],
    )
    best = features.groupBy(*DEDUP_KEY).agg(F.min(order).alias("_best"))
    rest = [c for c in cols if c not in ("study_folder", "region")]
    return best.select(
        F.col("_best.study_folder").alias("study_folder"),
        "site_id",
        "country",
        F.col("_best.region").alias("region"),
        "project_name",
        *[F.col(f"_best.{c}").alias(c) for c in rest],
    )
