"""Operators over the workbook listing: one row per file with its sheets and raw header row.

Everything per file is a row-level array expression (no explode-and-regroup),
so these jobs never shuffle except to choose one file per study and feed.
"""

from __future__ import annotations

import datetime as dt
import re
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterisk.functions.cleaning import normalize_header
from siterisk.operators.feeds import FEEDS

LOCK_PREFIX = "~$"
WORKBOOK_SUFFIX = ".xlsx"

# Canonical feed columns and the header names they accept, in priority order.
FEED_COLUMN_ALIASES = (
    ("subject_id", ("subject_id", "subject", "subject_name", "patient_id")),
    ("site_id", ("site_id", "site", "site_number", "siteid", "study_site_number")),
    ("open_issue_count", ("open_issue_count", "total_open_issue_count_per_subject")),
    ("days_missing", ("days_missing", "of_days_missing")),
    ("days_outstanding", ("days_outstanding",)),
    ("require_coding", ("require_coding",)),
    ("discrepancy_id", ("discrepancy_id",)),
    ("country", ("country",)),
    ("region", ("region",)),
    ("project_name", ("project_name",)),
    ("audit_action", ("audit_action",)),
)

# Header aliases of harmonised monitoring data and the column each maps to.
MONITORING_ALIASES = {
    "subject id": "subject_id",
    "subjectid": "subject_id",
    "subj_id": "subject_id",
    "site": "site_id",
    "site id": "site_id",
    "sitename": "site_id",
    "visit": "visit_name",
    "visit name": "visit_name",
    "visit_date": "visit_date",
    "visit date": "visit_date",
    "datetime": "visit_date",
    "date": "visit_date",
    "adverse event": "adverse_event",
    "sae": "serious_adverse_event",
    "status": "record_status",
    "metric": "metric_name",
    "value": "metric_value",
}
HARMONISED_COLUMNS = (
    "subject_id",
    "site_id",
    "visit_date",
    "visit_name",
    "adverse_event",
    "serious_adverse_event",
    "record_status",
    "metric_name",
    "metric_value",
)
REQUIRED_FIELDS = ("subject_id", "site_id", "visit_date")


def normalize_name(name: str) -> str:
    """Python twin of `normalize_header`, for constant alias keys."""
    return re.sub(r"[^0-9A-Za-z]+", "_", name).strip("_").lower()


def harmonize_lookup() -> dict[str, str]:
    lookup = {normalize_name(k): v for k, v in MONITORING_ALIASES.items()}
    lookup.update({c: c for c in HARMONISED_COLUMNS})
    return lookup


def study_discovery(files: DataFrame) -> DataFrame:
    """Study folders that hold workbook files, with their file counts (lock and unreadable files included)."""
    return files.groupBy("study_folder").agg(F.count(F.lit(1)).alias("files"))


def _candidate_feeds(name: Column) -> Column:
    """Array of feed names whose keyword the (lower-cased) workbook name contains."""
    lower = F.lower(name)
    is_workbook = lower.endswith(WORKBOOK_SUFFIX) & ~lower.startswith(LOCK_PREFIX)
    hits = [F.when(is_workbook & lower.contains(spec.keyword), F.lit(spec.short)) for spec in FEEDS]
    return F.array_compact(F.array(*hits))


def feed_candidates(files: DataFrame) -> DataFrame:
    """(file, feed) pairs for every workbook whose name carries the feed's keyword."""
    return files.select("file_id", "study_folder", "file_name", "headers", F.explode(_candidate_feeds(F.col("file_name"))).alias("feed"))


def feed_file_match(files: DataFrame) -> DataFrame:
    """Per study and feed: the candidate with the lowest file name (then file id), and the candidate count."""
    cands = files.select("file_id", "study_folder", "file_name", F.explode(_candidate_feeds(F.col("file_name"))).alias("feed"))
    best = cands.groupBy("study_folder", "feed").agg(
        F.min(F.struct("file_name", "file_id")).alias("_best"), F.count(F.lit(1)).alias("candidates")
    )
    return best.select(
        "study_folder", "feed", F.col("_best.file_id").alias("file_id"), F.col("_best.file_name").alias("file_name"), "candidates"
    )


def workbook_schema_profile(files: DataFrame) -> DataFrame:
    """One row per file and raw header position (from 1) of the first sheet."""
    rows = files.where(F.col("headers").isNotNull()).select(
        "file_id",
        "study_folder",
        F.try_element_at("sheet_names", F.lit(1)).alias("first_sheet"),
        F.posexplode("headers").alias("_pos", "header"),
    )
    return rows.select("file_id", (F.col("_pos") + 1).cast("int").alias("position"), "study_folder", "first_sheet", "header")


def file_manifest(files: DataFrame) -> DataFrame:
    """Per file: metadata, sheet and column counts, structural status and lock-file flag."""
    sheets, headers = F.col("sheet_names"), F.col("headers")
    status = (
        F.when(sheets.isNull() | headers.isNull(), F.lit("corrupt"))
        .when(F.size(headers) == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return files.select(
        "file_id",
        "study_folder",
        "path",
        "size_bytes",
        "modified_at",
        F.when(sheets.isNotNull(), F.size(sheets)).cast("int").alias("sheet_count"),
        F.when(headers.isNotNull(), F.size(headers)).cast("int").alias("column_count"),
        status.alias("status"),
        F.col("file_name").startswith(LOCK_PREFIX).alias("is_lock_file"),
    )


def header_normalize(profile: DataFrame) -> DataFrame:
    """Each raw header with its lower-case snake-case name."""
    return profile.select("file_id", "position", "header", normalize_header(F.col("header")).alias("normalized"))


def usable_columns(headers: Column) -> Column:
    """Normalised names in order, without empty or `unnamed…` ones; repeats get `_2`, `_3`, …"""
    names = F.transform(headers, lambda h: normalize_header(h))
    kept = F.filter(names, lambda n: (n != "") & ~n.startswith("unnamed"))

    def suffixed(n: Column, i: Column) -> Column:
        seen = F.size(F.filter(F.slice(kept, 1, i), lambda x: x == n))
        return F.when(seen > 0, F.concat(n, F.lit("_"), (seen + 1).cast("string"))).otherwise(n)

    return F.transform(kept, suffixed)


def drop_unnamed_columns(files: DataFrame) -> DataFrame:
    """Per readable file: its usable column names and how many headers were dropped."""
    rows = files.where(F.col("headers").isNotNull()).select("file_id", "headers", usable_columns(F.col("headers")).alias("columns"))
    return rows.select("file_id", "columns", (F.size("headers") - F.size("columns")).cast("int").alias("dropped"))


def feed_header_mapping(files: DataFrame) -> DataFrame:
    """Per candidate feed file: each canonical column with an accepted header, and the header used."""
    cands = feed_candidates(files.where(F.col("headers").isNotNull()))
    cols = usable_columns(F.col("headers"))
    pairs = []
    for canonical, aliases in FEED_COLUMN_ALIASES:
        source = F.coalesce(*[F.when(F.array_contains(cols, a), F.lit(a)) for a in aliases])
        pairs.append(F.struct(F.lit(canonical).alias("column"), source.alias("source")))
    found = F.filter(F.array(*pairs), lambda p: p["source"].isNotNull())
    return cands.select("file_id", "feed", F.inline(found))


def _harmonize_map() -> Column:
    lookup = harmonize_lookup()
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in lookup.items()))


def schema_harmonize(files: DataFrame) -> DataFrame:
    """Each usable header that maps to one of the nine harmonised column names (whole names only)."""
    names = files.where(F.col("headers").isNotNull()).select("file_id", F.explode(usable_columns(F.col("headers"))).alias("name"))
    mapped = names.select("file_id", "name", F.try_element_at(_harmonize_map(), F.col("name")).alias("harmonized"))
    return mapped.where(F.col("harmonized").isNotNull())


def required_fields(files: DataFrame, keys: tuple[str, ...] = ("file_id", "study_folder")) -> DataFrame:
    """Per readable file, named by `keys`: each required field that none of its headers harmonises to."""
    lookup = _harmonize_map()
    readable = files.where(F.col("headers").isNotNull())
    harmonized = F.transform(usable_columns(F.col("headers")), lambda n: F.try_element_at(lookup, n))
    required = F.array(*[F.lit(r) for r in REQUIRED_FIELDS])
    missing = F.filter(required, lambda r: ~F.coalesce(F.array_contains(harmonized, r), F.lit(False)))
    return readable.select(*keys, F.explode(missing).alias("missing_field"))


# A feed whose newest workbook is older than this many days at the reporting date is overdue.
DELIVERY_MAX_AGE_DAYS = 14
DEFAULT_AS_OF = dt.date(2024, 6, 30)


def feed_delivery_gaps(files: DataFrame, as_of: dt.date | None = None, max_age_days: int = DELIVERY_MAX_AGE_DAYS) -> DataFrame:
    """Per study and feed with a candidate workbook: the newest delivery, its age in days at `as_of`, and whether it is overdue.

    Deliveries after `as_of` do not count; a feed with none before it has a
    null age and is overdue.
    """
    day = F.lit(as_of or DEFAULT_AS_OF)
    cands = files.select("study_folder", "modified_at", F.explode(_candidate_feeds(F.col("file_name"))).alias("feed"))
    latest = cands.groupBy("study_folder", "feed").agg(
        F.max(F.when(F.to_date("modified_at") <= day, F.col("modified_at"))).alias("last_delivery")
    )
    age = F.datediff(day, F.to_date("last_delivery")).cast("int")
    return latest.select(
        "study_folder",
        "feed",
        "last_delivery",
        age.alias("age_days"),
        F.coalesce(age > F.lit(max_age_days), F.lit(True)).alias("overdue"),
    )
