"""Declarative specs for the eight study feeds and the one function that conforms them.

Each feed arrives as a table whose headers are already lower-case snake case but
may use any accepted variant name. `conform_feed` turns it into typed, cleaned
rows with canonical names, in one projection and one filter per feed. A column
that the input lacks becomes a typed null, so one spec serves the Parquet
landing tables and decoded workbooks alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterisk.functions.cleaning import (
    blank_to_null,
    clean_identifier,
    clean_site_id,
    is_number_text,
    parse_number,
    trimmed_or_null,
    yes_flag,
)

# Accepted header names of the two key columns, in priority order.
SUBJECT_ALIASES = ("subject_id", "subject", "subject_name", "patient_id")
SITE_ALIASES = ("site_id", "site", "site_number", "siteid", "study_site_number")

_TYPES = {
    "subject": "string",
    "site": "string",
    "text": "string",
    "trimmed": "string",
    "number": "double",
    "number_or_zero": "double",
    "flag": "boolean",
}


@dataclass(frozen=True)
class Field:
    """One output column: its name, how its cells are cleaned and the input names it accepts."""

    name: str
    kind: str
    aliases: tuple[str, ...]

    @property
    def spark_type(self) -> str:
        return _TYPES[self.kind]


@dataclass(frozen=True)
class FeedSpec:
    """A study feed: its table name, short name, workbook file keyword and output fields."""

    table: str
    short: str
    keyword: str
    fields: tuple[Field, ...]
    required: tuple[str, ...] = ("subject_id",)
    blank_study_is_null: bool = False

    @property
    def columns(self) -> list[str]:
        return ["study_folder"] + [f.name for f in self.fields]

    @property
    def number_field(self) -> Field | None:
        for f in self.fields:
            if f.kind in ("number", "number_or_zero"):
                return f
        return None


SUBJECT = Field("subject_id", "subject", SUBJECT_ALIASES)
SITE = Field("site_id", "site", SITE_ALIASES)

SUBJECT_METRICS = FeedSpec(
    "subject_metrics",
    "subject_metrics",
    "cpid_edc_metrics",
    (
        SUBJECT,
        SITE,
        Field("project_name", "text", ("project_name",)),
        Field("region", "text", ("region",)),
        Field("country", "text", ("country",)),
        Field("site_name", "text", ("site_name",)),
        Field("latest_visit", "text", ("latest_visit", "latest_visit_sv", "latest_visit_sv_source_rave_edc_bo4")),
        Field("subject_status", "text", ("subject_status", "subject_status_source_primary_form")),
    ),
    required=("subject_id", "site_id"),
    blank_study_is_null=True,
)
OPEN_ISSUES = FeedSpec(
    "open_issues",
    "open_issues",
    "compiled_edrr",
    (SUBJECT, Field("open_issue_count", "number_or_zero", ("open_issue_count", "total_open_issue_count_per_subject"))),
)
SAE = FeedSpec(
    "sae_discrepancies",
    "sae",
    "sae",
    (SUBJECT, Field("discrepancy_id", "trimmed", ("discrepancy_id",))),
)
CODING = FeedSpec(
    "coding_report",
    "coding",
    "codingreport",
    (SUBJECT, Field("require_coding_flag", "flag", ("require_coding",))),
)
MISSING_PAGES = FeedSpec(
    "missing_pages",
    "missing_pages",
    "missing_pages",
    (SUBJECT, Field("days_missing", "number", ("days_missing", "of_days_missing"))),
)
MISSING_LABS = FeedSpec(
    "missing_labs",
    "missing_labs",
    "missing_lab",
    (SUBJECT, Field("lab_test", "text", ("lab_test",))),
)
INACTIVATED_FORMS = FeedSpec(
    "inactivated_forms",
    "inactivated_forms",
    "inactivated",
    (SUBJECT, Field("audit_action", "text", ("audit_action",))),
)
VISIT_PROJECTION = FeedSpec(
    "visit_projection",
    "visit_projection",
    "visit projection",
    (SUBJECT, Field("days_outstanding", "number", ("days_outstanding",))),
)

# The SAE feed with its review workflow columns, for the review-backlog report.
SAE_REVIEW = FeedSpec(
    "sae_discrepancies",
    "sae",
    "sae",
    (
        SUBJECT,
        Field("discrepancy_id", "trimmed", ("discrepancy_id",)),
        Field("review_status", "text", ("review_status",)),
        Field("action_status", "text", ("action_status",)),
    ),
)

# Feeds with the extra columns some reports break down by.
CODING_STATUS = FeedSpec(
    "coding_report",
    "coding",
    "codingreport",
    (SUBJECT, Field("coding_status", "text", ("coding_status",))),
)
MISSING_PAGE_FORMS = FeedSpec(
    "missing_pages",
    "missing_pages",
    "missing_pages",
    (SUBJECT, Field("form_name", "text", ("form_name",)), Field("days_missing", "number", ("days_missing", "of_days_missing"))),
)

FEEDS = (
    SUBJECT_METRICS,
    OPEN_ISSUES,
    SAE,
    CODING,
    MISSING_PAGES,
    MISSING_LABS,
    INACTIVATED_FORMS,
    VISIT_PROJECTION,
)
EVENT_FEEDS = FEEDS[1:]
FEEDS_BY_TABLE = {f.table: f for f in FEEDS}

_CLEANERS = {
    "subject": clean_identifier,
    "site": clean_site_id,
    "text": blank_to_null,
    "trimmed": trimmed_or_null,
    "number": parse_number,
    "number_or_zero": parse_number,
}


def _present(df: DataFrame, aliases: tuple[str, ...]) -> list[str]:
    cols = set(df.columns)
    return [a for a in aliases if a in cols]


def field_value(df: DataFrame, field: Field) -> Column:
    """The cleaned value of `field`: the first present alias whose cleaned cell is not null."""
    names = _present(df, field.aliases)
    if not names:
        value = F.lit(0.0) if field.kind == "number_or_zero" else F.lit(None)
        if field.kind == "flag":
            value = F.lit(False)
        return value.cast(field.spark_type)
    if field.kind == "flag":
        value = yes_flag(F.coalesce(*[F.col(n) for n in names]))
    else:
        clean = _CLEANERS[field.kind]
        parts = [clean(F.col(n)) for n in names]
        value = parts[0] if len(parts) == 1 else F.coalesce(*parts)
        if field.kind == "number_or_zero":
            value = F.coalesce(value, F.lit(0.0))
    return value.cast(field.spark_type)


def conform_feed(df: DataFrame, spec: FeedSpec, keep_columns: tuple[str, ...] = ()) -> DataFrame:
    """Typed, cleaned feed rows; rows missing a required key are dropped, repeats stay. `keep_columns` stay as they are."""
    study = blank_to_null("study_folder") if spec.blank_study_is_null else F.col("study_folder")
    out = df.select(study.alias("study_folder"), *keep_columns, *[field_value(df, f).alias(f.name) for f in spec.fields])
    keep = None
    for name in spec.required:
        cond = F.col(name).isNotNull()
        keep = cond if keep is None else keep & cond
    return out.where(keep)


def row_is_usable(df: DataFrame, spec: FeedSpec) -> Column:
    """True for raw rows that `conform_feed` keeps."""
    by_name = {f.name: f for f in spec.fields}
    keep = None
    for name in spec.required:
        cond = field_value(df, by_name[name]).isNotNull()
        keep = cond if keep is None else keep & cond
    return keep


def quarantine_reason(df: DataFrame, spec: FeedSpec) -> Column:
    """Why validation rejects or blanks out a raw row, or null when it passes.

    `missing_subject` comes first; then `missing_site` for the subject list and
    `bad_number` for a number cell that is not blank yet does not parse.
    """
    subject = field_value(df, SUBJECT)
    reason = F.when(subject.isNull(), F.lit("missing_subject"))
    if spec is SUBJECT_METRICS:
        reason = reason.when(field_value(df, SITE).isNull(), F.lit("missing_site"))
    number = spec.number_field
    if number is not None:
        names = _present(df, number.aliases)
        if names:
            cell = F.coalesce(*[trimmed_or_null(F.col(n)) for n in names])
            reason = reason.when(cell.isNotNull() & ~is_number_text(cell), F.lit("bad_number"))
    return reason
