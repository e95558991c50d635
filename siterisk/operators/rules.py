"""Transparent rule scoring, alert messages and plain-language site narratives.

Everything here is a native Spark expression (no Python UDF), so scoring runs
inside whole-stage code generation next to the aggregation that feeds it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siterisk.operators.sites import FEATURES, SITE_KEY

# Weights of the rule score, added in exactly this order as doubles.
RULE_WEIGHTS = (
    ("open_issues", 0.3),
    ("sae_events", 3.0),
    ("missing_pages", 0.5),
    ("missing_labs", 0.4),
    ("coding_backlog", 0.4),
    ("inactivated_forms", 0.6),
    ("avg_missing_days", 0.1),
    ("avg_days_outstanding", 0.1),
)

# A site is labelled high risk (1) when any of these lower bounds is reached.
LABEL_THRESHOLDS = (
    ("sae_events", 1.0),
    ("open_issues", 5.0),
    ("missing_pages", 3.0),
    ("inactivated_forms", 1.0),
    ("risk_score_rule", 5.0),
)

# Alert rules in output order: message, input column, comparison, threshold.
ALERT_RULES = (
    ("Serious adverse events present", "sae_events", ">", 0.0),
    ("High unresolved data queries", "open_issues", ">=", 5.0),
    ("Frequent missing pages", "missing_pages", ">=", 3.0),
    ("Lab data gaps", "missing_labs", ">=", 2.0),
    ("Backlog in medical coding", "coding_backlog", ">=", 2.0),
    ("Forms/folders inactivated", "inactivated_forms", ">=", 1.0),
    ("Model: probability > 0.6", "risk_probability", ">", 0.6),
)

URGENT_PROBABILITY = 0.6


@dataclass(frozen=True)
class NarrativeTemplate:
    """Wording of the three-sentence site narrative."""

    site_missing: str = "N/A"
    country_missing: str = "unknown"
    probability_missing: str = "n/a"
    urgent_advice: str = (
        "Act now: correct the site's data, match its SAE records and call the site before 48 hours have passed."
    )
    routine_advice: str = "No special step is due; the next planned monitoring visit can cover these points."


def risk_score(cols: dict[str, Column] | None = None) -> Column:
    """The weighted rule score, summed in the declared order."""
    cols = cols or {}
    total = None
    for name, weight in RULE_WEIGHTS:
        term = F.lit(weight) * cols.get(name, F.col(name))
        total = term if total is None else total + term
    return total


def risk_label(score: Column) -> Column:
    cond = None
    for name, bound in LABEL_THRESHOLDS:
        c = (score if name == "risk_score_rule" else F.col(name)) >= F.lit(bound)
        cond = c if cond is None else cond | c
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def add_rule_labels(sites: DataFrame) -> DataFrame:
    """Adds `risk_score_rule` and `risk_label`; absent features count as 0.0."""
    missing = [f for f in FEATURES if f not in sites.columns]
    if missing:
        sites = sites.withColumns({f: F.lit(0.0) for f in missing})
    sites = sites.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in FEATURES})
    sites = sites.withColumn("risk_score_rule", risk_score())
    return sites.withColumn("risk_label", risk_label(F.col("risk_score_rule")))


def _compare(c: Column, op: str, bound: float) -> Column:
    return c > F.lit(bound) if op == ">" else c >= F.lit(bound)


def alerts(probability: Column | None = None) -> Column:
    """Messages of the rules that hold, in order; null inputs never fire; none gives []."""
    hits = []
    for message, name, op, bound in ALERT_RULES:
        if name == "risk_probability":
            if probability is None:
                continue
            value = probability
        else:
            value = F.col(name)
        hits.append(F.when(_compare(value, op, bound), F.lit(message)))
    return F.array_compact(F.array(*hits))


def add_alert_summary(df: DataFrame, alerts_col: str = "alerts") -> DataFrame:
    count = F.size(F.col(alerts_col)).cast("int")
    return df.withColumns(
        {"alert_count": count, "alert_flag": F.when(count > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")}
    )


def urgent(probability: Column | None = None) -> Column:
    cond = F.coalesce(F.col("sae_events") > 0, F.lit(False))
    if probability is not None:
        cond = cond | F.coalesce(probability >= F.lit(URGENT_PROBABILITY), F.lit(False))
    return cond


def _or_default(c: Column, default: str) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def _whole(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0)).cast("bigint").cast("string")


def narrative(probability: Column | None = None, template: NarrativeTemplate = NarrativeTemplate()) -> Column:
    """Three sentences joined by single spaces: who and how likely, the signals, the advice."""
    p = probability if probability is not None else F.lit(None).cast("double")
    first = F.concat(
        F.lit("At site "),
        _or_default(F.col("site_id"), template.site_missing),
        F.lit(", country "),
        _or_default(F.col("country"), template.country_missing),
        F.lit(", the model puts the chance of high risk at "),
        F.coalesce(F.format_number(p, 2), F.lit(template.probability_missing)),
        F.lit("."),
    )
    second = F.concat(
        F.lit("Still to resolve are "),
        _whole("open_issues"),
        F.lit(" review issues and "),
        _whole("sae_events"),
        F.lit(" serious-event discrepancies, with "),
        _whole("missing_pages"),
        F.lit(" CRF pages and "),
        _whole("missing_labs"),
        F.lit(" lab entries outstanding and "),
        _whole("coding_backlog"),
        F.lit(" terms left to code."),
    )
    third = F.when(urgent(probability), F.lit(template.urgent_advice)).otherwise(F.lit(template.routine_advice))
    return F.concat_ws(" ", first, second, third)


def site_order() -> list[Column]:
    """Ascending site key with nulls last: the tie-break of every site ranking."""
    return [F.col(c).asc_nulls_last() for c in SITE_KEY]


def top_n(df: DataFrame, by: Column, n: int, rank_name: str = "rank") -> DataFrame:
    """The n rows first in `by` then site order, numbered from 1.

    The limit runs first as a distributed top-k; only the n survivors are
    numbered, so the single-partition window sees n rows, not the table.
    """
    order = [by, *site_order()]
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
