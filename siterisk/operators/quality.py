"""Data-quality, freshness and anomaly checks over harmonised monitoring records.

Input: one table with a `dataset` column and the nine harmonised columns.
Per-dataset measures come from a single aggregation pass (`dataset_profile`);
exact duplicates and outliers need their own shuffles. Every per-dataset
table is tiny (one row per dataset), so the scoring joins on top of them cost
nothing next to the scans.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siterisk.operators.broadcast import broadcast_if_small
from siterisk.session import share

# The nine harmonised monitoring columns whose cells are checked for missing values.
MONITORED_COLUMNS = (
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
DEFAULT_AS_OF = dt.date(2024, 6, 30)


@dataclass(frozen=True)
class Thresholds:
    """Alerting thresholds and risk weights of the monitoring job."""

    missing_rate: float = 0.15
    duplicate_rate: float = 0.05
    outlier_z: float = 3.0
    freshness_days: int = 14
    row_count_z: float = 2.5
    shift_z: float = 2.5
    late_days: int = 14
    risk_alert: float = 0.6
    quality_alert: float = 0.7
    weight_quality: float = 0.5
    weight_operations: float = 0.25
    weight_anomaly: float = 0.25


DEFAULTS = Thresholds()


def _as_of(as_of: dt.date | str | None) -> Column:
    value = as_of or DEFAULT_AS_OF
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def is_missing(records: DataFrame, name: str) -> Column:
    """Null, or text that is empty after trimming."""
    c = F.col(name)
    if isinstance(records.schema[name].dataType, T.StringType):
        return c.isNull() | (F.trim(c) == "")
    return c.isNull()


def dataset_profile(records: DataFrame, as_of=None) -> DataFrame:
    """One aggregation pass: row, missing-cell, deviation and visit-date measures per dataset.

    Callers select what they need; Catalyst prunes the other aggregates.
    """
    day = _as_of(as_of)
    date = F.col("visit_date")
    deviates = F.col("subject_id").isNull() | F.col("site_id").isNull() | date.isNull() | (date > day)
    return records.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_missing(records, c)).alias(f"missing_{c}") for c in MONITORED_COLUMNS],
        F.count_if(deviates).alias("deviating_rows"),
        F.max(F.when(date <= day, date)).alias("last_visit_date"),
    )


def column_missingness(records: DataFrame) -> DataFrame:
    """Per dataset and monitored column: rows, missing cells and the missing rate."""
    prof = dataset_profile(records).select("dataset", "rows", *[f"missing_{c}" for c in MONITORED_COLUMNS])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"missing_{c}").alias("missing")) for c in MONITORED_COLUMNS]
    long = prof.select("dataset", "rows", F.inline(F.array(*pairs)))
    return long.select("dataset", "column_name", "rows", "missing", (F.col("missing") / F.col("rows")).alias("missing_rate"))


def missingness_from(prof: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Missing-cell measures from a `dataset_profile` table."""
    missing = sum(F.col(f"missing_{c}") for c in MONITORED_COLUMNS)
    out = prof.select(
        "dataset",
        (F.col("rows") * len(MONITORED_COLUMNS)).alias("cells"),
        missing.alias("missing_cells"),
    ).withColumn("missing_rate", F.col("missing_cells") / F.col("cells"))
    return out.withColumn("breach", F.col("missing_rate") > F.lit(t.missing_rate))


def missingness(records: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per dataset: cells, missing cells, their rate and whether it breaches the threshold."""
    return missingness_from(dataset_profile(records), t)


def row_digest(records: DataFrame) -> list[Column]:
    """Two independent 64-bit hashes of a whole row, which together tell any two different rows apart.

    A hash passes over nulls, so each column is followed by whether it is null.
    """
    cells = [x for c in records.columns for x in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*cells).alias("_digest"), F.xxhash64(F.lit(1), *cells).alias("_second_digest")]


def duplicate_rate(records: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per dataset: rows, distinct rows (all columns, nulls equal) and the duplicate share.

    Rows are compared by their digests, so neither memory nor the shuffle holds whole records. Identical
    rows are combined map-side before the shuffle, so a large group of copies never reaches one task whole.
    """
    copies = records.select("dataset", *row_digest(records)).groupBy("dataset", "_digest", "_second_digest")
    out = copies.agg(F.count(F.lit(1)).alias("_n")).groupBy("dataset").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    out = out.withColumn("duplicate_rate", F.lit(1.0) - F.col("distinct_rows") / F.col("rows"))
    return out.withColumn("breach", F.col("duplicate_rate") > F.lit(t.duplicate_rate))


def value_outliers(records: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per dataset: non-null metric values and those beyond `outlier_z` sample deviations of their measure.

    The per-measure statistics are one row per (dataset, measure); they are
    broadcast after a size check, so the records are scanned twice but never
    shuffled. Past the limit the join falls back to a skew-aware shuffle join.
    """
    values = records.select("dataset", "metric_name", "metric_value")
    stats = (
        values.where(F.col("metric_value").isNotNull())
        .groupBy("dataset", "metric_name")
        .agg(F.avg("metric_value").alias("_mean"), F.stddev_samp("metric_value").alias("_sd"))
    )
    joined = values.join(broadcast_if_small(stats), ["dataset", "metric_name"], "left")
    z = F.abs(F.col("metric_value") - F.col("_mean")) / F.col("_sd")
    is_outlier = F.col("metric_value").isNotNull() & (F.col("_sd") > 0) & (z > F.lit(t.outlier_z))
    out = joined.groupBy("dataset").agg(
        F.count("metric_value").alias("n_values"), F.count_if(is_outlier).alias("outliers")
    )
    rate = F.when(F.col("n_values") > 0, F.col("outliers") / F.col("n_values")).otherwise(F.lit(0.0))
    return out.withColumn("outlier_rate", rate)


def site_value_anomalies(records: DataFrame, z_limit: float = 2.5) -> DataFrame:
    """Sites whose mean of a measure lies further from that of all sites than chance explains: |z| above `z_limit`.

    z compares the site's mean with all values of the measure, in standard errors for the site's number of
    values; it is null where a measure does not vary. The records are scanned once: means and variances of all
    sites are merged from those of each site.
    """
    value = F.col("metric_value")
    finite = ~F.isnan(value) & (F.abs(value) < float("inf"))
    by_site = share(
        records.where(F.col("site_id").isNotNull() & finite)
        .groupBy("site_id", "metric_name")
        .agg(
            F.count("*").alias("n_values"),
            F.avg(value).alias("mean_value"),
            F.var_pop(value).alias("_spread"),
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
        )
    )
    n, mean = F.col("n_values"), F.col("mean_value")
    means = by_site.groupBy("metric_name").agg(F.sum("n_values").alias("_n"), (F.sum(n * mean) / F.sum(n)).alias("_mean"), (F.min("_low") < F.max("_high")).alias("_varies"))
    joined = by_site.join(broadcast_if_small(means), by_site["metric_name"].eqNullSafe(means["metric_name"])).drop(means["metric_name"])
    squares = joined.groupBy("metric_name").agg(F.sum(n * (F.col("_spread") + (mean - F.col("_mean")) ** 2)).alias("_squares"))
    joined = joined.join(broadcast_if_small(squares), joined["metric_name"].eqNullSafe(squares["metric_name"])).drop(squares["metric_name"])
    deviation = F.when(F.col("_varies"), F.sqrt(F.col("_squares") / (F.col("_n") - 1)))
    out = joined.withColumn("z", F.when(deviation > 0, (mean - F.col("_mean")) * F.sqrt(n) / deviation))
    anomaly = F.coalesce(F.abs("z") > z_limit, F.lit(False))
    return out.select("site_id", "metric_name", "n_values", "mean_value", "z", anomaly.alias("anomaly"))


def protocol_deviations_from(prof: DataFrame) -> DataFrame:
    return prof.select("dataset", "rows", "deviating_rows", (F.col("deviating_rows") / F.col("rows")).alias("deviation_rate"))


def protocol_deviations(records: DataFrame, as_of=None) -> DataFrame:
    """Per dataset: rows missing a required value or dated after `as_of`, and their share."""
    return protocol_deviations_from(dataset_profile(records, as_of))


def default_checks(as_of=None) -> dict[str, Column]:
    """The protocol checks that `protocol_deviations` makes, each by itself."""
    return {
        "missing_subject": F.col("subject_id").isNull(),
        "missing_site": F.col("site_id").isNull(),
        "missing_visit_date": F.col("visit_date").isNull(),
        "future_visit": F.col("visit_date") > _as_of(as_of),
    }


def protocol_check_report(records: DataFrame, checks: dict[str, Column] | None = None, as_of=None) -> DataFrame:
    """Per dataset and check: records, those that break it, and their share.

    `checks` names conditions on one record that are true when it breaks the protocol. One pass counts them
    all; a condition that a null leaves open is no failure.
    """
    checks = default_checks(as_of) if checks is None else checks
    counts = [F.struct(F.lit(n).alias("check_name"), F.count_if(c).alias("failing_rows")) for n, c in checks.items()]
    if not counts:
        counts = F.array().cast("array<struct<check_name:string,failing_rows:bigint>>")
    else:
        counts = F.array(*counts)
    found = records.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"), counts.alias("_counts"))
    found = found.select("dataset", "rows", F.inline("_counts"))
    return found.select("dataset", "check_name", "rows", "failing_rows", (F.col("failing_rows") / F.col("rows")).alias("failing_rate"))


def quality_from(prof: DataFrame, dup: DataFrame, outliers: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Quality score from a profile, duplicate rates and outlier rates (undefined rates count 0)."""
    missing = sum(F.col(f"missing_{c}") for c in MONITORED_COLUMNS)
    base = prof.select(
        "dataset",
        (missing / (F.col("rows") * len(MONITORED_COLUMNS))).alias("missing_rate"),
        (F.col("deviating_rows") / F.col("rows")).alias("deviation_rate"),
    )
    joined = (
        base.join(dup.select("dataset", "duplicate_rate"), "dataset", "left")
        .join(outliers.select("dataset", "outlier_rate"), "dataset", "left")
    )
    rates = ["missing_rate", "duplicate_rate", "outlier_rate", "deviation_rate"]
    joined = joined.withColumns({r: F.coalesce(F.col(r), F.lit(0.0)) for r in rates})
    score = (
        (F.lit(1.0) - F.col("missing_rate"))
        * (F.lit(1.0) - F.col("duplicate_rate"))
        * (F.lit(1.0) - F.col("outlier_rate"))
        * (F.lit(1.0) - F.col("deviation_rate"))
    )
    joined = joined.select("dataset", *rates, score.alias("quality_score"))
    return joined.withColumn("quality_breach", F.col("quality_score") < F.lit(t.quality_alert))


def quality_score(records: DataFrame, as_of=None, t: Thresholds = DEFAULTS) -> DataFrame:
    """Product of (1 - rate) over missingness, duplicates, outliers and deviations; undefined rates count 0."""
    return quality_from(dataset_profile(records, as_of), duplicate_rate(records, t), value_outliers(records, t), t)


def freshness_from(prof: DataFrame, as_of=None, t: Thresholds = DEFAULTS) -> DataFrame:
    """Freshness from a profile computed with the same `as_of`."""
    age = F.datediff(_as_of(as_of), F.col("last_visit_date")).cast("int")
    out = prof.select("dataset", "last_visit_date", age.alias("age_days"))
    return out.withColumn("stale", F.coalesce(F.col("age_days") > F.lit(t.freshness_days), F.lit(True)))


def freshness(records: DataFrame, as_of=None, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per dataset: latest visit not after `as_of`, its age in days, and whether it is stale."""
    return freshness_from(dataset_profile(records, as_of), as_of, t)


def file_row_counts(records: DataFrame) -> DataFrame:
    """Per dataset: rows (repeats included) and distinct non-null subjects."""
    return records.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("subject_id").alias("subjects")
    )


def site_kpis(records: DataFrame, as_of=None) -> DataFrame:
    """Per non-null site over all datasets: records, subjects, records per subject, last visit."""
    day = _as_of(as_of)
    date = F.col("visit_date")
    out = (
        records.where(F.col("site_id").isNotNull())
        .groupBy("site_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("subject_id").alias("subjects"),
            F.max(F.when(date <= day, date)).alias("last_visit_date"),
        )
    )
    return out.select(
        "site_id",
        "records",
        "subjects",
        F.when(F.col("subjects") > 0, F.col("records") / F.col("subjects")).alias("records_per_subject"),
        "last_visit_date",
    )


def _one_row_stats(per_dataset: DataFrame, value: str) -> DataFrame:
    """Mean, sample deviation and count of `value` over all rows, as a one-row table with a join key."""
    return per_dataset.agg(
        F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd"), F.count(F.lit(1)).alias("_n")
    ).withColumn("_k", F.lit(1))


def row_count_anomalies_from(counts: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Row-count z-scores from a (dataset, rows) table.

    The statistics are a single row, so broadcasting them is size-bounded.
    """
    counts = counts.select("dataset", "rows")
    stats = _one_row_stats(counts, "rows")
    joined = counts.withColumn("_k", F.lit(1)).join(F.broadcast(stats), "_k")
    z = F.when(
        (F.col("_n") >= 2) & (F.col("_sd") > 0), (F.col("rows") - F.col("_mean")) / F.col("_sd")
    )
    out = joined.select("dataset", "rows", z.alias("z"))
    return out.withColumn("anomaly", F.coalesce(F.abs(F.col("z")) > F.lit(t.row_count_z), F.lit(False)))


def row_count_anomalies(records: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per dataset: row count, its z-score against all datasets and whether it is anomalous."""
    return row_count_anomalies_from(records.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows")), t)


def daily_counts(records: DataFrame, as_of=None) -> DataFrame:
    """Rows per dataset and visit day, for non-null visit dates not after `as_of`."""
    date = F.col("visit_date")
    return (
        records.where(date.isNotNull() & (date <= _as_of(as_of)))
        .groupBy("dataset", F.col("visit_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def sudden_shifts(records: DataFrame, as_of=None, t: Thresholds = DEFAULTS) -> DataFrame:
    """Days whose change in daily count has |z| above `shift_z` within its dataset.

    Days with no records count 0. Windows are partitioned by dataset over one
    row per calendar day, so their size is bounded by the date span, not the
    row count.
    """
    daily = daily_counts(records, as_of)
    span = daily.groupBy("dataset").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    days = span.select("dataset", F.explode(F.sequence("_first", "_last")).alias("day"))
    full = days.join(daily, ["dataset", "day"], "left").withColumn("records", F.coalesce("records", F.lit(0)))
    by_day = Window.partitionBy("dataset").orderBy("day")
    full = full.withColumn("change", F.col("records") - F.lag("records").over(by_day))
    whole = Window.partitionBy("dataset")
    full = full.withColumn("_mean", F.avg("change").over(whole)).withColumn("_sd", F.stddev_samp("change").over(whole))
    z = F.when(F.col("_sd") > 0, (F.col("change") - F.col("_mean")) / F.col("_sd"))
    out = full.select("dataset", "day", "records", "change", z.alias("z"))
    return out.where(F.abs(F.col("z")) > F.lit(t.shift_z))


def _clamp(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def composite_from(quality: DataFrame, fresh: DataFrame, anomalies: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Weighted quality, staleness and volume-anomaly terms and their clamped sum per dataset."""
    joined = (
        quality.select("dataset", "quality_score")
        .join(fresh.select("dataset", "age_days"), "dataset", "left")
        .join(anomalies.select("dataset", "z"), "dataset", "left")
    )
    q = F.lit(1.0) - F.col("quality_score")
    o = F.when(F.col("age_days").isNull(), F.lit(1.0)).otherwise(_clamp(F.col("age_days") / F.lit(float(t.freshness_days))))
    a = F.when(F.col("z").isNull(), F.lit(0.0)).otherwise(_clamp(F.abs(F.col("z")) / F.lit(t.row_count_z)))
    out = joined.select("dataset", q.alias("quality_term"), o.alias("operations_term"), a.alias("anomaly_term"))
    risk = _clamp(
        F.lit(t.weight_quality) * F.col("quality_term")
        + F.lit(t.weight_operations) * F.col("operations_term")
        + F.lit(t.weight_anomaly) * F.col("anomaly_term")
    )
    return out.withColumn("risk", risk)


@dataclass
class DatasetMeasures:
    """The per-dataset tables every monitoring check is derived from.

    Three passes over the records (profile, exact duplicates, outliers) give
    all per-dataset measures; `materialize` them to share one computation.
    """

    profile: DataFrame
    duplicates: DataFrame
    outliers: DataFrame
    as_of: object = None
    t: Thresholds = DEFAULTS

    @classmethod
    def of(cls, records: DataFrame, as_of=None, t: Thresholds = DEFAULTS, keep=None) -> "DatasetMeasures":
        keep = keep or (lambda df: df)
        return cls(
            keep(dataset_profile(records, as_of)),
            keep(duplicate_rate(records, t)),
            keep(value_outliers(records, t)),
            as_of,
            t,
        )

    def missingness(self) -> DataFrame:
        return missingness_from(self.profile, self.t)

    def quality(self) -> DataFrame:
        return quality_from(self.profile, self.duplicates, self.outliers, self.t)

    def freshness(self) -> DataFrame:
        return freshness_from(self.profile, self.as_of, self.t)

    def anomalies(self) -> DataFrame:
        return row_count_anomalies_from(self.profile, self.t)

    def risk(self) -> DataFrame:
        return composite_from(self.quality(), self.freshness(), self.anomalies(), self.t)


def composite_risk(records: DataFrame, as_of=None, t: Thresholds = DEFAULTS) -> DataFrame:
    """Composite risk per dataset from one profile pass, one duplicate pass and one outlier pass."""
    return DatasetMeasures.of(records, as_of, t).risk()


def risk_priority_from(risk: DataFrame, n: int = 10) -> DataFrame:
    """The n datasets with the highest risk, ties by name, numbered from 1 (top-k, then number)."""
    order = [F.col("risk").desc_nulls_last(), F.col("dataset").asc_nulls_last()]
    top = risk.select("dataset", "risk").orderBy(*order).limit(n)
    top = top.withColumn("priority", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.select("priority", "dataset", "risk")


def _pct(name: str) -> Column:
    return F.format_number(F.col(name) * 100, 1)


def explanations_from(
    miss: DataFrame,
    dup: DataFrame,
    fresh: DataFrame,
    anomalies: DataFrame,
    shifts: DataFrame,
    quality: DataFrame,
    risk: DataFrame,
    t: Thresholds = DEFAULTS,
) -> DataFrame:
    """Per dataset with a breach: the reasons, in fixed order, and a sentence naming each with its value."""
    shift_days = shifts.groupBy("dataset").agg(F.count(F.lit(1)).alias("shift_days"))
    j = (
        miss.select("dataset", "missing_rate", F.col("breach").alias("_miss"))
        .join(dup.select("dataset", "duplicate_rate", F.col("breach").alias("_dup")), "dataset", "full")
        .join(fresh.select("dataset", "age_days", "stale"), "dataset", "full")
        .join(anomalies.select("dataset", "z", "anomaly"), "dataset", "full")
        .join(shift_days, "dataset", "left")
        .join(quality.select("dataset", "quality_score"), "dataset", "full")
        .join(risk.select("dataset", "risk"), "dataset", "full")
    )
    checks = [
        ("missingness", F.col("_miss"), F.concat(F.lit("missing cells at "), _pct("missing_rate"), F.lit(f"% (limit {t.missing_rate * 100:.0f}%)"))),
        ("duplicates", F.col("_dup"), F.concat(F.lit("repeated rows at "), _pct("duplicate_rate"), F.lit(f"% (limit {t.duplicate_rate * 100:.0f}%)"))),
        ("stale", F.col("stale"), F.concat(F.lit("latest visit "), F.coalesce(F.col("age_days").cast("string"), F.lit("unknown")), F.lit(f" days old (limit {t.freshness_days})"))),
        ("row_count", F.col("anomaly"), F.concat(F.lit("row count z-score "), F.format_number(F.col("z"), 2), F.lit(f" (limit {t.row_count_z})"))),
        ("sudden_shift", F.col("shift_days") > 0, F.concat(F.col("shift_days").cast("string"), F.lit(f" days with a daily-count change beyond z {t.shift_z}"))),
        ("low_quality", F.col("quality_score") < F.lit(t.quality_alert), F.concat(F.lit("quality score "), F.format_number(F.col("quality_score"), 3), F.lit(f" (below {t.quality_alert})"))),
        ("high_risk", F.col("risk") >= F.lit(t.risk_alert), F.concat(F.lit("composite risk "), F.format_number(F.col("risk"), 3), F.lit(f" (at least {t.risk_alert})"))),
    ]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c, _ in checks]))
    text = F.concat_ws("; ", *[F.when(F.coalesce(c, F.lit(False)), F.concat(F.lit(f"{name}: "), s)) for name, c, s in checks])
    out = j.select("dataset", reasons.alias("reasons"), text.alias("explanation"))
    return out.where(F.size("reasons") > 0)


def alerts_and_tasks_from(quality: DataFrame, risk: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """One row per raised alert (`risk`, `quality`) with a task; both rows escalate when both fire."""
    j = quality.select("dataset", "quality_score").join(risk.select("dataset", "risk"), "dataset", "full")
    risky = F.coalesce(F.col("risk") >= F.lit(t.risk_alert), F.lit(False))
    poor = F.coalesce(F.col("quality_score") < F.lit(t.quality_alert), F.lit(False))
    both = risky & poor
    candidates = F.array(
        F.struct(
            F.lit("risk").alias("alert_type"),
            F.col("risk").alias("value"),
            risky.alias("_on"),
            F.lit("Review the dataset with its data manager and agree a remediation plan.").alias("task"),
        ),
        F.struct(
            F.lit("quality").alias("alert_type"),
            F.col("quality_score").alias("value"),
            poor.alias("_on"),
            F.lit("Raise data-cleaning queries for missing, repeated and out-of-range values.").alias("task"),
        ),
    )
    rows = j.select("dataset", both.alias("escalate"), F.inline(F.filter(candidates, lambda x: x["_on"])))
    return rows.select("dataset", "alert_type", F.col("value").cast("double"), "escalate", "task")


def late_record_report(records: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per dataset: dated rows, rows received more than `late_days` after the visit, their share and the maximum lag."""
    lag = F.datediff(F.to_date(F.col("received_at")), F.col("visit_date"))
    out = (
        records.where(F.col("visit_date").isNotNull())
        .groupBy("dataset")
        .agg(
            F.count(F.lit(1)).alias("dated_rows"),
            F.count_if(lag > F.lit(t.late_days)).alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )
    return out.select("dataset", "dated_rows", "late_rows", (F.col("late_rows") / F.col("dated_rows")).alias("late_share"), "max_lag_days")


def site_distinct_subjects_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct subjects per site, with mergeable partials.

    A sketch grows with the subjects of its site up to a fixed size, so many small sites take little memory.
    """
    size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    # Hashed, because sketches pass over empty text.
    subject = F.when(F.col("subject_id").isNotNull(), F.xxhash64("subject_id"))
    return (
        records.where(F.col("site_id").isNotNull())
        .groupBy("site_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(subject, size)).cast("double").alias("distinct_subjects"))
    )


def metric_quantiles_approx(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile per dataset and measure (rank error about n / accuracy)."""
    out = (
        records.where(F.col("metric_value").isNotNull())
        .groupBy("dataset", "metric_name")
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.percentile_approx("metric_value", [0.5, 0.95], accuracy).alias("_q"),
        )
    )
    return out.select("dataset", "metric_name", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
