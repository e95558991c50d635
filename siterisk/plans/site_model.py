"""Model, insight and export queries of the site-risk job, and the end-to-end run.

The labelled sites are computed once and checkpointed (`materialize`), because
the fit, the scoring, the metrics and every export read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterisk.operators import model as mdl
from siterisk.operators import rules
from siterisk.operators.sites import FEATURES, SITE_KEY, STUDY_SITE_KEY
from siterisk.plans.site_risk import rule_risk_labels
from siterisk.session import materialize, output_root, share
from siterisk.sinks import artifacts as art

INSIGHT_COLUMNS = (
    *STUDY_SITE_KEY,
    "risk_probability",
    "risk_label",
    "alert_flag",
    "alert_count",
    "alerts",
    "ai_insight",
)
RUN_COLUMNS = (
    *STUDY_SITE_KEY,
    *FEATURES,
    "risk_score_rule",
    "risk_label",
    "risk_probability",
    "alert_flag",
    "alert_count",
    "alerts",
    "ai_insight",
)


@dataclass
class ScoredSites:
    labelled: DataFrame
    model: mdl.FittedModel
    scored: DataFrame


def labelled_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return mdl.add_split(rule_risk_labels(spark, base_dir))


def score_sites(labelled: DataFrame, computed: bool = False) -> ScoredSites:
    """Fit on the training rows and score every site, training rows included.

    The labelled sites feed the fit, the scores and the metrics, so they are
    persisted and computed once, unless the caller has already done so
    (`computed`); the end-to-end run checkpoints them instead.
    """
    if not computed:
        labelled = share(labelled)
    model = mdl.fit_logistic(labelled.where(F.col("in_train")))
    return ScoredSites(labelled, model, mdl.score(labelled, model))


def with_insights(scored: DataFrame) -> DataFrame:
    """Alerts (the model rule now live), their count and flag, and the narrative with the probability."""
    p = F.col("risk_probability")
    df = rules.add_alert_summary(scored.withColumn("alerts", rules.alerts(p)))
    return df.withColumn("ai_insight", rules.narrative(p))


def metrics_row(spark: SparkSession, run: ScoredSites) -> DataFrame:
    """AUC, accuracy, split sizes and features used, as one row."""
    auc, test_rows, _ = mdl.holdout_auc(run.scored)
    acc = mdl.accuracy(run.scored).first()["accuracy"]
    train_rows = run.labelled.where(F.col("in_train")).count()
    return spark.createDataFrame(
        [(auc, acc, train_rows, test_rows, list(FEATURES))], art.METRICS_SCHEMA
    )


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible 75/25 split of the labelled sites by a hash of the site key."""
    return labelled_split(spark, base_dir).select(*STUDY_SITE_KEY, "risk_label", "in_train")


def logistic_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted intercept and feature coefficients, one row per term."""
    run = score_sites(labelled_split(spark, base_dir))
    return mdl.coefficient_table(spark, run.model)


def risk_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every site's model margin and probability of high risk."""
    run = score_sites(labelled_split(spark, base_dir))
    return run.scored.select(*STUDY_SITE_KEY, "risk_label", "in_train", "risk_margin", "risk_probability")


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out ROC AUC with the hold-out size and positives."""
    run = score_sites(labelled_split(spark, base_dir))
    auc, n, pos = mdl.holdout_auc(run.scored)
    return spark.createDataFrame([(auc, n, pos)], "roc_auc double, test_rows bigint, positives bigint")


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out share of sites whose predicted label equals the rule label."""
    return mdl.accuracy(score_sites(labelled_split(spark, base_dir)).scored)


def model_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's evaluation record."""
    return metrics_row(spark, score_sites(labelled_split(spark, base_dir)))


def site_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every site with probability, alerts, alert count and flag, and narrative."""
    run = score_sites(labelled_split(spark, base_dir))
    return with_insights(run.scored).select(*INSIGHT_COLUMNS)


def top_risk_sites(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The n sites with the highest model probability."""
    top = rules.top_n(site_insights(spark, base_dir), F.col("risk_probability").desc_nulls_last(), n)
    return top.select("rank", "site_id", "country", "risk_probability", "ai_insight", "alerts")


def prediction_sample(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The first n scored sites in site order, for a results page."""
    rows = site_insights(spark, base_dir).orderBy(*rules.site_order()).limit(n)
    return rows.select(*SITE_KEY, "risk_probability", "alerts")


def risk_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three features pushing each site's model risk up the most."""
    run = score_sites(labelled_split(spark, base_dir))
    return mdl.risk_drivers(run.scored, run.model)


def artifact_root(spark: SparkSession) -> str:
    """Where all exports of the site-risk job go and where dashboards find them, unless a caller names another place."""
    return output_root(spark) + "/site_risk"


def _exported(spark: SparkSession, root: str | None, tables: dict[str, DataFrame], artifact: str) -> DataFrame:
    """Publish `tables` as one run and read `artifact` of it back."""
    root = root or artifact_root(spark)
    return art.read_artifact(spark, root, art.publish(spark, root, tables), artifact)


def _scored_tables(spark: SparkSession, run: ScoredSites) -> dict[str, DataFrame]:
    """What a fitted model exports, always published together: predictions, insights, metrics and the model itself."""
    predictions = share(with_insights(run.scored).select(*RUN_COLUMNS))
    fitted = spark.createDataFrame([(run.model.intercept, list(run.model.coefficients), list(run.model.features))], art.MODEL_SCHEMA)
    return {
        art.PREDICTIONS_CSV: predictions,
        art.INSIGHTS_CSV: predictions,
        art.METRICS_JSON: metrics_row(spark, run),
        art.MODEL_JSON: fitted,
    }


def stored_model(spark: SparkSession, root: str) -> mdl.FittedModel:
    """The newest model published at `root`; raises when there is none."""
    row = art.read_artifact(spark, root, art.newest_run(spark, root, [art.MODEL_JSON]), art.MODEL_JSON).first()
    if row is None:
        raise ValueError(f"no risk model has been published at {root}")
    return mdl.FittedModel(row["intercept"], tuple(row["coefficients"]), tuple(row["features"]))


def export_features_csv(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write labelled site features as CSV with a header and read them back typed."""
    return _exported(spark, root, {art.FEATURES_CSV: rule_risk_labels(spark, base_dir)}, art.FEATURES_CSV)


def export_features_parquet(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write labelled site features as Parquet and read them back."""
    return _exported(spark, root, {art.FEATURES_PARQUET: rule_risk_labels(spark, base_dir)}, art.FEATURES_PARQUET)


def export_predictions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write every scored site as CSV with alerts as JSON text, and read it back."""
    return _exported(spark, root, _scored_tables(spark, score_sites(labelled_split(spark, base_dir))), art.PREDICTIONS_CSV)


def export_insights(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the nine-column insight table as CSV, and read it back."""
    return _exported(spark, root, _scored_tables(spark, score_sites(labelled_split(spark, base_dir))), art.INSIGHTS_CSV)


def export_metrics(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the evaluation record as one JSON object, and read it back."""
    return _exported(spark, root, _scored_tables(spark, score_sites(labelled_split(spark, base_dir))), art.METRICS_JSON)


def publish_site_risk(spark: SparkSession, labelled: DataFrame, root: str) -> DataFrame:
    """Fit on labelled sites with their split, score, explain and publish all exports as one run; returns the scored sites.

    Raises when there are no sites or the training rows hold one label.
    """
    labelled = materialize(labelled)
    if labelled.isEmpty():
        raise ValueError("no study produced site features: check that the subject feed has rows with subject and site")
    tables = _scored_tables(spark, score_sites(labelled, computed=True))
    predictions = materialize(tables[art.PREDICTIONS_CSV])
    tables |= {art.FEATURES_CSV: labelled, art.FEATURES_PARQUET: labelled, art.PREDICTIONS_CSV: predictions, art.INSIGHTS_CSV: predictions}
    art.publish(spark, root, tables)
    return predictions


def run_site_risk(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The whole site-risk job over a folder of feed tables: clean, build features, label, and `publish_site_risk`."""
    return publish_site_risk(spark, labelled_split(spark, base_dir), root or artifact_root(spark))


def site_risk_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the site-risk job over every study in `base_dir` and return the scored, explained sites."""
    return run_site_risk(spark, base_dir)


def published_exports(spark: SparkSession, root: str) -> DataFrame:
    """What dashboards find at `root`: name, format, rows, columns and run of each export of the newest full run."""
    run_id = art.newest_run(spark, root, art.EXPORTS)
    found = spark.createDataFrame([], "artifact string, format string, rows bigint, columns array<string>, run_id string")
    for artifact in art.EXPORTS if run_id else ():
        name, kind, _ = art.ARTIFACTS[artifact]
        df = art.read_artifact(spark, root, run_id, artifact)
        columns = F.array(*map(F.lit, sorted(df.columns)))
        found = found.union(df.agg(F.count("*").alias("rows")).select(F.lit(name), F.lit(kind), "rows", columns, F.lit(run_id)))
    return found


def dashboard_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the site-risk job and list its exports as dashboards find them."""
    run_site_risk(spark, base_dir)
    return published_exports(spark, artifact_root(spark))


def artifact_read(spark: SparkSession, root: str) -> DataFrame:
    """The newest published predictions, alerts parsed back to arrays; empty when nothing was published.

    The metrics of the same run are read back too and must be one record.
    """
    run_id = art.newest_run(spark, root, [art.PREDICTIONS_CSV, art.METRICS_JSON])
    records = art.read_artifact(spark, root, run_id, art.METRICS_JSON).count()
    if run_id and records != 1:
        raise ValueError(f"model metrics of run {run_id} hold {records} records, expected one")
    return art.with_alerts_parsed(art.read_artifact(spark, root, run_id, art.PREDICTIONS_CSV))
