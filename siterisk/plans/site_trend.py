"""Site risk over successive feed deliveries: its trend, its forecast and its current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterisk.operators import model as mdl
from siterisk.operators import trend
from siterisk.operators.feeds import SUBJECT_METRICS, conform_feed
from siterisk.operators.sites import FEATURES, STUDY_SITE_KEY, subject_map
from siterisk.session import materialize, output_root, source_tag
from siterisk.sinks import artifacts as art
from siterisk.sources.tables import read_table, table_path
from siterisk.streaming import site_risk
from siterisk.streaming.monitoring_streams import StreamSource


def _subject_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return subject_map(conform_feed(read_table(spark, base_dir, SUBJECT_METRICS.table), SUBJECT_METRICS))


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend.site_history(read_table(spark, base_dir, "feed_cuts"), _subject_map(spark, base_dir))


def site_risk_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every site's rule score at each data cut and its change since the one before."""
    score, previous = F.col("risk_score_rule"), F.col("previous_score")
    return _history(spark, base_dir).select(
        *STUDY_SITE_KEY, "data_cut", "risk_score_rule", "risk_label", "previous_score", (score - previous).alias("change")
    )


def forecast(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chance of a high-risk label at the next data cut, and the metrics on the latest cut whose outcome is known.

    The model learns from all earlier cuts. It raises `OneClassTrainingError` if they hold one outcome only.
    """
    role = F.when(F.col("cuts_left") == 0, "forecast").when(F.col("cuts_left") == 1, "test").otherwise("train")
    rows = materialize(history.withColumn("role", role))
    outcome = rows.withColumn("risk_label", F.col("next_label"))
    fitted = mdl.fit_logistic(outcome.where("role = 'train'"))
    known = mdl.score(outcome.where("role <> 'forecast'").withColumn("in_train", F.col("role") == "train"), fitted)
    auc, test_rows, _ = mdl.holdout_auc(known)
    accuracy = mdl.accuracy(known).first()["accuracy"]
    train_rows = known.where("in_train").count()
    metrics = rows.sparkSession.createDataFrame([(auc, accuracy, train_rows, test_rows, list(FEATURES))], art.METRICS_SCHEMA)
    return mdl.score(rows, fitted).withColumnRenamed("risk_probability", "probability"), metrics


def sae_discrepancy_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each serious adverse event discrepancy stayed open over a study's deliveries."""
    return trend.discrepancy_history(read_table(spark, base_dir, "feed_cuts"))


def site_risk_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast every site's label at its study's next data cut; the metrics are written beside the other artifacts."""
    rows, metrics = forecast(_history(spark, base_dir))
    art.publish(spark, f"{output_root(spark)}/forecast/{source_tag(base_dir)}", {art.METRICS_JSON: metrics})
    return rows.select(*STUDY_SITE_KEY, "data_cut", "role", "risk_label", "next_label", "probability")


def site_risk_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every site's current rule score from the deliveries as they arrive."""
    source = StreamSource(table_path(base_dir, "feed_cuts"))
    return site_risk.site_risk_stream(spark, source, _subject_map(spark, base_dir), output_root(spark))
