"""CSV, Parquet and JSON artifacts of the site-risk job, written from executors.

All artifacts of a run go to a folder of its own, `<root>/runs/<run_id>/`. When they are complete, the
run writes a marker that lists them to `<root>/published/`; nothing is ever replaced. Readers name
the artifacts they need and get them from the newest marked run that has them all, so they never see
a mix of runs, and a run that stops half way leaves what was there before.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siterisk.operators.sites import FEATURES, STUDY_SITE_KEY

_D = T.DoubleType()
_S = T.StringType()
_I = T.IntegerType()

LABELLED_SCHEMA = T.StructType(
    [T.StructField(c, _S) for c in STUDY_SITE_KEY]
    + [T.StructField(f, _D) for f in FEATURES]
    + [T.StructField("risk_score_rule", _D), T.StructField("risk_label", _I)]
)
PREDICTIONS_SCHEMA = T.StructType(
    LABELLED_SCHEMA.fields
    + [
        T.StructField("risk_probability", _D),
        T.StructField("alert_flag", _I),
        T.StructField("alert_count", _I),
        T.StructField("alerts", _S),
        T.StructField("ai_insight", _S),
    ]
)
INSIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("site_id", _S),
        T.StructField("country", _S),
        T.StructField("region", _S),
        T.StructField("project_name", _S),
        T.StructField("risk_probability", _D),
        T.StructField("risk_label", _I),
        T.StructField("alert_flag", _I),
        T.StructField("alerts", _S),
        T.StructField("ai_insight", _S),
    ]
)
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("roc_auc", _D),
        T.StructField("accuracy", _D),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("features_used", T.ArrayType(_S)),
    ]
)
MODEL_SCHEMA = T.StructType(
    [
        T.StructField("intercept", _D),
        T.StructField("coefficients", T.ArrayType(_D)),
        T.StructField("features", T.ArrayType(_S)),
    ]
)
#: Name, format and schema of each artifact, by the folder it has within a run.
FEATURES_CSV = "site_features_csv"
FEATURES_PARQUET = "site_features_parquet"
PREDICTIONS_CSV = "site_risk_predictions"
INSIGHTS_CSV = "site_ai_insights"
METRICS_JSON = "model_metrics"
MODEL_JSON = "risk_model"
ARTIFACTS = {
    FEATURES_CSV: ("site_features", "csv", LABELLED_SCHEMA),
    FEATURES_PARQUET: ("site_features", "parquet", LABELLED_SCHEMA),
    PREDICTIONS_CSV: ("site_risk_predictions", "csv", PREDICTIONS_SCHEMA),
    INSIGHTS_CSV: ("site_ai_insights", "csv", INSIGHTS_SCHEMA),
    METRICS_JSON: ("model_metrics", "json", METRICS_SCHEMA),
    MODEL_JSON: ("risk_model", "json", MODEL_SCHEMA),
}
#: What dashboards show; the model itself is for later scoring.
EXPORTS = (FEATURES_CSV, FEATURES_PARQUET, PREDICTIONS_CSV, INSIGHTS_CSV, METRICS_JSON)
MARKER_SCHEMA = "run_id string, published_at string, artifacts array<string>"


# Keep text exact: Spark's CSV writer and reader would otherwise trim outer spaces.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Quoted values may hold line breaks; the reader keeps such a record whole.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": True}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def with_alerts_as_json(df: DataFrame) -> DataFrame:
    """CSV cannot hold arrays: alerts become JSON text (`[]` when empty)."""
    return df.withColumn("alerts", F.to_json(F.col("alerts")))


def with_alerts_parsed(df: DataFrame) -> DataFrame:
    return df.withColumn("alerts", F.from_json(F.col("alerts"), T.ArrayType(_S)))


def prepared(df: DataFrame, artifact: str) -> DataFrame:
    """The artifact's columns of `df`, with alerts as JSON text."""
    _, _, schema = ARTIFACTS[artifact]
    rows = df.select(*schema.fieldNames())
    return with_alerts_as_json(rows) if "alerts" in schema.fieldNames() else rows


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write the artifacts of one run, then the marker that makes them visible together. Returns the run's id."""
    now = dt.datetime.now(dt.timezone.utc)
    run_id = now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    for artifact, df in tables.items():
        path, rows = f"{root}/runs/{run_id}/{artifact}", prepared(df, artifact)
        kind = ARTIFACTS[artifact][1]
        if kind == "csv":
            write_csv(rows, path)
        elif kind == "json":
            rows.coalesce(1).write.json(path)
        else:
            rows.write.parquet(path)
    marker = spark.createDataFrame([(run_id, dt.datetime.now(dt.timezone.utc).isoformat(), list(tables))], MARKER_SCHEMA)
    marker.coalesce(1).write.json(f"{root}/published/{run_id}")
    return run_id


def newest_run(spark: SparkSession, root: str, artifacts: Iterable[str]) -> str | None:
    """The id of the newest complete run that has all of `artifacts`; None if there is none."""
    try:
        markers = spark.read.schema(MARKER_SCHEMA).json(f"{root}/published/*")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    has_all = F.size(F.array_intersect("artifacts", F.array(*map(F.lit, artifacts)))) == len(set(artifacts))
    row = markers.filter(has_all).agg(F.max(F.struct("published_at", "run_id")).alias("newest")).first()
    return row["newest"]["run_id"] if row["newest"] else None


def read_artifact(spark: SparkSession, root: str, run_id: str | None, artifact: str) -> DataFrame:
    """One artifact of a run as it was written; without a run, an empty table with its columns."""
    _, kind, schema = ARTIFACTS[artifact]
    if run_id is None:
        return spark.createDataFrame([], schema)
    path = f"{root}/runs/{run_id}/{artifact}"
    return read_csv(spark, path, schema) if kind == "csv" else spark.read.schema(schema).format(kind).load(path)
