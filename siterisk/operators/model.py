"""Logistic-regression risk model over the labelled sites.

The split is a hash of the site key, so it depends on nothing but the row
itself: not on partitioning, order or other rows. The fit is MLlib's
distributed L-BFGS; only the nine coefficients come back to the driver, and
scoring is a plain column expression built from them, so it stays inside
whole-stage code generation and needs no model broadcast or vector column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterisk.operators.sites import FEATURES, STUDY_SITE_KEY

SPLIT_SEED = 42
TRAIN_PERCENT = 75


class OneClassTrainingError(ValueError):
    """Raised when the training rows hold a single risk label, so no model can be fitted."""


@dataclass(frozen=True)
class FittedModel:
    """Intercept and one coefficient per feature, in `FEATURES` order."""

    intercept: float
    coefficients: tuple[float, ...]
    features: tuple[str, ...] = FEATURES

    def margin(self) -> Column:
        total = F.lit(self.intercept)
        for name, coef in zip(self.features, self.coefficients):
            total = total + F.lit(coef) * F.col(name)
        return total

    def contributions(self) -> list[Column]:
        return [F.lit(coef) * F.col(name) for name, coef in zip(self.features, self.coefficients)]

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept)] + list(zip(self.features, self.coefficients))


def split_hash(seed: int = SPLIT_SEED) -> Column:
    """Lower-case hex MD5 of `seed|study_folder|site_id|country|region|project_name`, nulls as empty text."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c), F.lit("")) for c in STUDY_SITE_KEY]
    return F.md5(F.concat_ws("|", *parts))


def in_train(seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """True when the first 8 hex digits of the split hash, modulo 100, fall below `train_percent`."""
    bucket = F.conv(F.substring(split_hash(seed), 1, 8), 16, 10).cast("bigint") % 100
    return bucket < F.lit(train_percent)


def add_split(labelled: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    return labelled.withColumn("in_train", in_train(seed, train_percent))


def fit_logistic(train: DataFrame, max_iter: int = 100, tol: float = 1e-6) -> FittedModel:
    """Unpenalised logistic regression of `risk_label` on the eight features, with an intercept.

    Raises `OneClassTrainingError` when the training rows hold one label.
    """
    labels = train.agg(F.count(F.lit(1)).alias("n"), F.min("risk_label").alias("lo"), F.max("risk_label").alias("hi")).first()
    if labels["n"] == 0:
        raise OneClassTrainingError("no training rows: no study produced site features")
    if labels["lo"] == labels["hi"]:
        raise OneClassTrainingError(
            f"training rows hold only one risk_label value ({labels['lo']}); a logistic model needs both classes"
        )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(
        train.select(*FEATURES, F.col("risk_label").cast("double").alias("_label"))
    )
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        maxIter=max_iter,
        tol=tol,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
        family="binomial",
    )
    fitted = lr.fit(vectors)
    coefs = tuple(float(x) for x in fitted.coefficients.toArray())
    return FittedModel(float(fitted.intercept), coefs)


def coefficient_table(spark, model: FittedModel) -> DataFrame:
    """One row per term: the intercept, then each feature in order."""
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def score(split_sites: DataFrame, model: FittedModel) -> DataFrame:
    """Adds `risk_margin` and `risk_probability` = 1 / (1 + exp(-margin))."""
    scored = split_sites.withColumn("risk_margin", model.margin())
    return scored.withColumn("risk_probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("risk_margin"))))


def holdout_auc(scored: DataFrame) -> tuple[float | None, int, int]:
    """Exact ROC AUC of the margin on the hold-out rows (ties count one half).

    MLlib's evaluator with `numBins=0` sorts the distinct scores in a
    distributed job and integrates the full curve; only scalars return.
    """
    test = scored.where(~F.col("in_train"))
    counts = test.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("risk_label") == 1).alias("pos")).first()
    n, pos = int(counts["n"]), int(counts["pos"])
    if n == 0 or pos == 0 or pos == n:
        return None, n, pos
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk_margin", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    auc = evaluator.evaluate(test.select("risk_margin", F.col("risk_label").cast("double").alias("_label")))
    return (None if math.isnan(auc) else float(auc)), n, pos


def accuracy(scored: DataFrame) -> DataFrame:
    """Share of hold-out rows whose thresholded probability (> 0.5) equals the rule label."""
    test = scored.where(~F.col("in_train"))
    predicted = F.when(F.col("risk_probability") > 0.5, F.lit(1)).otherwise(F.lit(0))
    return test.agg(
        F.avg((predicted == F.col("risk_label")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("test_rows"),
    )


def risk_drivers(scored: DataFrame, model: FittedModel, k: int = 3) -> DataFrame:
    """The k features with the largest contribution (coefficient × value), largest first, ties in feature order."""
    items = [
        F.struct((-c).alias("_key"), F.lit(i).alias("_pos"), F.lit(name).alias("name"), c.alias("value"))
        for i, (name, c) in enumerate(zip(model.features, model.contributions()))
    ]
    top = F.slice(F.sort_array(F.array(*items)), 1, k)
    return scored.select(
        "study_folder",
        "site_id",
        "country",
        "project_name",
        F.transform(top, lambda x: x["name"]).alias("drivers"),
        F.transform(top, lambda x: x["value"]).alias("contributions"),
    )
