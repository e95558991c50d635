"""Model identities: the split, the sigmoid, the pairwise AUC, the log-loss law and one-class failure."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from siterisk.operators import model as mdl
from siterisk.plans import site_model as m
from siterisk.plans import site_risk as sr


def test_split_matches_md5_rule_and_ignores_partitioning(spark, sf0001):
    labelled = sr.rule_risk_labels(spark, sf0001)
    a = {tuple(r[:5]): r["in_train"] for r in mdl.add_split(labelled).collect()}
    b = {tuple(r[:5]): r["in_train"] for r in mdl.add_split(labelled.repartition(7)).collect()}
    assert a == b
    for key, flag in a.items():
        text = "42|" + "|".join("" if v is None else v for v in key)
        bucket = int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 100
        assert flag == (bucket < 75)


@pytest.fixture(scope="module")
def scored(spark):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return m.score_sites(m.labelled_split(spark, base))


def test_probability_is_sigmoid_of_margin(scored):
    for r in scored.scored.select("risk_margin", "risk_probability").collect():
        assert r["risk_probability"] == pytest.approx(1 / (1 + math.exp(-r["risk_margin"])), rel=1e-12)


def test_auc_is_pairwise_rank_statistic(scored):
    test = [(r["risk_margin"], r["risk_label"]) for r in scored.scored.where(~F.col("in_train")).collect()]
    pos = [s for s, y in test if y == 1]
    neg = [s for s, y in test if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    auc, n, npos = mdl.holdout_auc(scored.scored)
    assert (n, npos) == (len(test), len(pos))
    assert auc == pytest.approx(brute, abs=1e-9)


def test_fit_beats_constant_log_loss(scored):
    train = [(r["risk_probability"], r["risk_label"]) for r in scored.scored.where(F.col("in_train")).collect()]
    eps = 1e-15
    loss = -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for p, y in train) / len(train)
    rate = sum(y for _, y in train) / len(train)
    const = -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    assert loss <= const


def test_accuracy_matches_threshold_rule(scored):
    test = [(r["risk_probability"], r["risk_label"]) for r in scored.scored.where(~F.col("in_train")).collect()]
    expected = sum((1 if p > 0.5 else 0) == y for p, y in test) / len(test)
    assert mdl.accuracy(scored.scored).first()["accuracy"] == pytest.approx(expected)


def test_drivers_are_top_contributions(scored):
    rows = mdl.risk_drivers(scored.scored, scored.model).collect()
    feats = {tuple(r[c] for c in ("study_folder", "site_id", "country", "project_name")): r for r in scored.scored.collect()}
    for r in rows[:50]:
        site = feats[(r["study_folder"], r["site_id"], r["country"], r["project_name"])]
        contrib = [(c * site[f], -i, f) for i, (f, c) in enumerate(zip(scored.model.features, scored.model.coefficients))]
        best = sorted(contrib, key=lambda t: (t[0], t[1]), reverse=True)[:3]
        assert r["drivers"] == [f for _, _, f in best]


def test_one_class_training_fails_clearly(spark):
    df = spark.createDataFrame([(1.0,) * 8 + (1,)] * 4, ", ".join(f"{f} double" for f in mdl.FEATURES) + ", risk_label int")
    with pytest.raises(mdl.OneClassTrainingError, match="one risk_label"):
        mdl.fit_logistic(df)
