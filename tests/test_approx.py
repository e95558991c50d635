"""Approximate queries stay within their stated error of the exact answer."""

import math
import os

import duckdb

from siterisk.operators import quality as qa
from siterisk.plans import monitoring as q


def _path(base):
    return os.path.join(base, "monitoring_records.parquet")


def test_distinct_subjects_within_five_percent(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    approx = {r["site_id"]: r["distinct_subjects"] for r in q.site_distinct_subjects_approx(spark, base).collect()}
    exact = dict(duckdb.sql(f"SELECT site_id, count(DISTINCT subject_id) FROM '{_path(base)}' WHERE site_id IS NOT NULL GROUP BY 1").fetchall())
    assert approx.keys() == exact.keys()
    for site, n in exact.items():
        assert abs(approx[site] - n) <= 0.05 * n + 1e-9


def test_small_sites_are_counted_within_five_percent(spark):
    rows = spark.range(36_000).selectExpr("concat('S-', id % 3000) AS site_id", "concat('R', id) AS subject_id")
    odd = spark.createDataFrame([("none", None), ("blank", ""), ("blank", None), (None, "R1")], "site_id string, subject_id string")
    found = {r["site_id"]: r["distinct_subjects"] for r in qa.site_distinct_subjects_approx(rows.union(odd)).collect()}
    assert (found.pop("none"), found.pop("blank")) == (0, 1)
    assert len(found) == 3000 and set(found.values()) == {12}


def test_quantiles_within_rank_slack(spark, odd):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = q.metric_quantiles_approx(spark, base).collect()
    values = {}
    for d, m, v in duckdb.sql(f"SELECT dataset, metric_name, metric_value FROM '{_path(base)}' WHERE metric_value IS NOT NULL").fetchall():
        values.setdefault((d, m), []).append(v)
    assert len(rows) == len(values)
    for r in rows:
        vals = sorted(values[(r["dataset"], r["metric_name"])])
        n = len(vals)
        assert r["n_values"] == n
        for p, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
