"""Physical-plan properties: no Python in scoring, and plan size independent of the study count."""

from siterisk.plans import site_risk as q
from tests.tables import write_tables
from tests.test_golden_study import golden_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_without_python(spark, sf0001):
    for df in (q.site_features(spark, sf0001), q.site_alerts(spark, sf0001), q.site_narrative(spark, sf0001)):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_plan_size_does_not_grow_with_studies(spark, sf0001, tmp_path):
    one_study = write_tables(spark, str(tmp_path / "one"), golden_rows())
    small = plan_text(q.site_features(spark, one_study))
    many = plan_text(q.site_features(spark, sf0001))
    assert small.count("Scan parquet") == many.count("Scan parquet")
    assert small.count("Exchange") == many.count("Exchange")


def test_feed_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(q.site_features(spark, sf0001))
    assert "verbatim_term" not in text and "form_name" not in text


def test_size_checked_broadcast_falls_back_to_a_shuffle_join(spark):
    from pyspark.sql import functions as F

    from siterisk.operators.broadcast import broadcast_if_small

    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.range(10).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 2)
    hinted = big.join(broadcast_if_small(small, max_rows=100), "k")
    plain = big.join(broadcast_if_small(small, max_rows=5), "k")
    assert "ResolvedHint" in hinted._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in plain._jdf.queryExecution().analyzed().toString()
    assert sorted(hinted.collect()) == sorted(plain.collect())
