"""Streams resume from their checkpoint and end equal to the batch answer."""

import os

from pyspark.sql import functions as F

from siterisk.plans import monitoring as batch
from siterisk.streaming import monitoring_streams as ms
from siterisk.streaming import upsert_log


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_restart_neither_loses_nor_doubles(spark, sf0001, scratch_dir):
    records = spark.read.parquet(os.path.join(sf0001, "monitoring_records.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    first, second = records.randomSplit([0.6, 0.4], seed=7)
    first.repartition(3).write.parquet(os.path.join(landing, "part1"))
    source = ms.StreamSource(landing + "/part1", max_files_per_trigger=1)
    root = os.path.join(scratch_dir, "out")
    ms.dataset_daily_counts_stream(spark, source, root)
    partial = ms.dataset_daily_counts_stream(spark, source, root)
    expected_first = first.where(F.col("visit_date").isNotNull()).groupBy("dataset", "visit_date").count()
    assert _rows(partial, ["dataset", "visit_date", "records"]) == _rows(expected_first, ["dataset", "visit_date", "count"])

    second.repartition(2).write.mode("append").parquet(os.path.join(landing, "part1"))
    final = ms.dataset_daily_counts_stream(spark, source, root)
    expected = records.where(F.col("visit_date").isNotNull()).groupBy("dataset", "visit_date").count()
    assert _rows(final, ["dataset", "visit_date", "records"]) == _rows(expected, ["dataset", "visit_date", "count"])


def test_freshness_stream_equals_batch(spark, odd, scratch_dir):
    source = ms.StreamSource(odd, glob="monitoring_records.parquet")
    got = ms.records_freshness_stream(spark, source, scratch_dir)
    fresh = batch.freshness(spark, odd)
    cols = ["dataset", "last_visit_date", "age_days", "stale"]
    assert _rows(got, cols) == _rows(fresh, cols)
    counts = {r["dataset"]: r["rows"] for r in batch.file_row_counts(spark, odd).collect()}
    assert {r["dataset"]: r["records"] for r in got.collect()} == counts


def test_freshness_stream_resumes_with_new_files(spark, sf0001, scratch_dir):
    records = spark.read.parquet(os.path.join(sf0001, "monitoring_records.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    early, late = records.randomSplit([0.5, 0.5], seed=3)
    early.repartition(2).write.parquet(landing)
    source = ms.StreamSource(landing, max_files_per_trigger=1)
    root = os.path.join(scratch_dir, "out")
    ms.records_freshness_stream(spark, source, root)
    late.repartition(2).write.mode("append").parquet(landing)
    got = ms.records_freshness_stream(spark, source, root)
    expected = ms.freshness_from_days(ms.arrivals_by_day(records))
    cols = list(ms.FRESHNESS_COLUMNS)
    assert _rows(got, cols) == _rows(expected, cols)


def test_log_stays_small_and_survives_repeated_batches(spark, scratch_dir, monkeypatch):
    """After every batch, repeated or stopped half way through a base, the table is that of a plain dictionary."""
    monkeypatch.setattr(upsert_log, "COMPACT_EVERY", 2)
    write = upsert_log.batch_writer(scratch_dir, ["k"])
    table = {}
    for n in range(11):
        rows = {n % 3: n, 100 + n: n, None: n}
        batch = spark.createDataFrame(list(rows.items()), "k int, v int").coalesce(1)
        write(batch, n)
        if n in (3, 6, 9):
            write(batch, n)
        table |= rows
        assert dict(map(tuple, upsert_log.read_latest(spark, scratch_dir, ["k"], ["k", "v"]).collect())) == table
    assert len(os.listdir(scratch_dir)) <= 6
    # A base that a stop left empty.
    spark.createDataFrame([], "k int, v int, _batch long").write.mode("overwrite").parquet(f"{scratch_dir}/base-{5 % 2}")
    assert dict(map(tuple, upsert_log.read_latest(spark, scratch_dir, ["k"], ["k", "v"]).collect())) == table
