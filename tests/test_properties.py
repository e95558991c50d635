"""Properties: results do not depend on row order or partitioning, and cleaning rules agree with their definitions."""

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siterisk.functions.cleaning import NUMBER_PATTERN, normalize_header, parse_number
from siterisk.plans import site_risk as q
from siterisk.sources.listing import normalize_name
from siterisk.sources.tables import FEED_TABLES


def _key(r):
    return tuple(str(v) for v in r)


def test_site_features_ignore_row_order_and_partitioning(spark, sf0001, tmp_path):
    shuffled = str(tmp_path / "shuffled")
    for t in FEED_TABLES:
        df = spark.read.parquet(os.path.join(sf0001, f"{t}.parquet"))
        df.orderBy(F.rand(11)).repartition(5).write.parquet(os.path.join(shuffled, f"{t}.parquet"))
    a = sorted(q.site_features(spark, sf0001).collect(), key=_key)
    b = sorted(q.site_features(spark, shuffled).collect(), key=_key)
    assert a == b


def test_counts_equal_feed_totals_times_map_multiplicity(spark, sf0001):
    feats = q.site_features(spark, sf0001)
    smap = q.subject_map(spark, sf0001)
    mapped_studies = smap.select("study_folder").distinct()
    labs = q.feed_missing_labs(spark, sf0001).join(mapped_studies, "study_folder")
    multiplicity = smap.groupBy("study_folder", "subject_id").count()
    expected = (
        labs.join(multiplicity, ["study_folder", "subject_id"], "left")
        .select(F.coalesce("count", F.lit(1)).alias("n"))
        .agg(F.sum("n"))
        .first()[0]
    )
    assert feats.agg(F.sum("missing_labs")).first()[0] == expected


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12), min_size=1, max_size=20))
def test_normalize_header_matches_python_rule(spark, headers):
    got = [r["n"] for r in spark.createDataFrame([(h,) for h in headers], "h string").select(normalize_header(F.col("h")).alias("n")).collect()]
    assert got == [normalize_name(h) for h in headers]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.floats(allow_nan=True, allow_infinity=True).map(repr), st.text(alphabet=" 0123456789.eE+-,dNa", max_size=8)), min_size=1, max_size=25))
def test_parse_number_accepts_only_plain_decimals(spark, cells):
    got = [r["v"] for r in spark.createDataFrame([(c,) for c in cells], "c string").select(parse_number(F.col("c")).alias("v")).collect()]
    for cell, value in zip(cells, got):
        text = cell.strip(" ")
        if re.match(NUMBER_PATTERN, text):
            assert value == float(text)
        else:
            assert value is None
