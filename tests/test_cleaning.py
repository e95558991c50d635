"""Cell-level cleaning rules on odd values."""

import pytest
from pyspark.sql import functions as F

from siterisk.functions.cleaning import clean_identifier, clean_site_id, normalize_header, parse_number, yes_flag


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,expected",
    [(" 3 ", 3.0), ("1e2", 100.0), ("-4", -4.0), ("7e0", 7.0), (".5", 0.5), ("5d", None), ("NaN", None), ("1,000", None), ("tbd", None), ("--", None), ("", None), (None, None)],
)
def test_parse_number(spark, raw, expected):
    assert one(spark, parse_number, raw) == expected


@pytest.mark.parametrize("raw,expected", [("YES", True), ("eyes", True), ("yes - urgent", True), ("Y", False), ("true", False), (None, False)])
def test_yes_flag(spark, raw, expected):
    assert one(spark, yes_flag, raw) is expected


@pytest.mark.parametrize("raw,expected", [(" U1 ", "U1"), ("N/A", None), ("na", None), ("NULL", None), ("  ", None), ("007", "007")])
def test_identifier(spark, raw, expected):
    assert one(spark, clean_identifier, raw) == expected


@pytest.mark.parametrize("raw,expected", [("1023.0", "1023"), (" 101 ", "101"), ("10010001", "10010001"), ("1023.5", "1023.5"), ("", None)])
def test_site_id(spark, raw, expected):
    assert one(spark, clean_site_id, raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("Site\nNumber", "site_number"), ("# of Days Missing", "of_days_missing"), ("Require  Coding?", "require_coding"), ("", ""), ("Ünit Näme", "nit_n_me")],
)
def test_normalize_header_and_idempotence(spark, raw, expected):
    once = one(spark, normalize_header, raw)
    assert once == expected
    assert one(spark, normalize_header, once) == once
