"""Strict parsing of numbers and dates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelmart.functions.aggregates import int_avg
from panelmart.functions import is_iso_date_text, parse_iso_date, parse_numeral, parse_plain_decimal


def test_numerals(spark):
    cases = {
        ".": None,
        "": None,
        "NaN": None,
        "Infinity": None,
        "1d": None,
        "1,000": None,
        "n/a": None,
        " 1.5 ": 1.5,
        "\t2\n": 2.0,
        "1e3": 1000.0,
        "-0.5": -0.5,
        "+7": 7.0,
        "1e999": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse_numeral("s").alias("v")).collect()}
    assert got == cases


def test_plain_decimal_rejects_exponent_and_percent(spark):
    df = spark.createDataFrame([(" -13.4 ",), ("-13.4%",), ("1e3",), ("",), ("n/a",)], "s string")
    got = [r["v"] for r in df.select(parse_plain_decimal("s").alias("v")).collect()]
    assert got == [-13.4, None, None, None, None]


def test_iso_dates(spark):
    df = spark.createDataFrame([("2015-02-28",), ("2015-02-30",), ("2015-1-05",), ("05/01/2015",), (None,)], "s string")
    got = [r["ok"] for r in df.select(is_iso_date_text("s").alias("ok")).collect()]
    assert got == [True, False, False, False, False]


def test_empty_date_is_null_and_malformed_fails(spark):
    ok = spark.createDataFrame([("",), (None,), ("2020-01-31",)], "s string")
    vals = [r["d"] for r in ok.select(parse_iso_date("s").alias("d")).collect()]
    assert vals[0] is None and vals[1] is None and str(vals[2]) == "2020-01-31"
    bad = spark.createDataFrame([("31/01/2020",)], "s string")
    with pytest.raises(Exception, match="malformed"):
        bad.select(parse_iso_date("s")).collect()


def test_parse_never_yields_nan(spark):
    df = spark.createDataFrame([("NaN",), ("-Infinity",), ("1e400",)], "s string")
    assert df.select(parse_numeral("s").alias("v")).where(F.col("v").isNotNull()).count() == 0


def test_numerals_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("12\x85",), ("12\n",), ("12",)], "t string")
    got = [tuple(r) for r in df.select(parse_numeral("t"), parse_plain_decimal("t")).collect()]
    assert got == [(None, None), (12.0, None), (12.0, 12.0)]


def test_whole_average_is_never_rounded_up(spark):
    df = spark.range(3_000_000).select(F.when(F.col("id") == 0, 0).otherwise(1).alias("x"))
    assert df.agg(int_avg("x")).first()[0] == 0
