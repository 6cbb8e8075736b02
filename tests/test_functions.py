"""Scalar column functions: rounding, number text, elapsed days, date and number parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from costsieve.functions import (age_days, fmt_double, money_round, parse_usage_date, region_key,
                                 strip_prefix, timestamp_lit, whole_number)


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("value,digits,expected", [
    (1.005, 2, 1.0), (0.285, 2, 0.28), (8.165, 2, 8.16), (2.5, 0, 3.0), (-2.5, 0, -3.0),
    (12.34567, 4, 12.3457), (0.125, 2, 0.13), (None, 2, None), (32.85, 2, 32.85),
])
def test_money_round_rounds_the_binary_value(spark, value, digits, expected):
    assert one(spark, lambda c: money_round(c, digits), value, "double") == expected


def test_money_round_differs_from_decimal_text_rounding(spark):
    row = spark.createDataFrame([(1.005,)], "x double").select(
        F.round("x", 2).alias("text_round"), money_round("x", 2).alias("binary_round")).first()
    assert row["text_round"] == 1.01 and row["binary_round"] == 1.0


@pytest.mark.parametrize("value,expected", [
    (10000000.0, "10000000.0"), (12345678.9, "12345678.9"), (0.0005, "0.0005"), (5.0, "5.0"), (None, None),
])
def test_fmt_double_has_no_exponent(spark, value, expected):
    assert one(spark, lambda c: fmt_double(c, 4), value, "double") == expected


@pytest.mark.parametrize("created,expected", [
    ("2026-01-30T00:00:00Z", 30),          # exactly 30 days
    ("2026-01-29T23:59:59Z", 30),          # 30 days and one second
    ("2026-01-29T00:00:00+00:00", 31),     # offset form
    ("2026-02-28T23:00:00.000Z", 0),       # one hour, not a calendar day
    ("not a time", None),
])
def test_age_days_counts_whole_24_hour_periods(spark, created, expected):
    as_of = timestamp_lit("2026-03-01 00:00:00")
    assert one(spark, lambda c: age_days(c, as_of), created, "string") == expected


@pytest.mark.parametrize("text,expected", [
    ("2026-02-03", "2026-02-03"), ("2026-02-03T00:00:00.0000000Z", "2026-02-03"),
    ("02/03/2026", None), ("N/A", None), (None, None), ("2026-02-30", None),
])
def test_parse_usage_date(spark, text, expected):
    got = one(spark, parse_usage_date, text, "string")
    assert (got.isoformat() if got else None) == expected


@pytest.mark.parametrize("text,expected", [
    ("400", 400), (" 1000 ", 1000), ("", None), ("None", None), ("autoscale", None), (None, None), ("4.5", None),
])
def test_whole_number(spark, text, expected):
    assert one(spark, whole_number, text, "string") == expected


def test_region_key_and_prefix(spark):
    assert one(spark, region_key, "North Europe", "string") == "northeurope"
    assert one(spark, lambda c: strip_prefix(c, "Standard_"), "Standard_D2ds_v4", "string") == "D2ds_v4"
    assert one(spark, lambda c: strip_prefix(c, "Standard_"), "B1ms", "string") == "B1ms"
