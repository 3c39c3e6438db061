"""Hand-worked cases for the scalar rules, on rows built here."""

import math

import pytest

from pacelab.course import CHECKPOINTS, split_cols
from pacelab.functions import recode
from pacelab.functions.splits import (
    expand_cell,
    last_split_label,
    mile_pace_to_km,
    mph_to_kmh,
    null_sentinel,
    parse_pace,
    parse_speed,
    parse_time,
)


def one(spark, expr, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"x {typ}")
    return df.selectExpr(f"{expr} AS y").collect()[0]["y"]


def test_expand_and_sentinels(spark):
    parts = expand_cell("x")
    assert [one(spark, null_sentinel(p), "00:25:00,-,-") for p in parts] == ["00:25:00", None, None]
    cell = "['00:25:00', None, None]"
    raw = [one(spark, p, cell) for p in parts]
    assert raw == ["'00:25:00'", " -", " -"]
    assert [one(spark, null_sentinel(p), cell) for p in parts] == [None, None, None]
    assert [one(spark, p, None) for p in parts] == [None, None, None]


def test_parse_durations(spark):
    assert one(spark, parse_time("x"), "03:30:58") == 12658
    assert one(spark, parse_time("x"), "25:00:00") == 90000
    assert one(spark, parse_time("x"), "3:30:58") == 12658
    assert one(spark, parse_time("x"), "03:60:00") is None
    assert one(spark, parse_pace("x"), "05:00") == 300
    assert one(spark, parse_pace("x"), "5:00") is None
    assert one(spark, parse_speed("x"), "12.05") == 12.05
    assert one(spark, parse_speed("x"), "NaN") is None


def test_mile_units(spark):
    assert one(spark, mile_pace_to_km("x"), 483, "int") == 300
    assert one(spark, mph_to_kmh("x"), 7.45, "double") == 11.99


@pytest.mark.parametrize("end", ["\n", "\r\n", "\t", "\u2028", " ", "\x00"])
def test_odd_ends_of_cells_give_null(spark, end):
    """Cells made up with a closing line break, tab or blank."""
    for parse, text in ((parse_time, "00:25:00"), (parse_pace, "05:00"), (parse_speed, "12.5")):
        assert one(spark, parse("x"), text + end) is None
    assert one(spark, recode.age_from_yob("x", "2021"), "85" + end) is None


def test_huge_numbers(spark):
    assert one(spark, mph_to_kmh("x"), 99999999999.0, "double") == 160933999998.39
    assert one(spark, mph_to_kmh("x"), 1e300, "double") == pytest.approx(1.60934e300)
    assert one(spark, parse_speed("x"), "9" * 40) == 1e40
    assert one(spark, parse_time("x"), "1" * 40 + ":00:00") is None


def test_last_split_takes_largest_time(spark):
    times = [1500, 3000, 3000] + [None] * 7
    df = spark.createDataFrame([tuple(times)], ", ".join(f"t{i} int" for i in range(10)))
    label = df.selectExpr(f"{last_split_label([f't{i}' for i in range(10)])} AS l").collect()[0]["l"]
    assert label == "10K"


@pytest.mark.parametrize(
    "label,band", [("M45 1970-74", "45-49"), ("MH 1985-94", "18-39"), ("JA", "18-39"), ("M25 x", "25"), ("M45\t1970-74", "M45\t1970-74"), ("M\t45:", "M\t45:")]
)
def test_hamburg_classes(spark, label, band):
    assert one(spark, recode.decode_age_class("x"), label) == band


def test_age_from_birth_year(spark):
    df = spark.createDataFrame([(y,) for y in ["3", "21", "22", "85"]], "yob string")
    ages = [r["a"] for r in df.selectExpr(f"{recode.age_from_yob('yob', '2021')} AS a").collect()]
    assert ages == [18, 0, 99, 36]


def test_bands_and_tiers(spark):
    assert [one(spark, recode.age_band("x"), a, "int") for a in [39, 40, 69, 70, 17]] == [
        "18-39", "40-44", "65-69", "70+", "17"
    ]
    assert [one(spark, recode.runner_type("x"), t, "int") for t in [8940, 8941, 19740, 19741]] == [
        "elite", "sub-elite", "recreational-slow", "occasional"
    ]
    assert one(spark, recode.runner_type("x"), None, "int") is None


def test_states_and_labels(spark):
    assert one(spark, recode.normalize_boston_state("x"), "Did not finish") == "Started"
    assert one(spark, recode.normalize_boston_state("x"), "not started") == "Not started"
    assert one(spark, recode.normalize_houston_state("x"), "DQ - Over 6h") == "Finished"
    assert one(spark, recode.snap_mile_split("x"), "25.2 Miles") == "40K"
    assert one(spark, recode.snap_mile_split("x"), None) is None


def test_split_columns_are_generated():
    assert split_cols()[:3] == ["k_5_time", "k_5_pace", "k_5_speed"]
    assert len(split_cols()) == 30 and CHECKPOINTS[-1] == "k_finish"
    assert math.isclose(sum([5, 5, 5, 5, 1.0975, 3.9025, 5, 5, 5, 2.195]), 42.195)
