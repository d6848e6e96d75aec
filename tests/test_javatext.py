import math

from pyspark.sql import functions as F

from edgeworks.functions.javatext import (
    java_double_string,
    java_lower,
    java_split,
    java_trim,
    parse_java_double,
    parse_java_long,
)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_split_drops_trailing_empty_pieces(spark):
    def split(c):
        return java_split(c, ",")

    assert _one(spark, split, "a,b,,") == ["a", "b"]
    assert _one(spark, split, ",") == []
    assert _one(spark, split, ",,,") == []
    assert _one(spark, split, "") == [""]
    assert _one(spark, split, ",a") == ["", "a"]
    assert _one(spark, split, "1,,2,,") == ["1", "", "2"]
    assert _one(spark, split, None) is None


def test_split_on_space(spark):
    def split(c):
        return java_split(c, " ")

    assert _one(spark, split, "a b c") == ["a", "b", "c"]
    assert _one(spark, split, " a  b ") == ["", "a", "", "b"]


def test_trim_strips_control_characters_only(spark):
    assert _one(spark, java_trim, "\t a \r\n") == "a"
    assert _one(spark, java_trim, " a ") == " a "


def test_parse_long_is_strict(spark):
    assert _one(spark, parse_java_long, "202512120010") == 202512120010
    assert _one(spark, parse_java_long, "+5") == 5
    assert _one(spark, parse_java_long, "-0") == 0
    # Made-up malformed numbers, including one behind a byte-order mark.
    for bad in ["1 ", " 1", "1.5", "+", "", "12a", "﻿1", "99999999999999999999"]:
        assert _one(spark, parse_java_long, bad) is None, bad


def test_parse_double_follows_java_literals(spark):
    assert _one(spark, parse_java_double, " 1.5e3 ") == 1500.0
    assert _one(spark, parse_java_double, "2000") == 2000.0
    assert _one(spark, parse_java_double, "1d") == 1.0
    assert _one(spark, parse_java_double, "2.5f") == 2.5
    assert _one(spark, parse_java_double, ".5") == 0.5
    assert _one(spark, parse_java_double, "1.") == 1.0
    assert math.isnan(_one(spark, parse_java_double, "NaN"))
    assert _one(spark, parse_java_double, "-Infinity") == float("-inf")
    for bad in ["inf", "abc", "12kb", "n/a", "", "1e", "1,5", "Infinityd"]:
        assert _one(spark, parse_java_double, bad) is None, bad


def test_double_to_string_matches_java(spark):
    cases = {6000.0: "6000.0", 14127085.0: "1.4127085E7", 1e7: "1.0E7", 0.001: "0.001", 1e-4: "1.0E-4"}
    for value, text in cases.items():
        assert _one(spark, java_double_string, value, "double") == text
    assert _one(spark, java_double_string, float("nan"), "double") == "NaN"
    assert _one(spark, java_double_string, float("inf"), "double") == "Infinity"


def test_lower_uses_full_unicode_mapping(spark):
    assert _one(spark, java_lower, "İstanbul") == "i̇stanbul"
    assert _one(spark, java_lower, "ΟΔΟΣ") == "οδος".replace("σ", "ς")
    assert _one(spark, java_lower, "STRASSE") == "strasse"
