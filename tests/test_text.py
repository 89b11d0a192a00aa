"""Text cleaning expressions on hand-made odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from taskpilot.functions.text import list_literal_text, null_sentinel, postal_code, repair_mojibake, repair_mojibake_name, strip_ws


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def apply(spark, fn, values):
    return [r.o for r in one_col(spark, values).select(fn(F.col("v")).alias("o")).collect()]


def test_strip_unicode_whitespace(spark):
    assert apply(spark, strip_ws, ["\t a b  ", "\n　x ", None]) == ["a b", "x", None]


def test_list_literals(spark):
    values = ["['A', 'B c']", "('x', \"y\")", "[1, 2.5]", "[]", None, "'solo'", "plain text ", "['it''s']"]
    got = apply(spark, list_literal_text, values)
    assert got[:7] == ["A; B c", "x; y", "1; 2.5", "", "", "solo", "plain text"]


def test_null_sentinels(spark):
    assert apply(spark, null_sentinel, ["  ", " false ", "FaLsE", " keep Me ", None]) == [None, None, None, "keep Me", None]


def test_postal_codes(spark):
    values = ["1010", "1010.0", " 02134 ", "12345-6789", "123456", "abc", None, "7"]
    assert apply(spark, postal_code, values) == ["01010", "01010", "02134", "12345-6789", "123456", "abc", None, "00007"]


def test_mojibake_repair(spark):
    # Made-up garbled text for the test: UTF-8 read once and twice as Windows-1252.
    once = "résumé".encode("utf-8").decode("cp1252")
    twice = once.encode("utf-8").decode("cp1252")
    quote = "it’s done".encode("utf-8").decode("cp1252")
    got = apply(spark, repair_mojibake, [once, twice, "Zürich", "plain", None, quote])
    assert got == ["résumé", "résumé", "Zürich", "plain", None, "it’s done"]


def test_header_repair():
    garbled = "Lý do chính".encode("utf-8").decode("latin-1")
    assert repair_mojibake_name(garbled) == "Lý do chính"
    assert repair_mojibake_name("plain") == "plain"
