"""Sentence splitting, cleaning, report formatting and the gate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from papersift.functions.reports import certainty, plain_report, quoted_ids
from papersift.functions.text import split_sentences

SPLITS = [
    ("A. B! C? D", ["A.", "B!", "C?", "D"]),
    ("A.\nB. C", ["A. B.", "C"]),
    ("  A.  B.\n", ["A.", "B."]),
    ("Dr. X is 3.5 m.", ["Dr.", "X is 3.5 m."]),
    ('He said "Hi." Then', ['He said "Hi." Then']),
    ("A. ", ["A.", ""]),
    ("", [""]),
    ("   ", [""]),
    (None, None),
]


@pytest.mark.parametrize("text,expected", SPLITS)
def test_split_sentences_store_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(split_sentences(F.col("t")).alias("s")).first().s == expected


def test_split_keeps_real_newlines_in_keep_mode(spark):
    df = spark.createDataFrame([("A.\nB. C",)], "t string")
    assert df.select(split_sentences(F.col("t"), "keep").alias("s")).first().s == ["A.\nB.", "C"]


def test_literal_mode_damages_escaped_newlines_only(spark):
    df = spark.createDataFrame([("a\nb",), ("$\\nu$",)], "t string")
    out = [r.s for r in df.select(split_sentences(F.col("t"), "literal").alias("s")).collect()]
    assert out == [["a\nb"], ["$ u$"]]
    real = [r.s for r in df.select(split_sentences(F.col("t"), "real").alias("s")).collect()]
    assert real == [["a b"], ["$\\nu$"]]


def test_certainty_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (0.505,), (0.49,), (None,), (1.0,)], "c double")
    got = [r.x for r in df.select(certainty(F.col("c")).alias("x")).collect()]
    assert got == ["0.13", "0.51", "0.49", "n/a", "1.00"]


def test_plain_report_layout(spark):
    df = spark.createDataFrame([("x", ["0704.0001", "0704.0002"], 0.125, "ctx")],
                               "a string, c array<string>, p double, t string")
    report = df.select(plain_report(F.col("a"), F.col("c"), F.col("p"), F.col("t")).alias("r")).first().r
    assert report == ("Answer: x.\nDocument ID(s): ['0704.0001', '0704.0002'].\nCertainty: 0.13\n\n\n"
                      "Full Text (for debugging): ctx")
    empty = spark.createDataFrame([([],)], "c array<string>").select(quoted_ids(F.col("c")).alias("q")).first().q
    assert empty == "[]"
