"""Matching id patterns through the index of letters."""

import re

import pytest
from pyspark.sql import functions as F

from papersift.operators.prefilter import match_patterns, required_letters

IDS = ["0810.1234", "1607.00001", "math/0810001", "hep-th/9901001", "160", "16", "", " 1607.5", "a|b", "1x607", "ab", "abb", "aaaa", None, "0810.1234"]


@pytest.mark.parametrize("pattern, letters", [
    ("0810", "081"), (r"^1607\.", "160"), (r"^16\.0", "16."), ("hep-th/99", "hep"), ("160*", ""), ("1607?", "160"),
    ("160{0}7", ""), ("160+", "160"), ("160|hep", ""), ("(160)", ""), ("(?i)MATH", ""), ("[0-9]{4}", ""), (".607", ""),
    (r"\d160", ""), (r"160\d", "160"), ("16", ""), ("", ""), ("^", ""),
])
def test_letters_that_every_match_holds(spark, pattern, letters):
    row = spark.createDataFrame([(pattern,)], "p string").select(required_letters(F.col("p"))).first()
    assert row[0] == letters


def test_matches_equal_testing_every_pair(spark):
    patterns = ["0810", r"^1607\.", "160*", "1607?", "160{0}", "160+", "160|hep", "(?i)MATH", "^$", "", "^16", "a{2,}", "ab*$",
                r"\.0+1$", "never", "h(ep)?-", "aaa", None, "0810"]
    ids = spark.createDataFrame([(i, 1) for i in IDS], "id string, id_pattern int")
    found = match_patterns(ids, spark.createDataFrame([(p, "x") for p in patterns], "id_pattern string, id string"))
    expected = {(i, p) for i in IDS for p in patterns if i is not None and p is not None and re.search(p, i)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert match_patterns(ids.limit(0), ids.select(F.lit("a").alias("id_pattern"))).count() == 0


def test_many_patterns_take_the_same_way(spark):
    ids = spark.range(3000).select(F.format_string("%05d", "id").alias("id"))
    patterns = spark.range(12000).select(F.format_string("^%05d$", "id").alias("id_pattern"))
    assert match_patterns(ids, patterns).count() == 3000
