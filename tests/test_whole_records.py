"""Delivered lines land whole, whatever their fields, sizes and depth. The lines are made up for the tests."""

import json

import pytest

from papersift.plans import delivery_jobs
from papersift.session import new_location
from papersift.sources.tables import DUMP_SCHEMA

DIGITS, DEEP = "7" * 1500, "[" * 1500 + "]" * 1500
LINES = [
    '{"id":" 01 ","title":"A \\u00e9 é","new":{"a":[1.50,null,{"b":"}"}]},"zz":1,"Title":2}  ',
    f'{{"id":"big","count":{DIGITS}}}', f'{{"id":"deep","tree":{DEEP}}}',
    '{"timestamp":"old","id":"t","timestamp":"older","x":1,"x":2}', '{"id":"plain","abstract":"Text."}',
    '{"id":"plain","abstract":"Text."}', '{"id":"cut"', '{"title":"no id"}', "", '{"id":"a"} x',
]


@pytest.fixture(scope="module")
def root(spark):
    folder = new_location(spark, "tables")
    spark.createDataFrame(list(enumerate(LINES)), "line_no long, line string").write.parquet(f"{folder}/delivery_lines.parquet")
    return folder


def exact(text):
    """Parsed JSON with numbers as written."""
    return json.loads(text, parse_int=lambda n: ("number", n), parse_float=lambda n: ("number", n))


def expected(lines):
    first = {}
    for number, line in lines:
        first.setdefault(line, number)
    return {number: exact(line) | {"timestamp": "2024-07-01T00:00:00"} for line, number in first.items()}


def test_records_keep_all_their_fields(spark, root):
    found = {r.line_no: r for r in delivery_jobs.land_whole_records(spark, root).collect()}
    assert {n: exact(r.record) for n, r in found.items()} == expected([(i, LINES[i]) for i in range(6)])
    assert {n: (r.id, r.other_fields) for n, r in found.items()} == {
        0: ("01", ["Title", "new", "zz"]), 1: ("big", ["count"]), 2: ("deep", ["tree"]), 3: ("t", ["timestamp", "x"]), 4: ("plain", [])}


def test_whole_records_of_a_delivery(spark, odd):
    accepted = {r.id for r in delivery_jobs.ingest_delivery(spark, odd).select("id").collect()}
    rows = delivery_jobs.land_whole_records(spark, odd).collect()
    assert {r.id for r in rows} == accepted
    lines = dict(spark.read.parquet(f"{odd}/delivery_lines.parquet").select("line_no", "line").collect())
    known = {field.name for field in DUMP_SCHEMA.fields}
    for row in rows:
        record = exact(lines[row.line_no])
        assert exact(row.record) == record | {"timestamp": "2024-07-01T00:00:00"}
        assert row.other_fields == sorted(set(record) - known)


def test_long_numbers_and_deep_nesting_are_not_quarantined(spark, root):
    assert {r.line_no: r.reason for r in delivery_jobs.quarantine_bad_lines(spark, root).collect()} == {
        6: "malformed", 7: "missing_id", 8: "blank", 9: "malformed"}
    assert sorted(r.id for r in delivery_jobs.ingest_delivery(spark, root).collect()) == ["01", "big", "deep", "plain", "t"]
