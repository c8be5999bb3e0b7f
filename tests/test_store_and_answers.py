"""Keyed upserts, contexts and the lexical reader against plain-Python versions."""

from __future__ import annotations

import json

import regex
from papersift.operators.upsert import upsert_merge, upsert_replace
from papersift.plans import delivery_jobs, lake_jobs
from tests.test_hashing_and_delivery import python_verdict

TARGET = [(1, "old", [[1.0]]), (2, "x", [[2.0]])]
UPDATES = [(1, "new"), (3, "y")]


def _frames(spark):
    t = spark.createDataFrame(TARGET, "doc_id long, text string, embeddings array<array<double>>")
    u = spark.createDataFrame(UPDATES, "doc_id long, text string")
    return t, u


def test_upsert_replace_drops_stale_fields_and_is_idempotent(spark):
    t, u = _frames(spark)
    once = upsert_replace(t, u, "doc_id")
    twice = upsert_replace(once, u, "doc_id")
    want = [(1, "new", None), (2, "x", [[2.0]]), (3, "y", None)]
    for df in (once, twice):
        assert sorted(tuple(r) for r in df.select("doc_id", "text", "embeddings").collect()) == want


def test_upsert_merge_keeps_other_fields_and_is_idempotent(spark):
    t, u = _frames(spark)
    once = upsert_merge(t, u, "doc_id")
    twice = upsert_merge(once, u, "doc_id")
    want = [(1, "new", [[1.0]]), (2, "x", [[2.0]]), (3, "y", None)]
    for df in (once, twice):
        assert sorted(tuple(r) for r in df.select("doc_id", "text", "embeddings").collect()) == want


TOKEN = regex.compile(r"[\p{L}\p{N}]+")
SPLIT = regex.compile(r"(?<=[.!?]) +")


def python_sentences(text):
    return [regex.sub(r"[\r\n]", " ", p.strip()) for p in SPLIT.split(text)]


def test_delivery_change_summary_matches_python(spark, odd):
    lines = spark.read.parquet(f"{odd}/delivery_lines.parquet").toPandas()
    latest = {}
    for no, line in zip(lines.line_no, lines.line):
        if python_verdict(line) is None:
            obj = json.loads(line)
            key = obj["id"].strip()
            if key not in latest or no > latest[key][0]:
                latest[key] = (no, obj.get("abstract"))
    current = {r.id: r.abstract for r in lake_jobs.current_papers(spark, odd).collect()}
    want = {}
    for key, (no, abstract) in latest.items():
        if key not in current:
            change = "new"
        else:
            change = "same" if current[key] == abstract else "revised"
        want[key] = (no, change)
    got = {r.id: (r.line_no, r.change) for r in delivery_jobs.delivery_change_summary(spark, odd).collect()}
    assert got == want


def test_ingest_delivery_shards_and_distinct_lines(spark, odd):
    lines = spark.read.parquet(f"{odd}/delivery_lines.parquet").toPandas()
    accepted = sorted({line for line in lines.line if python_verdict(line) is None},
                      key=lambda x: (json.loads(x)["id"].strip().encode(), x.encode()))
    got = delivery_jobs.ingest_delivery(spark, odd).collect()
    assert len(got) == len(accepted)
    ids = sorted((r.id for r in got), key=lambda x: x.encode())
    assert ids == [json.loads(x)["id"].strip() for x in accepted]
    assert {r.shard for r in got} == {"10k"}
    assert {str(r.landed_at) for r in got} == {"2024-07-01 00:00:00"}
