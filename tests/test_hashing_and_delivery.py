"""The hashing encoder and delivery validation against plain-Python versions."""

from __future__ import annotations

import hashlib
import json

import numpy as np
import regex
from pyspark.sql import functions as F

from papersift.functions.hashing import hash_encode, hash_encode_sentences
from papersift.sources import delivery

TOKEN = regex.compile(r"[\p{L}\p{N}]+")


def python_hash_vector(text: str) -> list[float]:
    vec = np.zeros(384)
    for tok in TOKEN.findall(text.lower()):
        h = int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16)
        vec[h % 384] += -1.0 if h >= 2**31 else 1.0
    return vec.tolist()


# Made-up texts for the test: accents in both Unicode forms, digits, symbols.
TEXTS = ["Hello, World!", "", "???", "Café 3.5 km", "Café 3.5 km", "ÀÉÎ õü ß", "x" * 50 + " x x", "  tab\tnew\nline  "]


def test_hash_encoder_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = [r.v for r in df.select(hash_encode(F.col("t")).alias("v")).collect()]
    for text, vec in zip(TEXTS, got):
        assert vec == python_hash_vector(text), text


def test_hash_encoder_per_sentence_keeps_alignment(spark):
    df = spark.createDataFrame([(["A b.", "", "b b a"],), (None,), ([],)], "s array<string>")
    got = [r.v for r in df.select(hash_encode_sentences(F.col("s")).alias("v")).collect()]
    assert got[0] == [python_hash_vector("A b."), python_hash_vector(""), python_hash_vector("b b a")]
    assert got[1] is None
    assert got[2] == []


def python_verdict(line):
    if line is None or not line.strip():
        return "blank"
    try:
        obj = json.loads(line)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    if obj.get("id") is None:
        return "missing_id"
    if not isinstance(obj["id"], str) or not obj["id"].strip():
        return "bad_id"
    return None


# Made-up delivery lines, deliberately broken in the ways a dump can be.
LINES = [
    '{"id": "0704.0010", "title": "t"}',
    '{"id": 704.001}',
    '{"id": "  "}',
    '{"root": {"id": "a"}}',
    '{"id": "a"} junk',
    '[1, 2]',
    '{"id": "a", "title": "t"',
    '',
    '   ',
    '{"id": null}',
    '{"title": "q"}',
    '{"id": "  0704.0011 ", "extra_field": 1}',
    '{"ID": "x"}',
]


def test_line_verdicts_match_python(spark):
    df = spark.createDataFrame(list(enumerate(LINES)), "line_no long, line string")
    got = {r.line_no: (r.reason, r.id) for r in delivery.classify_lines(df).collect()}
    for i, line in enumerate(LINES):
        assert got[i][0] == python_verdict(line), line
    assert got[0][1] == "0704.0010"
    assert got[11][1] == "0704.0011"


def test_every_line_is_landed_or_quarantined(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/delivery_lines.parquet")
    accepted = {r.line_no for r in delivery.accepted_records(lines).select("line_no").collect()}
    rejected = {r.line_no for r in delivery.rejected_lines(lines).select("line_no").collect()}
    everything = {r.line_no for r in lines.select("line_no").collect()}
    assert not accepted & rejected
    assert accepted | rejected == everything
    for r in lines.collect():
        assert (python_verdict(r.line) is None) == (r.line_no in accepted)
