"""A lake written by a landing can be preprocessed, and odd delivery lines never land empty or stop a run."""

from __future__ import annotations

import json

from papersift.plans import delivery_jobs, lake_jobs
from papersift.session import new_location
from papersift.sources import delivery
from papersift.streaming.jobs import preprocess_stream, table_stream


def test_newest_landing_wins_in_a_landed_lake(spark, tmp_path):
    lake = str(tmp_path / "lake")
    # Two made-up deliveries of one paper; the older text is the greater one.
    for day, text in ((1, "Zebras run. They stop."), (2, "Ants walk.")):
        dump = tmp_path / f"dump{day}"
        dump.mkdir()
        (dump / "a.json").write_text(json.dumps({"id": "0704.0010", "title": "T", "abstract": text}) + "\n")
        delivery_jobs.ingest(spark, str(dump), lake, landed_at=f"2024-07-0{day}T10:00:00")
    for landed in (spark.read.json(lake), spark.read.schema("id string, abstract string, landed_at timestamp_ntz").json(lake)):
        landed = landed.selectExpr("id", "abstract", "CAST(landed_at AS timestamp_ntz) AS landed_at")
        row = lake_jobs.document_store(landed).collect()
        assert [(r.doc_id, r.text, str(r.ingested_at)) for r in row] == [("0704.0010", "Ants walk.", "2024-07-02 10:00:00")]


def test_odd_lines_are_accepted_or_refused_whole(spark):
    # Deliberately broken lines, made up for the test.
    deep = '{"id": "d", "title": "t", "abstract": "x", "extra": ' + "[" * 2000 + "]" * 2000 + "}"
    lines = {
        '{"id": "a", "title": "t", "n": ' + "9" * 900 + "}": None,
        '{"id": "e", "title": "t", "n": ' + "9" * 5000 + "}": None,
        '{"id": "b", "n": NaN}': "malformed",
        '{"id": "c\\ud800"}': "bad_id",
        "[" * 200_000: "malformed",
    }
    rows = spark.createDataFrame(list(enumerate([*lines, deep])), "line_no long, line string")
    found = {r.line_no: r.reason for r in delivery.classify_lines(rows).collect()}
    assert [found[i] for i in range(len(lines))] == list(lines.values())
    landed = {r.id: r.abstract for r in delivery.accepted_records(rows).collect()}
    assert landed["d"] == "x" and {"a", "d", "e"} <= set(landed)


def test_streams_read_tables_of_part_files(spark):
    root = new_location(spark, "tables")
    records = spark.createDataFrame(
        [(str(i), f"Text {i}.", "2024-06-04T19:38:02") for i in range(20)], "id string, abstract string, landed_at string")
    records.repartition(4).write.parquet(f"{root}/paper_records.parquet")
    out = new_location(spark, "stream")
    store = preprocess_stream(spark, table_stream(spark, root, "paper_records"), f"{out}/store", f"{out}/checkpoint")
    assert store.count() == 20


def test_lookup_reports_missing_papers(spark):
    root = new_location(spark, "tables")
    spark.createDataFrame([("1.10", "old", "2024-01-01T00:00:00"), ("1.10", "new", "2024-01-02T00:00:00"), ("2", None, "2024-01-01T00:00:00")],
                          "id string, abstract string, landed_at string").write.parquet(f"{root}/paper_records.parquet")
    spark.createDataFrame([("1.10",), ("1.10",), ("1.1",), ("2",)], "doc_id string").write.parquet(f"{root}/relevance.parquet")
    found = {tuple(r) for r in lake_jobs.lookup_papers(spark, root).collect()}
    assert found == {("1.10", True, "new"), ("1.1", False, None), ("2", True, None)}
