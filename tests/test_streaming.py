"""Streaming jobs survive stops, restarts, repeats and late rows."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq

from papersift.plans import lake_jobs, store_jobs
from papersift.session import new_location
from papersift.streaming import jobs


def _split(src_folder: str, name: str, parts: int, seed: int) -> tuple[str, list]:
    """Shuffle a table's rows into ``parts`` files; returns a fresh folder and the pieces."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    order = np.random.default_rng(seed).permutation(table.num_rows)
    pieces = [table.take(idx) for idx in np.array_split(order, parts)]
    return tempfile.mkdtemp(prefix="papersift-stream-"), pieces


def _drop(folder: str, name: str, pieces, start: int, stop: int) -> None:
    for i in range(start, stop):
        pq.write_table(pieces[i], os.path.join(folder, f"{name}-{i:03d}.parquet"))


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def test_preprocess_stream_restarts_to_the_batch_result(spark, odd):
    folder, pieces = _split(odd, "paper_records", 6, seed=7)
    work = tempfile.mkdtemp(prefix="papersift-stream-out-")
    out, ck = f"{work}/store", f"{work}/ck"
    _drop(folder, "paper_records", pieces, 0, 3)
    jobs.preprocess_stream(spark, jobs.table_stream(spark, folder, "paper_records", max_files=1), out, ck)
    _drop(folder, "paper_records", pieces, 3, 6)
    first = jobs.preprocess_stream(spark, jobs.table_stream(spark, folder, "paper_records", max_files=2), out, ck)
    again = jobs.preprocess_stream(spark, jobs.table_stream(spark, folder, "paper_records"), out, ck)
    want = lake_jobs.document_store(spark.read.parquet(f"{odd}/paper_records.parquet"))
    assert _rows(first, "doc_id") == _rows(want, "doc_id")
    assert _rows(again, "doc_id") == _rows(want, "doc_id")


def test_embed_stream_matches_batch_embedding(spark, sf001):
    folder, pieces = _split(sf001, "paper_records", 4, seed=3)
    work = tempfile.mkdtemp(prefix="papersift-stream-out-")
    _drop(folder, "paper_records", pieces, 0, 2)
    jobs.embed_stream(spark, jobs.table_stream(spark, folder, "paper_records", max_files=1),
                      f"{work}/store", f"{work}/ck")
    _drop(folder, "paper_records", pieces, 2, 4)
    got = jobs.embed_stream(spark, jobs.table_stream(spark, folder, "paper_records", max_files=1),
                            f"{work}/store", f"{work}/ck")
    want = store_jobs.embed_store_hashed(spark, sf001)
    a = {r.doc_id: r.embeddings for r in got.where("embeddings is not null").collect()}
    b = {r.doc_id: r.embeddings for r in want.collect()}
    assert a == b


def test_ingest_stream_keeps_one_row_per_distinct_line(spark, odd):
    table = pq.read_table(os.path.join(odd, "delivery_lines.parquet")).sort_by("line_no")
    folder = tempfile.mkdtemp(prefix="papersift-stream-")
    work = tempfile.mkdtemp(prefix="papersift-stream-out-")
    # Three pieces in line order; the last repeats lines of the first two.
    bounds = np.linspace(0, table.num_rows, 3).astype(int)
    pieces = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(2)]
    pieces.append(table.slice(0, table.num_rows // 2))
    _drop(folder, "delivery_lines", pieces, 0, 2)
    jobs.ingest_stream(spark, jobs.table_stream(spark, folder, "delivery_lines", max_files=1),
                       f"{work}/out", f"{work}/ck")
    _drop(folder, "delivery_lines", pieces, 2, 3)
    got = jobs.ingest_stream(spark, jobs.table_stream(spark, folder, "delivery_lines", max_files=1),
                             f"{work}/out", f"{work}/ck")
    from tests.test_hashing_and_delivery import python_verdict
    first = {}
    for no, line in zip(table.column("line_no").to_pylist(), table.column("line").to_pylist()):
        if python_verdict(line) is None and line not in first:
            first[line] = no
    assert sorted(r.first_line_no for r in got.collect()) == sorted(first.values())
    lake = spark.read.parquet(f"{work}/out/lake")
    assert lake.count() == lake.select("line").distinct().count() == len(first)
    quarantined = {r.line_no for r in spark.read.parquet(f"{work}/out/quarantine").collect()}
    rejected = {no for no, line in zip(table.column("line_no").to_pylist(), table.column("line").to_pylist())
                if python_verdict(line) is not None}
    assert quarantined == rejected


def test_latest_rows_are_picked_without_grouping_vectors(spark):
    out = new_location(spark, "log")
    batches = [[("a", 1.0), ("b", 1.0), (None, 1.0)], [("a", 2.0)], [("c", 3.0)]]
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame([(key, [[value]]) for key, value in rows], "doc_id string, embeddings array<array<double>>")
        for _ in range(2 if number else 1):  # a replayed batch appends its rows again
            batch.write.mode("append").parquet(f"{out}/batch_id={number}")
    latest = jobs.latest_per_key(spark.read.parquet(out), "doc_id")
    want = {"a": [[2.0]], "b": [[1.0]], "c": [[3.0]], None: [[1.0]]}
    assert latest.count() == len(want) and {r.doc_id: r.embeddings for r in latest.collect()} == want
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "embeddings" in line]
