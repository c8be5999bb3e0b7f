"""Jobs over small tables made up for the tests, with their rows written out."""

from __future__ import annotations

import datetime as dt

import pytest

from papersift.plans import citation_jobs, lake_jobs, store_jobs
from papersift.session import new_location

DAY = {n: dt.datetime(2024, 6, n) for n in range(1, 31)}


@pytest.fixture(scope="module")
def root(spark):
    folder = new_location(spark, "tables")
    tables = {
        "paper_records": ("id string, abstract string, landed_at string", [
            ("a", "Blue whales swim. The red fox.", "2024-06-01T00:00:00"),
            ("b", "Old text.", "2024-06-01T00:00:00"),
            ("b", "New text.", "2024-06-10T00:00:00"),
            ("b", "New text.", "2024-06-10T00:00:00"),
            ("c", None, "2024-06-01T00:00:00"),
            ("d", "Same.", "2024-06-01T00:00:00"),
            ("d", "Other.", "2024-06-03T00:00:00"),
            ("d", "Same.", "2024-06-06T00:00:00"),
        ]),
        "lake_files": ("id string, source string, stored_at timestamp_ntz", [
            ("a", "x", DAY[1]), ("a", "y", DAY[2]), ("b", "x", DAY[1]), ("c", "x", DAY[1]), ("c", "y", DAY[1])]),
        "doc_vectors": ("doc_id string, model_id string, embedded_at timestamp_ntz, embeddings array<array<float>>", [
            ("a", "enc-mini-16", DAY[1], [[1.0, 0.0], [0.0, 1.0]]),
            ("b", "enc-mini-16", DAY[1], [[0.6, 0.8], [0.0, 0.0]]),
            ("c", "enc-mini-16", DAY[1], [[0.8, 0.6]]),
            ("d", "enc-mini-16", DAY[1], [[1.0, 0.0]]),
            ("gone", "enc-mini-16", DAY[1], [[1.0, 0.0]])]),
        "models": ("model_id string, kind string, active boolean", [
            ("enc-mini-16", "encoder", True), ("enc-new", "encoder", True), ("enc-old", "encoder", False)]),
        "questions": ("question_id long, mode string, text string, k int, id_pattern string", [
            (1, "search", "fox?", 1, None), (1, "search", "fox?", 1, None),
            (2, "generative", "{context}?", 2, "[ab]"), (3, "generative", None, None, "^b$")]),
        "question_vectors": ("question_id long, model_id string, embedding array<float>", [
            (1, "enc-mini-16", [1.0, 0.0]), (2, "enc-mini-16", [1.0, 0.0])]),
        "prompt_templates": ("template_id string, body string, user_open string, turn_close string, assistant_open string", [
            ("grounded_fallback", "C:{context} Q:{question}", "<u>", "</u>", "<a>")]),
        "answer_log": ("answer_id long, question_id long, answer string, cited array<string>, answered_at timestamp_ntz", [
            (1, 1, "RED  fox", ["a", "gone"], DAY[5]),
            (2, 1, "?", ["b", "b"], DAY[5]),
            (2, 1, "?", ["b", "b"], DAY[5]),
            (3, 1, None, ["b", "d"], DAY[10]),
            (4, 1, None, ["d"], DAY[4]),
            (5, 1, None, ["d"], DAY[2])]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_coverage_counts_papers_with_text(spark, root):
    assert rows(store_jobs.embedding_coverage_by_shard(spark, root)) == [
        ("10k", "enc-mini-16", 3, 2, 2 / 3), ("10k", "enc-new", 3, 0, 0.0)]


def test_closest_sentence_of_each_cited_paper(spark, root):
    assert rows(citation_jobs.answer_citation_support(spark, root)) == [
        (1, 1, "a", 1, "The red fox.", 0.816497), (1, 2, "gone", None, None, None),
        (2, 1, "b", None, None, None), (2, 2, "b", None, None, None)]


def test_answers_whose_papers_changed_later(spark, root):
    # d returned to its first text, so only the answer given in between is out of date.
    assert rows(citation_jobs.answers_on_revised_papers(spark, root)) == [
        (2, 1, "b", DAY[5], DAY[10]), (4, 1, "d", DAY[4], DAY[6])]


def test_lake_reports(spark, root):
    assert rows(lake_jobs.preview_documents(spark, root, n=2)) == [
        ("a", "Blue whales swim. The red fox."), ("b", "New text.")]
    assert rows(lake_jobs.shard_manifest(spark, root)) == [("10k", 4, "a", "d")]
    assert rows(lake_jobs.prefilter_counts(spark, root)) == [(1, None, 4), (2, "[ab]", 2), (3, "^b$", 1)]
    assert rows(lake_jobs.corpus_overview(spark, root)) == [(4, 4, 4, 4, 6)]


def test_answers_whose_hits_changed(spark, root):
    assert rows(citation_jobs.answers_with_changed_hits(spark, root)) == [
        (1, 1, ["a"], ["gone"], []), (2, 1, ["a"], ["b"], ["a"]), (3, 1, ["a"], ["b", "d"], ["a"]),
        (4, 1, ["a"], ["d"], ["a"]), (5, 1, ["a"], ["d"], ["a"])]
