"""The DataFrame-level flows agree with the table-folder jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from papersift.operators import models
from papersift.plans import workflows


def test_embedding_one_source_leaves_the_others(spark):
    store = spark.createDataFrame(
        [("a", "A b.", ["A b."], "s1"), ("b", "C.", ["C."], "s2")],
        "doc_id string, text string, sentences array<string>, source string")
    out = {r.doc_id: r for r in workflows.embed_store(store, models.HashingEncoder(), source="s1").collect()}
    assert out["a"].model_id == "hash-384" and len(out["a"].embeddings) == 1
    assert out["b"].model_id is None and out["b"].embeddings is None


def test_search_refuses_vectors_of_another_encoder(spark):
    store = spark.createDataFrame([("a", [[1.0, 0.0]], "enc-x")], "doc_id string, embeddings array<array<double>>, model_id string")
    queries = spark.createDataFrame([(1, "q")], "query_id long, question string")
    with pytest.raises(ValueError):
        workflows.search(store, queries, models.HashingEncoder()).collect()


def test_answer_flows_keep_every_question(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/paper_records.parquet")
    store = workflows.embed_store(workflows.preprocess(raw), models.HashingEncoder())
    queries = (spark.read.parquet(f"{sf001}/questions.parquet").dropDuplicates(["question_id"])
               .select(F.col("question_id").alias("query_id"), F.col("text").alias("question")))
    ext = workflows.answer_extractive(store, queries, models.HashingEncoder(), models.LexicalReader(),
                                      condition=F.col("doc_id").rlike("^[0-9]"))
    gen = workflows.answer_generative(store, queries, models.HashingEncoder(), models.ContextEchoGenerator())
    n = queries.count()
    assert ext.count() == n and gen.count() == n
    assert ext.where("size(cited) > 1").count() == 0
    assert ext.where("exists(cited, c -> not c rlike '^[0-9]')").count() == 0
