"""Model operators with the offline backends agree with the expression forms."""

from __future__ import annotations

from pyspark.sql import functions as F

from papersift.functions.hashing import hash_encode, hash_encode_sentences
from papersift.operators import models
from papersift.plans import model_jobs


def test_python_hashing_encoder_equals_jvm_form(spark):
    # Made-up texts for the test.
    texts = ["Alpha beta. Gamma!", "", None, "Ünïcode 42 x-y", "a a a"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.embedding for r in models.embed_queries(df, models.HashingEncoder()).collect()]
    want = [r.v for r in df.select(hash_encode(F.col("text")).alias("v")).collect()]
    assert got == want
    docs = spark.createDataFrame([(["A b.", "c"],), (None,)], "sentences array<string>")
    got = [r.embeddings for r in models.embed_sentences(docs, models.HashingEncoder(), max_sentences_per_call=1).collect()]
    want = [r.v for r in docs.select(hash_encode_sentences(F.col("sentences")).alias("v")).collect()]
    assert got == want


def test_echo_generator_cuts_at_stop_and_limit(spark):
    df = spark.createDataFrame([(1, "x <<<\none two [[halt]] three\n>>> y"), (2, "no sources")],
                               "question_id long, prompt string")
    got = {r.question_id: r.answer for r in
           models.generate_answers(df, models.ContextEchoGenerator(), max_tokens=1, stop="[[halt]]").collect()}
    assert got == {1: "one", 2: ""}


def test_answer_jobs_cover_every_question_with_a_vector(spark, sf001):
    ext = model_jobs.answer_extractive(spark, sf001)
    gen = model_jobs.answer_generative(spark, sf001)
    assert ext.count() == ext.select("question_id").distinct().count() > 0
    assert ext.where("cited is null or size(cited) > 1").count() == 0
    assert gen.where("size(cited) > 3").count() == 0
    assert ext.where("confident and confidence < 0.5").count() == 0


def test_sentence_runs_keep_alignment_on_real_papers(spark, sf001):
    from papersift.plans.common import current_sentences

    docs = current_sentences(spark, sf001).select("doc_id", "sentences")
    got = {r.doc_id: r.embeddings for r in
           models.embed_sentences(docs, models.HashingEncoder(), max_sentences_per_call=5).collect()}
    want = {r.doc_id: r.v for r in docs.select("doc_id", hash_encode_sentences(F.col("sentences")).alias("v")).collect()}
    assert got == want
