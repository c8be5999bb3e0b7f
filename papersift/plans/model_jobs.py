"""Answering and embedding jobs that run a model backend on the executors.

The answering jobs retrieve with the stored encoder vectors, assemble the
context in the cluster, and call the reader or generator inside Arrow-batched
tasks: the whole plan from the question table to the answer table is one lazy
Spark plan with no collect between stages. By default they use the offline
backends of ``papersift.operators.models``; pass a pretrained backend spec to
use a real model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.operators import models
from papersift.operators.answers import contexts as build_context, fill_template
from papersift.plans.common import DEFAULT_ENCODER, asked_questions, current_sentences, current_texts
from papersift.plans.search_jobs import search_hits
from papersift.session import new_location, write_parquet
from papersift.sources.tables import read_table

DEFAULT_TEMPLATE = "grounded_fallback"
DEFAULT_GENERATOR = "gen-a"


def _cited(hits: DataFrame) -> DataFrame:
    """``question_id, cited``: hit ids in rank order."""
    grouped = hits.groupBy("question_id").agg(F.array_sort(F.collect_list(F.struct("rank", "doc_id"))).alias("_h"))
    return grouped.select("question_id", F.transform("_h", lambda h: h["doc_id"]).alias("cited"))


def answer_extractive(spark: SparkSession, root: str, reader=None, k: int = 1, threshold: float = 0.5,
                      model_id: str = DEFAULT_ENCODER) -> DataFrame:
    """Answer each question with a span read from its top paper, with the score and the gate.

    One row per distinct asked question: the cited papers, the extractive
    context, the answer, its confidence and whether it passes the threshold
    (null confidence does not). A question without hits keeps its row, with
    no citations, an empty context and a null answer.
    """
    reader = reader or models.LexicalReader()
    hits = search_hits(spark, root, model_id, with_pattern=True, k=k)
    questions = asked_questions(spark, root).select("question_id", F.col("text").alias("question"))
    cited = questions.join(_cited(hits), "question_id", "left").select(
        "question_id", "question", F.coalesce("cited", F.array().cast("array<string>")).alias("cited"))
    ctx = build_context(cited.select("question_id", "cited"), current_texts(spark, root), key="question_id")
    rows = cited.join(ctx, "question_id").select(
        "question_id", "question", "cited", F.col("extractive_context").alias("context"))
    answers = models.extract_answers(rows, reader)
    out = answers.select(
        "question_id", "cited", "context", "answer", "confidence",
        models.confident(F.col("confidence"), threshold).alias("confident"),
        F.lit(reader.model_id).alias("reader_id"))
    return write_parquet(out, new_location(spark, "answers_extractive"))


def answer_generative(spark: SparkSession, root: str, generator=None, template_id: str = DEFAULT_TEMPLATE,
                      generator_id: str = DEFAULT_GENERATOR, model_id: str = DEFAULT_ENCODER) -> DataFrame:
    """Answer each question with generated text from a prompt holding its top papers, citing their ids.

    The generator's row in ``models`` gives the number of papers, the token
    limit and the stop marker; the template gives the chat layout.
    """
    generator = generator or models.ContextEchoGenerator()
    conf = read_table(spark, root, "models").where(F.col("model_id") == generator_id).limit(2).collect()
    tpl = read_table(spark, root, "prompt_templates").where(F.col("template_id") == template_id).limit(2).collect()
    if len(conf) != 1 or len(tpl) != 1:
        raise ValueError("generator or template not found exactly once")
    g, t = conf[0], tpl[0]
    k = g.default_k or 3
    hits = search_hits(spark, root, model_id, with_pattern=True, k=k)
    questions = asked_questions(spark, root).select("question_id", F.col("text").alias("question"))
    cited = questions.join(_cited(hits), "question_id", "left").select(
        "question_id", "question", F.coalesce("cited", F.array().cast("array<string>")).alias("cited"))
    ctx = build_context(cited.select("question_id", "cited"), current_texts(spark, root), key="question_id")
    body = fill_template(t.body, {"context": F.col("generative_context"), "question": F.col("question")})
    prompts = cited.join(ctx, "question_id").select(
        "question_id", "cited",
        F.concat(F.lit(t.user_open), body, F.lit(t.turn_close), F.lit(t.assistant_open)).alias("prompt"))
    answers = models.generate_answers(prompts, generator, max_tokens=g.max_new_tokens or 256,
                                      stop=g.stop_marker)
    out = answers.select(
        "question_id", "cited", "answer", F.lit(generator.model_id).alias("generator_id"))
    return write_parquet(out, new_location(spark, "answers_generative"))


def embed_store_with(spark: SparkSession, root: str, encoder) -> DataFrame:
    """Embed every current sentence with ``encoder``; ``doc_id, model_id, embeddings``."""
    docs = current_sentences(spark, root).where(F.col("text").isNotNull()).select("doc_id", "sentences")
    docs = docs.repartition(max(1, spark.sparkContext.defaultParallelism))
    return models.embed_sentences(docs, encoder).select("doc_id", "model_id", "embeddings")


def embed_questions_with(spark: SparkSession, root: str, encoder) -> DataFrame:
    """Encode each distinct question's whole text with ``encoder``; ``question_id, model_id, embedding``."""
    q = asked_questions(spark, root).where(F.col("text").isNotNull()).select("question_id", "text")
    return models.embed_queries(q, encoder).select(
        "question_id", F.lit(encoder.model_id).alias("model_id"), "embedding")
