"""The service's flows over DataFrames the caller supplies.

The table-folder jobs of this package read their inputs from ``root``. These
functions take DataFrames instead, so a deployment can point them at its own
lake, store and question tables:

- ``preprocess(raw)``: landed records to the document store
- ``embed_store(store, encoder)``: add one vector per sentence, by key
- ``search(store, queries, encoder)``: top-k papers per question
- ``answer_extractive`` / ``answer_generative``: search, context, model, gate

Each returns a lazy DataFrame; nothing is collected between steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papersift.operators import models, search as search_ops
from papersift.operators.answers import contexts, fill_template
from papersift.operators.corpus import filter_by_source
from papersift.operators.prefilter import prefilter
from papersift.operators.upsert import upsert_merge
from papersift.plans.lake_jobs import DEFAULT_SOURCE, document_store

DEFAULT_TEMPLATE_BODY = (
    "Sources:\n<<<\n{context}\n>>>\nTask: {question}\n"
    "Use the sources between <<< and >>>. When they do not suffice, say so.\n"
)


def preprocess(raw: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """``doc_id, text, sentences, source, ingested_at`` from landed records (one row per paper)."""
    return document_store(raw, source)


def embed_store(store: DataFrame, encoder, source: str | None = None) -> DataFrame:
    """Add ``model_id`` and ``embeddings`` to the store rows of one source (all when None).

    Other rows keep their fields. The vectors are computed for the selected
    rows only and merged back by ``doc_id``.
    """
    chosen = filter_by_source(store, source).where(F.col("sentences").isNotNull())
    vectors = models.embed_sentences(chosen.select("doc_id", "sentences"), encoder).select(
        "doc_id", "model_id", "embeddings")
    return upsert_merge(store, vectors, "doc_id")


def search(store: DataFrame, queries: DataFrame, encoder, k: int = 3, condition=None, **blocks) -> DataFrame:
    """``query_id, rank, doc_id, score``: each question's ``k`` best papers.

    ``store`` holds ``doc_id`` and ``embeddings`` (as ``embed_store`` adds
    them, from the same encoder); ``queries`` holds ``query_id`` and
    ``question``. ``condition`` (a Column, SQL text or DataFrame function)
    narrows the store before ranking.
    """
    if "model_id" in store.columns:
        mismatch = store.where(F.col("model_id").isNotNull() & (F.col("model_id") != encoder.model_id)).limit(1)
        if mismatch.count():
            raise ValueError(f"store vectors are not from encoder {encoder.model_id!r}")
    narrowed = prefilter(store, condition)
    sentences = search_ops.explode_vectors(narrowed.select("doc_id", "embeddings"), "embeddings", "vec")
    encoded = models.embed_queries(queries.select("query_id", "question"), encoder, text="question", out="qvec")
    q = encoded.where(F.col("qvec").isNotNull()).select("query_id", "qvec", F.lit(k).alias("k"))
    return search_ops.top_k_documents(sentences, q, **blocks)


def _with_context(store: DataFrame, queries: DataFrame, hits: DataFrame) -> DataFrame:
    cited = hits.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "doc_id"))).alias("_h")).select(
        "query_id", F.transform("_h", lambda h: h["doc_id"]).alias("cited"))
    asked = queries.select("query_id", "question").join(cited, "query_id", "left").select(
        "query_id", "question", F.coalesce("cited", F.array().cast("array<string>")).alias("cited"))
    ctx = contexts(asked.select("query_id", "cited"), store.select("doc_id", "text"), key="query_id")
    return asked.join(ctx, "query_id")


def answer_extractive(store: DataFrame, queries: DataFrame, encoder, reader, k: int = 1, condition=None,
                      threshold: float = 0.5) -> DataFrame:
    """``query_id, cited, answer, confidence, confident`` for every question."""
    hits = search(store, queries, encoder, k, condition)
    rows = _with_context(store, queries, hits).select(
        "query_id", "question", "cited", F.col("extractive_context").alias("context"))
    answered = models.extract_answers(rows, reader)
    return answered.select("query_id", "cited", "answer", "confidence",
                           models.confident(F.col("confidence"), threshold).alias("confident"))


def answer_generative(store: DataFrame, queries: DataFrame, encoder, generator, k: int = 3, condition=None,
                      template: str = DEFAULT_TEMPLATE_BODY, user_open: str = "", turn_close: str = "",
                      assistant_open: str = "", max_tokens: int = 256, stop: str | None = None) -> DataFrame:
    """``query_id, cited, answer``: generated from a prompt holding each question's top papers."""
    hits = search(store, queries, encoder, k, condition)
    rows = _with_context(store, queries, hits)
    body = fill_template(template, {"context": F.col("generative_context"), "question": F.col("question")})
    prompts = rows.select("query_id", "cited", F.concat(F.lit(user_open), body, F.lit(turn_close),
                                                        F.lit(assistant_open)).alias("prompt"))
    answered = models.generate_answers(prompts, generator, max_tokens=max_tokens, stop=stop)
    return answered.select("query_id", "cited", "answer")
