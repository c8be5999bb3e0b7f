"""Jobs that hold logged answers against the papers they cite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papersift.functions.hashing import hashed_cosines, sentence_token_hashes, token_hashes
from papersift.functions.timestamps import parse_landing_time
from papersift.plans.answer_jobs import answer_log
from papersift.plans.common import DEFAULT_ENCODER, current_sentences, current_texts, paper_records
from papersift.plans.search_jobs import search_hits, vector_queries


def answer_citation_support(spark: SparkSession, root: str) -> DataFrame:
    """For every answer and cited paper, the paper's sentence closest to the answer and its cosine.

    Answer and sentences are encoded by the hashing encoder. A citation keeps
    its row, with nulls, when the paper has no text or nothing can be compared.
    """
    answers = answer_log(spark, root).where(F.col("answer").isNotNull())
    cites = answers.select("answer_id", "answer", F.posexplode("cited").alias("place", "doc_id"))
    papers = current_sentences(spark, root, wanted=cites).select("doc_id", "sentences")
    cosines = hashed_cosines(token_hashes(F.col("answer")), sentence_token_hashes(F.col("sentences")))
    scored = cites.join(papers, "doc_id", "left").withColumn("cosines", cosines)
    best = F.array_max(F.transform("cosines", lambda x, i: F.when(
        x.isNotNull() & ~F.isnan(x), F.struct(F.round(x, 6).alias("similarity"), (-i).alias("before")))))
    found = scored.withColumn("best", best).withColumn("pos", (-F.col("best.before")).cast("int"))
    return found.select(
        "answer_id", (F.col("place") + 1).cast("int").alias("rank"), "doc_id", "pos",
        F.try_element_at("sentences", F.col("pos") + 1).alias("sentence"), "best.similarity")


def answers_on_revised_papers(spark: SparkSession, root: str) -> DataFrame:
    """Answers citing a paper whose text has changed since, with the time of the current text.

    Each cited paper's landings are reduced to the spans of time in which its
    text differed from the current one. There are few of them, so an answer
    meets one or two spans per citation instead of every landing.
    """
    log = answer_log(spark, root).select(
        "answer_id", "question_id", F.col("answered_at").cast("timestamp_ntz").alias("answered_at"), "cited")
    cites = log.select("answer_id", "question_id", "answered_at", F.explode(F.array_distinct("cited")).alias("doc_id"))
    now = current_texts(spark, root, wanted=cites).withColumnRenamed("landed_at", "revised_at")
    landings = paper_records(spark, root).select(
        F.col("id").alias("doc_id"), parse_landing_time(F.col("landed_at")).alias("since"), "abstract").join(
        cites.select("doc_id"), "doc_id", "left_semi")
    texts = landings.where(F.col("since").isNotNull()).groupBy("doc_id", "since").agg(F.max("abstract").alias("then"))
    by_time = Window.partitionBy("doc_id").orderBy("since")
    states = texts.join(now, "doc_id").select(
        "doc_id", "since", "revised_at", (~F.col("then").eqNullSafe(F.col("text"))).alias("differs"))
    changes = states.withColumn("before", F.lag("differs").over(by_time)).where(
        F.col("before").isNull() | (F.col("before") != F.col("differs")))
    spans = changes.withColumn("until", F.lead("since").over(by_time)).where("differs")
    return cites.join(spans, "doc_id").where(
        (F.col("answered_at") >= F.col("since")) & (F.col("answered_at") < F.col("until"))).select(
        "answer_id", "question_id", "doc_id", "answered_at", "revised_at")


def answers_with_changed_hits(spark: SparkSession, root: str, model_id: str = DEFAULT_ENCODER) -> DataFrame:
    """Search every answered question again: which cited papers are no longer hits, and which hits are new.

    One row per logged answer whose question has a vector, so that it can be
    searched. ``dropped`` keeps the order of citation, ``added`` that of the hits.
    """
    hits = search_hits(spark, root, model_id).groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "doc_id"))).alias("_hits"))  # at most k of a question
    searchable = vector_queries(spark, root, model_id).select(F.col("query_id").alias("question_id"))
    answers = answer_log(spark, root).select("answer_id", "question_id", "cited")
    found = answers.join(searchable, "question_id").join(hits, "question_id", "left").select(
        "answer_id", "question_id", "cited",
        F.coalesce(F.transform("_hits", lambda hit: hit["doc_id"]), F.array().cast("array<string>")).alias("hits"))
    return found.select("answer_id", "question_id", "hits", F.array_except("cited", "hits").alias("dropped"),
                        F.array_except("hits", "cited").alias("added"))
