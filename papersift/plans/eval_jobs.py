"""Retrieval evaluation against human relevance grades."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.operators import search
from papersift.plans.search_jobs import search_documents, stored_sentence_vectors, vector_queries
from papersift.plans.store_jobs import active_encoders
from papersift.sources.tables import read_table


def current_grades(spark: SparkSession, root: str) -> DataFrame:
    """``question_id, doc_id, grade``: the latest judgment of each pair (ties: highest grade)."""
    rel = read_table(spark, root, "relevance")
    return rel.groupBy("question_id", "doc_id").agg(
        F.max(F.struct("judged_at", "grade")).alias("_g")).select(
        "question_id", "doc_id", F.col("_g.grade").alias("grade"))


def relevant_pairs(spark: SparkSession, root: str) -> DataFrame:
    return current_grades(spark, root).where(F.col("grade") >= 1).select("question_id", "doc_id")


def judge_hits(hits: DataFrame, relevant: DataFrame) -> DataFrame:
    """Per question: relevant papers, hits, relevant hits, recall and reciprocal rank."""
    per_rel = relevant.groupBy("question_id").agg(F.count(F.lit(1)).alias("relevant"))
    marked = hits.join(relevant.withColumn("_rel", F.lit(True)), ["question_id", "doc_id"], "left")
    per_hit = marked.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("_rel").isNotNull()).alias("relevant_hits"),
        F.min(F.when(F.col("_rel").isNotNull(), F.col("rank"))).alias("_first"),
    )
    out = per_hit.join(per_rel, "question_id", "full_outer")
    relevant_n = F.coalesce("relevant", F.lit(0)).cast("long")
    rel_hits = F.coalesce("relevant_hits", F.lit(0)).cast("long")
    return out.select(
        "question_id",
        relevant_n.alias("relevant"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        rel_hits.alias("relevant_hits"),
        F.when(relevant_n > 0, rel_hits / relevant_n).alias("recall"),
        F.coalesce(F.lit(1.0) / F.col("_first"), F.lit(0.0)).alias("reciprocal_rank"),
    )


def retrieval_eval_per_question(spark: SparkSession, root: str) -> DataFrame:
    """Judge each question's search hits: recall and reciprocal rank."""
    hits = search_documents(spark, root).select("question_id", "rank", "doc_id")
    return judge_hits(hits, relevant_pairs(spark, root))


def retrieval_quality_by_model(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Mean recall at ``k`` and mean reciprocal rank per active encoder."""
    relevant = relevant_pairs(spark, root)
    per_model = []
    for model_id in active_encoders(spark, root):
        queries = vector_queries(spark, root, model_id, with_pattern=False, k=k)
        hits = search.top_k_documents(stored_sentence_vectors(spark, root, model_id), queries)
        hits = hits.withColumnRenamed("query_id", "question_id")
        judged = judge_hits(hits, relevant)
        counted = judged.where(F.col("relevant") > 0).join(
            queries.select(F.col("query_id").alias("question_id")), "question_id", "left_semi")
        per_model.append(counted.agg(
            F.count(F.lit(1)).alias("questions"),
            F.avg("recall").alias("recall_at_10"),
            F.avg("reciprocal_rank").alias("mrr"),
        ).select(F.lit(model_id).alias("model_id"), "*"))
    if not per_model:
        return spark.createDataFrame([], "model_id string, questions long, recall_at_10 double, mrr double")
    out = reduce(DataFrame.unionByName, per_model)
    return out.where(F.col("questions") > 0)
