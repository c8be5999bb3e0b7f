"""Inputs shared by the jobs: current papers, asked questions, vector runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.functions.arrays import size_or_null
from papersift.functions.text import split_sentences
from papersift.operators.current import current_records, distinct_ids, latest_run
from papersift.sources.tables import read_table

DEFAULT_ENCODER = "enc-mini-16"
SECOND_ENCODER = "enc-small-8"


def paper_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "paper_records")


def landed_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct paper ids of the lake, as ``doc_id``."""
    return distinct_ids(paper_records(spark, root)).withColumnRenamed("id", "doc_id")


def current_texts(spark: SparkSession, root: str, wanted: DataFrame | None = None) -> DataFrame:
    """``doc_id, text, landed_at``: each paper's current abstract.

    With ``wanted``, a table of ``doc_id``, the records of all other papers are
    left out before any are reduced to current ones.
    """
    records = paper_records(spark, root)
    if wanted is not None:
        records = records.join(wanted.select(F.col("doc_id").alias("id")).distinct(), "id", "left_semi")
    cur = current_records(records, columns=("abstract",))
    return cur.select(F.col("id").alias("doc_id"), F.col("abstract").alias("text"), "landed_at")


def current_sentences(spark: SparkSession, root: str, wanted: DataFrame | None = None) -> DataFrame:
    """``doc_id, text, sentences, landed_at`` of each paper's current record."""
    return current_texts(spark, root, wanted).withColumn("sentences", split_sentences(F.col("text")))


def default_k(mode: F.Column) -> F.Column:
    """Documents wanted when a question names none: 1 for extractive, else 3."""
    return F.when(mode == "extractive", F.lit(1)).otherwise(F.lit(3))


def asked_questions(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct question id, with its resolved ``k``.

    Repeated log rows are identical, so any copy represents the question.
    """
    q = read_table(spark, root, "questions").select(
        "question_id", "mode", "text", "k", "id_pattern")
    q = q.dropDuplicates(["question_id"])
    return q.withColumn("k", F.coalesce(F.col("k"), default_k(F.col("mode"))).cast("int"))


def question_vectors(spark: SparkSession, root: str, model_id: str) -> DataFrame:
    """``question_id, embedding`` of one encoder (copies removed)."""
    qv = read_table(spark, root, "question_vectors").where(F.col("model_id") == model_id)
    return qv.select("question_id", "embedding").dropDuplicates(["question_id"])


def run_sizes(runs: DataFrame, *key: str) -> DataFrame:
    """Per ``key``, ``embedded_at`` and ``vector_count`` of the latest run; the vectors themselves stay unshuffled."""
    sized = runs.select(*key, F.struct("embedded_at", size_or_null("embeddings").alias("vector_count")).alias("run"))
    return sized.groupBy(*key).agg(F.max("run").alias("run")).select(*key, "run.*")


def current_runs(spark: SparkSession, root: str, model_id: str, landed_only: bool = False) -> DataFrame:
    """``doc_id, embedded_at, embeddings``: each paper's latest run of one encoder.

    With ``landed_only`` papers that never landed are left out.
    """
    dv = read_table(spark, root, "doc_vectors").where(F.col("model_id") == model_id)
    runs = latest_run(dv, key=["doc_id"], order="embedded_at", columns=["embeddings"])
    if landed_only:
        runs = runs.join(landed_ids(spark, root), "doc_id", "left_semi")
    return runs
