"""Store jobs: attach vectors to the document store and audit them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.functions.arrays import size_or_null
from papersift.functions.hashing import HASH_MODEL_ID, hash_encode_sentences
from papersift.functions.vectors import cosine_similarity
from papersift.operators.numbering import SHARD_SIZE, assign_shards
from papersift.operators.upsert import upsert_merge
from papersift.plans.common import (
    DEFAULT_ENCODER,
    SECOND_ENCODER,
    current_runs,
    current_sentences,
    landed_ids,
    paper_records,
    question_vectors,
    run_sizes,
)
from papersift.plans.lake_jobs import document_store
from papersift.session import cut_lineage, new_location, write_parquet
from papersift.sources.manifest import add_run, current_rows, finished_runs
from papersift.sources.tables import read_table


def active_encoders(spark: SparkSession, root: str) -> list[str]:
    """Model ids of the active encoders (a small configuration table)."""
    models = read_table(spark, root, "models").where(
        (F.col("kind") == "encoder") & F.col("active")).select("model_id").distinct()
    return sorted(r.model_id for r in models.collect())


def vector_updates(spark: SparkSession, root: str, model_id: str, prefix: str = "") -> DataFrame:
    """Each paper's latest run of one encoder, with the model id recorded."""
    runs = current_runs(spark, root, model_id)
    return runs.select(
        "doc_id",
        F.lit(model_id).alias(f"{prefix}model_id"),
        F.col("embedded_at").alias(f"{prefix}embedded_at"),
        F.col("embeddings").alias(f"{prefix}embeddings"),
    )


def merged_store(spark: SparkSession, root: str, model_id: str = DEFAULT_ENCODER) -> DataFrame:
    store = document_store(paper_records(spark, root)).select("doc_id", "text", "sentences")
    return upsert_merge(store, vector_updates(spark, root, model_id), "doc_id")


def merge_embeddings_into_store(spark: SparkSession, root: str, model_id: str = DEFAULT_ENCODER) -> DataFrame:
    """Attach each paper's current vectors to the store by key and write the merged store."""
    return write_parquet(merged_store(spark, root, model_id), new_location(spark, "store"))


def add_second_encoder_vectors(spark: SparkSession, root: str, first: str = DEFAULT_ENCODER,
                               second: str = SECOND_ENCODER) -> DataFrame:
    """Store a second encoder's vectors beside the first, leaving the first untouched."""
    target = merged_store(spark, root, first).select("doc_id", "text", "embeddings")
    updates = vector_updates(spark, root, second, prefix="alt_")
    merged = upsert_merge(target, updates, "doc_id")
    return write_parquet(merged, new_location(spark, "store"))


def embed_store_hashed(spark: SparkSession, root: str, shard: str | None = None, store: str | None = None,
                       size: int = SHARD_SIZE) -> DataFrame:
    """Embed every stored sentence with the hashing encoder, optionally one shard only.

    ``store`` is the folder of a store that earlier calls may have embedded in
    part: only the chosen papers are written to it again, so all others keep
    the vectors that they have. A new store takes its papers from the lake.
    Returns the embedded rows.
    """
    store = store or new_location(spark, "store")
    existing = bool(finished_runs(spark, store))
    if existing:
        papers = current_rows(spark, store, ("doc_id", "text", "sentences"))
    else:
        papers = cut_lineage(document_store(paper_records(spark, root)).select("doc_id", "text", "sentences"))
    chosen = F.col("text").isNotNull()
    if shard is not None:
        in_shard = assign_shards(paper_records(spark, root).select("id"), "id", size).where(
            F.col("shard") == shard).select(F.col("id").alias("doc_id"), F.lit(True).alias("_in_shard"))
        papers = papers.join(in_shard, "doc_id", "left")
        chosen &= F.col("_in_shard").isNotNull()
    rows = (papers.where(chosen) if existing else papers).select(
        "doc_id", "text", "sentences", F.when(chosen, F.lit(HASH_MODEL_ID)).alias("model_id"),
        hash_encode_sentences(F.when(chosen, F.col("sentences"))).alias("embeddings"))
    written = add_run(spark, store, rows, model_id=HASH_MODEL_ID)
    return written.where(F.col("model_id").isNotNull()).select("doc_id", "model_id", "embeddings")


def explode_sentence_vectors(spark: SparkSession, root: str, model_id: str = DEFAULT_ENCODER) -> DataFrame:
    """One row per vector of each paper's current run, next to the sentence it encodes.

    Runs are joined to the current sentences per paper, then exploded, so the
    join carries one row per paper rather than one per sentence.
    """
    runs = current_runs(spark, root, model_id).select("doc_id", "embeddings")
    sentences = current_sentences(spark, root).select("doc_id", "sentences")
    joined = runs.join(sentences, "doc_id", "left")
    exploded = joined.select("doc_id", "sentences", F.posexplode("embeddings").alias("pos", "embedding"))
    return exploded.select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        "embedding",
        F.try_element_at("sentences", F.col("pos") + 1).alias("sentence"),
    )


def embedding_alignment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per paper and encoder, whether the current vectors match the current sentences."""
    encoders = active_encoders(spark, root)
    ids = landed_ids(spark, root)
    texts = current_sentences(spark, root).select(
        "doc_id", size_or_null("sentences").cast("int").alias("sentence_count"), F.lit(True).alias("_landed"))
    expected = ids.select("doc_id", F.explode(F.array(*[F.lit(m) for m in encoders])).alias("model_id")) \
        if encoders else ids.select("doc_id", F.lit(None).cast("string").alias("model_id")).where(F.lit(False))
    dv = read_table(spark, root, "doc_vectors")
    vectors = run_sizes(dv, "doc_id", "model_id").select(
        "doc_id", "model_id", F.col("vector_count").cast("int").alias("vector_count"))
    pairs = expected.join(vectors, ["doc_id", "model_id"], "full_outer").join(texts, "doc_id", "left")
    status = (
        F.when(F.col("_landed").isNull(), F.lit("orphan"))
        .when(F.col("sentence_count").isNotNull() & F.col("vector_count").isNull(), F.lit("missing"))
        .when(F.col("sentence_count").isNull() & F.col("vector_count").isNull(), F.lit("no_text"))
        .when(F.col("sentence_count") == F.col("vector_count"), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return pairs.select("doc_id", "model_id", "sentence_count", "vector_count", status.alias("status"))


def embedding_coverage_by_shard(spark: SparkSession, root: str, size: int = SHARD_SIZE) -> DataFrame:
    """Per shard and active encoder, how many papers with text have vectors that match their sentences.

    The audit has one row per landed paper and active encoder, so a shard
    without any vectors is reported too.
    """
    encoders = read_table(spark, root, "models").where((F.col("kind") == "encoder") & F.col("active"))
    shards = assign_shards(paper_records(spark, root).select("id"), "id", size).select(
        F.col("id").alias("doc_id"), "shard")
    audit = embedding_alignment_audit(spark, root).join(encoders.select("model_id"), "model_id", "left_semi")
    counts = audit.join(shards, "doc_id").groupBy("shard", "model_id").agg(
        F.count("sentence_count").alias("papers"), F.count_if(F.col("status") == "ok").alias("aligned"))
    return counts.withColumn("coverage", F.when(F.col("papers") > 0, F.col("aligned") / F.col("papers")))


def embedding_backlog(spark: SparkSession, root: str, model_id: str = DEFAULT_ENCODER) -> DataFrame:
    """Papers an embedding run of one encoder still has to process, with the reason."""
    texts = current_sentences(spark, root).where(F.col("text").isNotNull()).select(
        "doc_id", "landed_at", size_or_null("sentences").alias("sentence_count"))
    runs = run_sizes(read_table(spark, root, "doc_vectors").where(F.col("model_id") == model_id), "doc_id")
    joined = texts.join(runs, "doc_id", "left")
    reason = (
        F.when(F.col("embedded_at").isNull(), F.lit("missing"))
        .when(F.col("embedded_at") < F.col("landed_at"), F.lit("stale"))
        .when(F.col("vector_count") != F.col("sentence_count"), F.lit("mismatch"))
    )
    return joined.select("doc_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def judged_pair_scores(spark: SparkSession, root: str, model_id: str = DEFAULT_ENCODER) -> DataFrame:
    """Score every judged (question, paper) pair with the stored vectors.

    The pairs are bounded by the judgments, so the cosine is evaluated as a
    native expression over each paper's vectors.
    """
    rel = read_table(spark, root, "relevance")
    grades = rel.groupBy("question_id", "doc_id").agg(
        F.max(F.struct("judged_at", "grade")).alias("_g")).select(
        "question_id", "doc_id", F.col("_g.grade").alias("grade"))
    qv = question_vectors(spark, root, model_id)
    runs = current_runs(spark, root, model_id).select("doc_id", "embeddings")
    joined = grades.join(qv, "question_id", "left").join(runs, "doc_id", "left")
    best = F.array_max(F.transform("embeddings", lambda v: F.round(cosine_similarity(F.col("embedding"), v), 6)))
    return joined.select("question_id", "doc_id", F.col("grade").cast("int"), best.alias("score"))
