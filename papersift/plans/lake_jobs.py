"""Lake jobs: current papers, the document store, sentences, shards, previews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.functions.arrays import size_or_null
from papersift.functions.text import (
    clean_escaped_line_breaks,
    primary_category,
    split_pieces,
    split_sentences,
)
from papersift.functions.timestamps import parse_landing_time
from papersift.operators.current import current_records
from papersift.operators.prefilter import match_patterns
from papersift.operators.numbering import SHARD_SIZE, assign_shards as shard_ids
from papersift.plans.common import DEFAULT_ENCODER, current_texts, paper_records, run_sizes
from papersift.session import new_location, write_parquet
from papersift.sources.manifest import add_run, finished_runs
from papersift.sources.tables import read_table

DEFAULT_SOURCE = "lake/papers"


def current_papers(spark: SparkSession, root: str) -> DataFrame:
    """One current record per paper with its landing count, primary category and version count."""
    cur = current_records(
        paper_records(spark, root),
        columns=("abstract", "title", "update_date", "categories", "versions"),
        count_landings=True,
    )
    return cur.select(
        "id",
        "title",
        "abstract",
        "update_date",
        primary_category(F.col("categories")).alias("primary_category"),
        size_or_null("versions").cast("int").alias("version_count"),
        "landed_at",
        "landings",
    )


def document_store(records: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """``doc_id, text, sentences, source, ingested_at`` from landed records."""
    cur = current_records(records, columns=("abstract",))
    return cur.select(
        F.col("id").alias("doc_id"),
        F.col("abstract").alias("text"),
        split_sentences(F.col("abstract")).alias("sentences"),
        F.lit(source).alias("source"),
        F.col("landed_at").alias("ingested_at"),
    )


def preprocess_lake(spark: SparkSession, root: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Turn the lake into the document store, unique on ``doc_id``, and write it."""
    store = document_store(paper_records(spark, root), source)
    return write_parquet(store, new_location(spark, "store"))


def split_abstracts(spark: SparkSession, root: str) -> DataFrame:
    """Every sentence of every current abstract with its zero-based position."""
    cur = current_texts(spark, root)
    return cur.select(
        "doc_id", F.posexplode(split_sentences(F.col("text"))).alias("pos", "sentence"))


def split_abstracts_package_mode(spark: SparkSession, root: str) -> DataFrame:
    """Sentences cleaned the way an older package stored them.

    Real line breaks stay; escaped ``\\n``/``\\r`` sequences become spaces,
    which damages LaTeX such as ``$\\nu$``. ``changed`` flags the sentences
    that cleaning altered, for auditing.
    """
    cur = current_texts(spark, root)
    pieces = cur.select("doc_id", F.posexplode(split_pieces(F.col("text"))).alias("pos", "piece"))
    cleaned = clean_escaped_line_breaks(F.col("piece"))
    return pieces.select("doc_id", "pos", cleaned.alias("sentence"), (cleaned != F.col("piece")).alias("changed"))


def preview_documents(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` papers by id with their current text (a top-n report)."""
    first = paper_records(spark, root).select("id").distinct().orderBy("id").limit(n)
    records = paper_records(spark, root).join(F.broadcast(first), "id", "left_semi")
    cur = current_records(records, columns=("abstract",))
    return cur.select(F.col("id").alias("doc_id"), F.col("abstract").alias("text")).orderBy("doc_id")


def lookup_papers(spark: SparkSession, root: str) -> DataFrame:
    """Text of every judged paper, and whether the lake holds it.

    Only the records of the wanted ids are reduced to current ones.
    """
    wanted = read_table(spark, root, "relevance").select("doc_id").distinct()
    current = current_texts(spark, root, wanted).select("doc_id", F.lit(True).alias("found"), "text")
    return wanted.join(current, "doc_id", "left").select(
        "doc_id", F.coalesce("found", F.lit(False)).alias("found"), "text")


def prefilter_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per question, the number of distinct paper ids passing its id pre-filter.

    The distinct patterns are matched once against the distinct ids and the
    counts joined back to the questions by pattern; a question without a
    pattern counts every distinct id.
    """
    questions = read_table(spark, root, "questions").select("question_id", "id_pattern").dropDuplicates(
        ["question_id"])
    ids = paper_records(spark, root).select("id").distinct()
    per_pattern = match_patterns(ids, questions).groupBy("id_pattern").agg(
        F.count(F.lit(1)).alias("matched"))
    everything = ids.count()
    counted = questions.join(per_pattern, "id_pattern", "left")
    candidates = F.when(F.col("id_pattern").isNull(), F.lit(everything)).otherwise(
        F.coalesce(F.col("matched"), F.lit(0)))
    return counted.select("question_id", "id_pattern", candidates.cast("long").alias("candidates"))


def corpus_overview(spark: SparkSession, root: str, pattern: str | None = None,
                    model_id: str = DEFAULT_ENCODER) -> DataFrame:
    """One row: papers, papers passing a pre-filter, sentences, embedded papers, stored vectors."""
    ids = paper_records(spark, root).select("id").distinct()
    match = F.lit(True) if pattern is None else F.col("id").rlike(pattern)
    id_counts = ids.agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(match).alias("matching"))
    texts = current_texts(spark, root).where(F.col("text").isNotNull())
    sentences = texts.agg(F.sum(size_or_null(split_sentences(F.col("text")))).alias("sentences"))
    runs = run_sizes(read_table(spark, root, "doc_vectors").where(F.col("model_id") == model_id), "doc_id")
    vectors = runs.join(ids.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").agg(
        F.count(F.lit(1)).alias("embedded"), F.sum("vector_count").alias("vector_rows"))
    # Three one-row aggregates stacked and folded into one row.
    out = id_counts.unionByName(sentences, allowMissingColumns=True).unionByName(
        vectors, allowMissingColumns=True)
    return out.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c)
                     for c in ("documents", "matching", "sentences", "embedded", "vector_rows")])


def assign_shards(spark: SparkSession, root: str, size: int = SHARD_SIZE) -> DataFrame:
    """Number the distinct paper ids in code-point order and label their shards."""
    return shard_ids(paper_records(spark, root).select("id"), "id", size)


def shard_manifest(spark: SparkSession, root: str, size: int = SHARD_SIZE) -> DataFrame:
    """Per shard: distinct ids in it and its first and last id."""
    shards = shard_ids(paper_records(spark, root).select("id"), "id", size)
    return shards.groupBy("shard").agg(
        F.count(F.lit(1)).alias("documents"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))


def partition_lake_by_landing_day(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite every landed record into lake folders by landing day.

    All fields are written, with ``landed_at`` parsed to a timestamp; the
    result lists ``id, landed_at, landing_day`` of every written row.
    """
    records = paper_records(spark, root)
    parsed = records.withColumn("landed_at", parse_landing_time(F.col("landed_at"))).withColumn(
        "landing_day", F.to_date("landed_at"))
    # Rebalancing gathers a small day in one task and splits a large one over several.
    lake = write_parquet(parsed.hint("rebalance", "landing_day"), new_location(spark, "lake_by_day"),
                         partition_by=["landing_day"])
    return lake.select("id", "landed_at", "landing_day")


def changed_since(records: DataFrame, since, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Store rows of the papers with a landing after ``since``, from their current record.

    Each changed paper is rebuilt from its current record over the whole lake,
    so an older landing that arrives late does not win.
    """
    since_ts = (since if isinstance(since, Column) else F.lit(since)).cast("timestamp_ntz")
    changed = records.where(parse_landing_time(F.col("landed_at")) > since_ts).select("id").distinct()
    return document_store(records.join(changed, "id", "left_semi"), source)


def preprocess_new_landings(spark: SparkSession, root: str,
                            since: dt.datetime | str = "2024-06-15T00:00:00",
                            source: str = DEFAULT_SOURCE, store: str | None = None) -> DataFrame:
    """Bring a store up to date with the records landed since its last run.

    ``store`` is the store's folder. Its manifest says up to which landing time
    it is complete; only papers landed later are rebuilt and written, and the
    new end is recorded. A new store first takes what landed up to ``since``,
    which has no meaning for an existing one. Repeating a run changes nothing.
    Returns the rows written for the later landings.
    """
    records, store = paper_records(spark, root), store or new_location(spark, "store_incremental")
    landed = parse_landing_time(F.col("landed_at"))
    tick = F.expr("interval 1 microsecond")
    if not finished_runs(spark, store):
        start = F.lit(since).cast("timestamp_ntz")
        before = records.where(~F.coalesce(landed > start, F.lit(False)))
        add_run(spark, store, document_store(before, source), spark.range(1).select(start + tick).first()[0])
    end = finished_runs(spark, store)[-1].landed_before
    latest = records.where(landed >= F.lit(end)).agg((F.max(landed) + tick).alias("end")).first().end
    updates = changed_since(records, F.lit(end) - tick, source)
    return updates if latest is None else add_run(spark, store, updates, latest)
