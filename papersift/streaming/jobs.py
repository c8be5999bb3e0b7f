"""Structured Streaming jobs that keep the lake, the store and the hits current.

Every job reads a table as a file stream, keeps its progress and keyed state
in a checkpoint folder, and appends each micro-batch with ``foreachBatch``
into a folder named by its batch id. A batch replayed after a failure holds
the same rows and appends them again; readers collapse identical rows (or
take the latest row per key), so nothing is ever deleted and the result is
exactly-once. A stopped job restarts from its checkpoint without loss or
repeats.

Keyed upserts use a log-structured store: each batch folder holds the new
current rows of the keys that batch touched, and the store is the row of the
latest batch per key. Late rows are handled by the streaming aggregation's
state (a ``max`` over the ordering keys), so an older record arriving late
never replaces a newer one.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from papersift.functions.hashing import hash_encode_sentences
from papersift.functions.text import split_sentences
from papersift.functions.timestamps import parse_landing_time
from papersift.operators import search
from papersift.plans.common import DEFAULT_ENCODER, default_k, question_vectors
from papersift.plans.lake_jobs import DEFAULT_SOURCE
from papersift.plans.search_jobs import stored_sentence_vectors
from papersift.session import new_location
from papersift.sources import delivery

BATCH_COLUMN = "batch_id"

# What Spark tells of a row read from a file; an empty log has no files.
_FILE_FIELDS = ", _metadata struct<file_name: string, row_index: bigint>"


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream one table in ``folder``: files or folders of part files named ``<name>*.parquet``.

    New files dropped there later are picked up by the next run.
    """
    path = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _batch_writer(out: str, build: Callable[[DataFrame, int], DataFrame | None]):
    def write(batch: DataFrame, batch_id: int) -> None:
        result = build(batch, batch_id)
        if result is not None:
            result.write.mode("append").parquet(f"{out}/{BATCH_COLUMN}={batch_id}")
    return write


def run_to_end(stream: DataFrame, out: str, checkpoint: str,
               build: Callable[[DataFrame, int], DataFrame | None], output_mode: str = "update") -> None:
    """Process everything available now, then stop; a rerun resumes from ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(_batch_writer(out, build))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_per_key(log: DataFrame, key: str) -> DataFrame:
    """The row of the latest batch per key of a log-structured store, as read from its files.

    Only keys and places of rows are grouped; everything else, such as a paper's
    vectors, passes by them in a join that doesn't sort it.
    """
    place = F.struct(BATCH_COLUMN, "_metadata.file_name", "_metadata.row_index")
    rows = log.withColumn("_place", place)
    latest = rows.groupBy(key).agg(F.max("_place").alias("_place")).select("_place")
    return rows.join(latest.hint("shuffle_hash"), "_place", "left_semi").drop("_place", BATCH_COLUMN)


def _read_log(spark: SparkSession, out: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(out)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


# Preprocessing and embedding: records keyed by paper id, latest landing wins.

def _current_stream(records: DataFrame) -> DataFrame:
    latest = F.struct(parse_landing_time(F.col("landed_at")).alias("ts"), F.col("abstract").alias("abstract"))
    return records.groupBy("id").agg(F.max(latest).alias("cur"))


def preprocess_stream(spark: SparkSession, records: DataFrame, out: str, checkpoint: str,
                      source: str = DEFAULT_SOURCE) -> DataFrame:
    """Upsert arriving records into the store; returns the store."""
    def build(batch: DataFrame, _: int) -> DataFrame:
        return batch.select(
            F.col("id").alias("doc_id"), F.col("cur.abstract").alias("text"),
            split_sentences(F.col("cur.abstract")).alias("sentences"),
            F.lit(source).alias("source"), F.col("cur.ts").alias("ingested_at"))

    run_to_end(_current_stream(records), out, checkpoint, build)
    log = _read_log(spark, out, "doc_id string, text string, sentences array<string>, source string, "
                                "ingested_at timestamp_ntz, batch_id int" + _FILE_FIELDS)
    return latest_per_key(log, "doc_id").select("doc_id", "text", "sentences", "source", "ingested_at")


def embed_stream(spark: SparkSession, records: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Embed arriving records with the hashing encoder and upsert the vectors; returns the store."""
    def build(batch: DataFrame, _: int) -> DataFrame:
        return batch.select(
            F.col("id").alias("doc_id"), F.col("cur.ts").alias("landed_at"),
            hash_encode_sentences(split_sentences(F.col("cur.abstract"))).alias("embeddings"))

    run_to_end(_current_stream(records), out, checkpoint, build)
    log = _read_log(spark, out, "doc_id string, landed_at timestamp_ntz, embeddings array<array<double>>, "
                                "batch_id int" + _FILE_FIELDS)
    return latest_per_key(log, "doc_id").select("doc_id", "landed_at", "embeddings")


def stream_preprocess_lake(spark: SparkSession, root: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Keep the document store current from landed records read as a stream."""
    records = table_stream(spark, root, "paper_records")
    base = new_location(spark, "stream_store")
    return preprocess_stream(spark, records, f"{base}/store", f"{base}/checkpoint", source)


def stream_embed_new_documents(spark: SparkSession, root: str) -> DataFrame:
    """Embed papers as they land and keep the store's vectors current."""
    records = table_stream(spark, root, "paper_records")
    base = new_location(spark, "stream_vectors")
    return embed_stream(spark, records, f"{base}/store", f"{base}/checkpoint")


# Landing a delivery: one record per distinct accepted line.

_FIRST_SEEN_OUT = T.StructType([
    T.StructField("first_line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
_FIRST_SEEN_STATE = T.StructType([T.StructField("first_line_no", T.LongType())])


def _first_sighting(key, chunks, state):
    """Emit a line text once, with the smallest line number of its first batch."""
    if state.exists:
        for _ in chunks:
            pass
        return
    smallest = None
    for pdf in chunks:
        low = int(pdf["line_no"].min())
        smallest = low if smallest is None else min(smallest, low)
    state.update((smallest,))
    yield pd.DataFrame({"first_line_no": [smallest], "line": [key[0]]})


def ingest_stream(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Land accepted lines once per distinct text; rejected lines go to quarantine.

    A stateful operator keyed by the line text remembers every text already
    landed in its checkpointed state: the first batch holding a text lands it
    with that batch's smallest line number, and later repeats, in the same
    run or after a restart, land nothing. The stream is read in line order,
    so the first batch holding a text holds its smallest line number.
    """
    quarantine = f"{out}/quarantine"
    landed = f"{out}/lake"
    classified = delivery.classify_lines(lines.select("line_no", "line"))
    rejected = classified.where(F.col("reason").isNotNull()).select(
        F.col("line_no").alias("first_line_no"), "line", "reason")
    accepted = classified.where(F.col("reason").isNull()).select("line_no", "line")
    first = accepted.groupBy("line").applyInPandasWithState(
        _first_sighting, _FIRST_SEEN_OUT, _FIRST_SEEN_STATE, "append", GroupStateTimeout.NoTimeout)
    # One query: the check runs once per line; each batch is split by kind.
    both = first.withColumn("reason", F.lit(None).cast("string")).unionByName(rejected)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where(F.col("reason").isNull()).select("first_line_no", "line").write.mode("append").parquet(
            f"{landed}/{BATCH_COLUMN}={batch_id}")
        batch.where(F.col("reason").isNotNull()).select(
            F.col("first_line_no").alias("line_no"), "line", "reason").write.mode("append").parquet(
            f"{quarantine}/{BATCH_COLUMN}={batch_id}")
        batch.unpersist()

    query = (both.writeStream.outputMode("append").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    log = _read_log(spark, landed, "first_line_no long, line string, batch_id int")
    verdict = delivery.classify_lines(log.select("first_line_no", "line").distinct())
    rec = delivery.parse_record(F.col("line"))
    return verdict.select(
        "first_line_no", "id", rec["title"].alias("title"), rec["abstract"].alias("abstract"),
        rec["update_date"].alias("update_date"))


def stream_ingest_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Land delivery lines read as a stream, one record per distinct line across batches and restarts."""
    lines = table_stream(spark, root, "delivery_lines")
    base = new_location(spark, "stream_delivery")
    return ingest_stream(spark, lines, f"{base}/out", f"{base}/checkpoint")


# Searching questions as they arrive.

def search_stream(spark: SparkSession, root: str, questions: DataFrame, out: str, checkpoint: str,
                  model_id: str = DEFAULT_ENCODER) -> DataFrame:
    """Search each new question once against the stored vectors; returns all hits.

    The sentence vectors are read, blocked and partitioned once for the whole
    run, so a micro-batch shuffles only its own questions; the micro-batch
    size (files or bytes per trigger) bounds the questions one block meets.
    """
    fresh = questions.select("question_id", "mode", "k", "id_pattern").dropDuplicates(["question_id"])
    corpus = search.PreparedSentences(stored_sentence_vectors(spark, root, model_id))
    vectors = question_vectors(spark, root, model_id)

    def build(batch: DataFrame, _: int) -> DataFrame:
        asked = batch.withColumn("k", F.coalesce(F.col("k"), default_k(F.col("mode"))).cast("int"))
        q = asked.join(vectors, "question_id").select(
            F.col("question_id").alias("query_id"), F.col("embedding").alias("qvec"), "k",
            F.col("id_pattern").alias("pattern"))
        hits = search.rank_documents(corpus.candidates(q), search.largest_k(q))
        return hits.withColumnRenamed("query_id", "question_id")

    try:
        run_to_end(fresh, out, checkpoint, build, output_mode="append")
    finally:
        corpus.release()
    log = _read_log(spark, out, "question_id long, rank int, doc_id string, score double, batch_id int")
    return log.select("question_id", "rank", "doc_id", "score").distinct()


def stream_search_questions(spark: SparkSession, root: str, model_id: str = DEFAULT_ENCODER) -> DataFrame:
    """Answer questions as they arrive with their top papers."""
    questions = table_stream(spark, root, "questions")
    base = new_location(spark, "stream_hits")
    return search_stream(spark, root, questions, f"{base}/hits", f"{base}/checkpoint", model_id)
