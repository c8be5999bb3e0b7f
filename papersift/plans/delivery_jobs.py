"""Delivery jobs: land a raw JSON-lines dump, quarantine bad lines, refresh the store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papersift.functions.hashing import HASH_MODEL_ID, hash_encode_sentences
from papersift.functions.text import split_sentences
from papersift.functions.timestamps import parse_landing_time, stamp_ingest_time
from papersift.operators.current import current_records
from papersift.operators.numbering import SHARD_SIZE, shard_label, with_ordinal
from papersift.operators.upsert import upsert_replace
from papersift.plans.common import DEFAULT_ENCODER, current_runs, paper_records
from papersift.plans.lake_jobs import document_store
from papersift.session import cut_lineage, new_location, write_parquet
from papersift.sources import delivery
from papersift.sources.lake import land_raw, read_json_lines
from papersift.sources.tables import DUMP_SCHEMA, read_table

# Landing time used when a run names none, so that reruns are repeatable.
DEFAULT_LANDED_AT = "2024-07-01T00:00:00"


def delivery_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "delivery_lines")


def land_delivery(lines: DataFrame, landed_at: dt.datetime | str = DEFAULT_LANDED_AT,
                  size: int = SHARD_SIZE, classified: bool = False) -> DataFrame:
    """Accepted, distinct lines as lake records with one landing time and a shard.

    Byte-identical lines count once. Rows are numbered by ``(id, line)`` in
    code-point order without a single-task numbering, and each block of
    ``size`` positions forms a shard.
    """
    verdicts = lines if classified else delivery.classify_lines(lines)
    # Lines are numbered before they are parsed, so their fields are never shuffled.
    numbered = with_ordinal(delivery.distinct_accepted(verdicts), ["id", "line"])
    records = delivery.accepted_records(numbered, classified=True, keep=("ordinal",))
    fields = [c for c in records.columns if c not in ("line_no", "line", "ordinal")]
    return stamp_ingest_time(records, landed_at).select(
        *fields, "line_no", "line", "landed_at", shard_label(F.col("ordinal"), size).alias("shard"))


def ingest_delivery(spark: SparkSession, root: str, landed_at: dt.datetime | str = DEFAULT_LANDED_AT,
                    size: int = SHARD_SIZE, lake: str | None = None) -> DataFrame:
    """Land a delivery: quarantine bad lines, write accepted records by shard.

    Every dump field is written to the lake, partitioned by shard; the result
    lists the landed rows. With ``lake`` the records are appended to that
    folder, skipping those already landed (same id and line digest), so a
    rerun after a stop leaves the same lake without repeated records and
    nothing landed before is removed; otherwise a new folder is used.
    """
    # The strict JSON check runs once; quarantine and landing read its result.
    verdicts = cut_lineage(delivery.classify_lines(delivery_lines(spark, root)))
    write_parquet(delivery.rejected_lines(verdicts, classified=True), new_location(spark, "quarantine"))
    landed = land_delivery(verdicts, landed_at, size, classified=True)
    landed = landed.withColumn("line_sha256", F.sha2("line", 256)).drop("line")
    if lake is None:
        lake_df = write_parquet(landed, new_location(spark, "lake"), partition_by=["shard"])
    else:
        land_raw(landed, lake, fmt="parquet", key=["id", "line_sha256"])
        lake_df = spark.read.parquet(lake).join(landed.select("id", "line_sha256"), ["id", "line_sha256"],
                                                "left_semi")
    lake = lake_df
    return lake.select(
        "id", "title", "categories", "abstract", "update_date",
        delivery.version_count(F.col("versions")).alias("version_count"),
        "landed_at", "shard",
    )


def land_whole_records(spark: SparkSession, root: str, landed_at: dt.datetime | str = DEFAULT_LANDED_AT) -> DataFrame:
    """Land a delivery with every field of every record, also those that no schema names.

    The lake keeps each distinct accepted line's whole object as JSON text,
    ``record``, with the landing time as its last field, ``timestamp``, which
    counts instead of an earlier one of that name. ``other_fields`` lists the
    names outside the dump's schema, so a later job can find and read them with
    ``from_json`` or ``get_json_object``. Rejected lines go to a quarantine table.
    """
    verdicts = cut_lineage(delivery.classify_lines(delivery_lines(spark, root)))
    write_parquet(delivery.rejected_lines(verdicts, classified=True), new_location(spark, "quarantine"))
    stamp = F.date_format(F.lit(landed_at).cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss")
    known = F.array(*[F.lit(field.name) for field in DUMP_SCHEMA.fields])
    records = delivery.distinct_accepted(verdicts).select(
        "line_no", "id",
        F.concat(F.regexp_replace("line", r"\}[ \t\r\n]*\z", ""), F.lit(',"timestamp":"'), stamp, F.lit('"}')).alias("record"),
        F.array_except(delivery.field_names("line"), known).alias("other_fields"))
    return write_parquet(records, new_location(spark, "whole_records"))


def index_delivery(spark: SparkSession, root: str, landed_at: dt.datetime | str = DEFAULT_LANDED_AT,
                   lake: str | None = None) -> DataFrame:
    """Land a delivery and build the document store, with vectors, from the whole lake.

    The lake is the landed records and the folder that the delivery is written
    to; with ``lake`` that folder also holds earlier deliveries, and landing one
    again adds nothing. A delivered paper gives way to a record landed later.
    The store is written with the model id of its vectors.
    """
    delivered = ingest_delivery(spark, root, landed_at, lake=lake)
    if lake is not None:
        delivered = spark.read.parquet(lake)
    columns = ("id", "abstract", "landed_at")
    landed = paper_records(spark, root).withColumn("landed_at", parse_landing_time(F.col("landed_at")))
    store = document_store(landed.select(*columns).unionByName(delivered.select(*columns))).select(
        "doc_id", "text", "sentences", "ingested_at",
        F.when(F.col("text").isNotNull(), F.lit(HASH_MODEL_ID)).alias("model_id"),
        hash_encode_sentences(F.col("sentences")).alias("embeddings"))
    return write_parquet(store, new_location(spark, "store")).drop("model_id")


def ingest(spark: SparkSession, dump: str, lake: str, landed_at: dt.datetime | str = DEFAULT_LANDED_AT,
           size: int = SHARD_SIZE, quarantine: str | None = None) -> DataFrame:
    """Land a JSON-lines dump from files into a JSON lake partitioned by shard.

    The same rules as ``ingest_delivery``: strict validation, a quarantine of
    rejected lines with reasons, byte-identical lines landed once, one landing
    time, shards by (id, line) order. The lake is append-only and a record
    already landed (same id and line digest) is skipped, so a rerun leaves
    the same lake. Returns the delivery's records read back from the lake.
    """
    verdicts = cut_lineage(delivery.classify_lines(read_json_lines(spark, dump).drop("source_file")))
    write_parquet(delivery.rejected_lines(verdicts, classified=True),
                  quarantine or new_location(spark, "quarantine"))
    landed = land_delivery(verdicts, landed_at, size, classified=True)
    landed = landed.withColumn("line_sha256", F.sha2("line", 256)).drop("line")
    land_raw(landed, lake, fmt="json", key=["id", "line_sha256"])
    schema = T.StructType([f for f in landed.schema.fields if f.name != "shard"])
    written = spark.read.schema(schema).json(lake)
    return written.join(landed.select("id", "line_sha256"), ["id", "line_sha256"], "left_semi")


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery line that cannot be landed, with its reason, written to a quarantine table."""
    rejected = delivery.rejected_lines(delivery_lines(spark, root))
    return write_parquet(rejected, new_location(spark, "quarantine"))


def delivery_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Classify each delivered paper as new, revised or unchanged against the lake."""
    updates = delivery.latest_line_per_id(delivery_lines(spark, root)).select("id", "line_no", "abstract")
    current = current_records(paper_records(spark, root), columns=("abstract",)).select(
        "id", F.col("abstract").alias("lake_abstract"), F.lit(True).alias("_landed"))
    joined = updates.join(current, "id", "left")
    change = (
        F.when(F.col("_landed").isNull(), F.lit("new"))
        .when(F.col("abstract").eqNullSafe(F.col("lake_abstract")), F.lit("same"))
        .otherwise(F.lit("revised"))
    )
    return joined.select("id", F.col("line_no").cast("long"), change.alias("change"))


def refresh_store_with_delivery(spark: SparkSession, root: str, model_id: str = DEFAULT_ENCODER) -> DataFrame:
    """Apply a delivery to the store by key, replacing delivered papers whole.

    Delivered papers lose their old vectors; the new store is written to a new
    location, never over the one being read.
    """
    store = document_store(paper_records(spark, root)).select("doc_id", "text", "sentences")
    runs = current_runs(spark, root, model_id).select("doc_id", "embeddings")
    target = store.join(runs, "doc_id", "left").withColumn("origin", F.lit("lake"))
    updates = delivery.latest_line_per_id(delivery_lines(spark, root)).select(
        F.col("id").alias("doc_id"),
        F.col("abstract").alias("text"),
        split_sentences(F.col("abstract")).alias("sentences"),
        F.lit(None).cast("array<array<float>>").alias("embeddings"),
        F.lit("delivery").alias("origin"),
    )
    merged = upsert_replace(target, updates, "doc_id")
    return write_parquet(merged, new_location(spark, "store"))
