"""Scheduled indexing: a store that grows run by run and encodes only what changed.

The store is a series of folders, one for each finished run, listed in its
manifest. A run writes the papers that it changed and nothing else; a paper's
current row is the one of its latest run. What a run covers follows from the
manifest: it starts where the last recorded run ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.functions.hashing import HASH_MODEL_ID, hash_encode_sentences
from papersift.functions.text import split_sentences
from papersift.functions.timestamps import parse_landing_time
from papersift.operators.current import current_records
from papersift.plans.common import paper_records
from papersift.session import new_location
from papersift.sources.manifest import add_run, current_rows, finished_runs

def index_next_month(spark: SparkSession, records: DataFrame, store: str) -> bool:
    """Index the first calendar month with landings that the store does not cover yet; False if there is none.

    ``records`` are landed records (``id``, ``abstract``, ``landed_at``). Those
    whose landing time cannot be read belong to the first run. A paper is
    encoded if it is new or its current abstract differs from the stored one.
    """
    runs = finished_runs(spark, store)
    since = runs[-1].landed_before if runs else None
    if runs and runs[-1].model_id != HASH_MODEL_ID:
        raise ValueError(f"the store holds vectors of {runs[-1].model_id!r}")
    landed = records.select("id", "abstract", "landed_at", parse_landing_time(F.col("landed_at")).alias("_at"))
    if since is not None:
        landed = landed.where(F.col("_at") >= F.lit(since))
    month = landed.agg(F.count("*").alias("rows"), F.date_trunc("month", F.min("_at")).cast("timestamp_ntz").alias("start")).select(
        "rows", "start", (F.col("start") + F.expr("interval 1 month")).alias("end")).first()
    if not month.rows:
        return False
    due = landed if month.end is None else landed.where(F.col("_at").isNull() | (F.col("_at") < F.lit(month.end)))

    current = current_records(due, columns=("abstract",)).select(F.col("id").alias("doc_id"), F.col("abstract").alias("text"))
    if runs:
        known = current_rows(spark, store, ("doc_id", "text")).select("doc_id", F.col("text").alias("_text"), F.lit(True).alias("_known"))
        current = current.join(known, "doc_id", "left").where(
            F.col("_known").isNull() | ~F.col("text").eqNullSafe(F.col("_text"))).select("doc_id", "text")
    label = F.lit(month.start.strftime("%Y-%m") if month.start else None).cast("string")
    rows = current.select(
        "doc_id", "text", hash_encode_sentences(split_sentences(F.col("text"))).alias("embeddings"),
        F.when(F.col("text").isNotNull(), label).alias("embedded_in"))
    # Without any readable landing time, all there is has been covered once this run is recorded.
    add_run(spark, store, rows, month.end or dt.datetime(1, 1, 1), HASH_MODEL_ID)
    return True


def scheduled_index_runs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the monthly indexing until the store covers the whole lake.

    With ``store``, the folder of an existing store, only months that it lacks
    are indexed, so calling this again after a stop, or each month, goes on
    where the last finished run ended. Returns ``doc_id``, ``text``,
    ``embeddings`` and ``embedded_in``, the month whose run made the vectors.
    """
    store = store or new_location(spark, "index")
    while index_next_month(spark, paper_records(spark, root), store):
        pass
    if not finished_runs(spark, store):
        return spark.createDataFrame([], "doc_id string, text string, embeddings array<array<double>>, embedded_in string")
    return current_rows(spark, store)
