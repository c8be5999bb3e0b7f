"""Laws the jobs promise: counts, idempotence, gap-free numbering, recall floors."""

from __future__ import annotations

from pyspark.sql import functions as F

from papersift.operators.numbering import shard_label, with_ordinal
from papersift.operators.upsert import upsert_merge
from papersift.plans import delivery_jobs, lake_jobs, store_jobs
from papersift.sources import delivery


def test_shard_labels(spark):
    df = spark.createDataFrame([(0,), (9_999,), (10_000,), (99_999,)], "n long")
    assert [r.s for r in df.select(shard_label(F.col("n")).alias("s")).collect()] == ["10k", "10k", "20k", "100k"]
    assert [r.s for r in df.select(shard_label(F.col("n"), 2_500).alias("s")).collect()] == [
        "2500", "10000", "12500", "100000"]


def test_ordinals_are_gap_free_and_independent_of_partitioning(spark):
    ids = spark.createDataFrame([(f"{i:05d}",) for i in range(0, 5000, 3)], "id string")
    for parts in (1, 3, 17):
        got = with_ordinal(ids.repartition(parts), ["id"], partitions=parts).collect()
        got = sorted((r.ordinal, r.id) for r in got)
        assert [o for o, _ in got] == list(range(len(got)))
        assert [i for _, i in got] == sorted(i for _, i in got)


def test_assign_shards_counts_each_id_once(spark, odd):
    shards = lake_jobs.assign_shards(spark, odd).collect()
    distinct = spark.read.parquet(f"{odd}/paper_records.parquet").select("id").distinct().count()
    assert len(shards) == distinct == len({r.id for r in shards})
    assert sorted(r.ordinal for r in shards) == list(range(distinct))


def test_refresh_store_counts_and_idempotence(spark, odd):
    store = delivery_jobs.refresh_store_with_delivery(spark, odd)
    target = lake_jobs.document_store(spark.read.parquet(f"{odd}/paper_records.parquet"))
    updates = delivery.latest_line_per_id(spark.read.parquet(f"{odd}/delivery_lines.parquet"))
    target_ids = {r.doc_id for r in target.select("doc_id").collect()}
    update_ids = {r.id for r in updates.select("id").collect()}
    assert store.count() == len(target_ids | update_ids)
    delivered = store.where("origin = 'delivery'")
    assert delivered.where("embeddings is not null").count() == 0
    assert {r.doc_id for r in delivered.collect()} == update_ids


def test_merge_twice_equals_merge_once(spark, odd):
    once = store_jobs.merged_store(spark, odd)
    twice = upsert_merge(once, store_jobs.vector_updates(spark, odd, "enc-mini-16"), "doc_id")
    a = sorted(tuple(str(x) for x in r) for r in once.collect())
    b = sorted(tuple(str(x) for x in r) for r in twice.collect())
    assert a == b


def test_second_encoder_leaves_first_untouched(spark, odd):
    first = {r.doc_id: (r.text, r.embeddings) for r in store_jobs.merged_store(spark, odd).collect()}
    both = store_jobs.add_second_encoder_vectors(spark, odd).collect()
    for r in both:
        if r.doc_id in first:
            assert (r.text, r.embeddings) == first[r.doc_id]
        assert r.alt_model_id in (None, "enc-small-8")


def test_backlog_reasons_are_known(spark, odd):
    backlog = store_jobs.embedding_backlog(spark, odd)
    reasons = {r.reason for r in backlog.collect()}
    assert reasons <= {"missing", "stale", "mismatch"}


def test_incremental_preprocessing_reaches_the_full_store(spark, odd):
    since = "2024-06-15T00:00:00"
    updates = lake_jobs.preprocess_new_landings(spark, odd, since=since)
    records = spark.read.parquet(f"{odd}/paper_records.parquet")
    from papersift.functions.timestamps import parse_landing_time
    from papersift.operators.upsert import upsert_replace
    before = lake_jobs.document_store(records.where(~(parse_landing_time(F.col("landed_at")) > F.lit(since).cast("timestamp_ntz"))))
    merged = upsert_replace(before, updates, "doc_id")
    full = lake_jobs.document_store(records)
    key = lambda df: sorted(tuple(str(x) for x in r) for r in df.collect())
    assert key(merged) == key(full)
    everything = lake_jobs.preprocess_new_landings(spark, odd, since="1900-01-01T00:00:00")
    assert key(everything) == key(full)


def test_ingest_into_a_named_lake_is_repeatable(spark, odd, tmp_path):
    lake = str(tmp_path / "lake")
    first = sorted(tuple(str(x) for x in r) for r in delivery_jobs.ingest_delivery(spark, odd, lake=lake).collect())
    again = sorted(tuple(str(x) for x in r) for r in delivery_jobs.ingest_delivery(spark, odd, lake=lake).collect())
    assert first == again
    assert spark.read.parquet(lake).count() == len(first)


def test_hashed_embedding_of_one_shard_leaves_others_unembedded(spark, odd):
    every = {r.doc_id: r.embeddings for r in store_jobs.embed_store_hashed(spark, odd).collect()}
    first = {r.doc_id: r.embeddings for r in store_jobs.embed_store_hashed(spark, odd, shard="10k").collect()}
    assert first == every
    assert store_jobs.embed_store_hashed(spark, odd, shard="20k").count() == 0
