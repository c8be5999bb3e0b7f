"""File sources and sinks: a dump read from files lands like the table of lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from papersift.operators.corpus import filter_by_source, get_document, project_documents
from papersift.plans import delivery_jobs
from papersift.sources.lake import read_json_corpus, source_folder, tag_source


def _write_dump(spark, odd, folder) -> str:
    lines = spark.read.parquet(f"{odd}/delivery_lines.parquet").orderBy("line_no")
    rows = [r.line for r in lines.collect()]
    path = folder / "dump.json"
    path.write_text("\n".join(rows) + "\n", encoding="utf-8")
    return str(path)


def test_dump_files_land_like_the_table(spark, odd, tmp_path):
    dump = _write_dump(spark, odd, tmp_path)
    lake = str(tmp_path / "lake")
    got = delivery_jobs.ingest(spark, dump, lake)
    want = delivery_jobs.ingest_delivery(spark, odd)
    cols = ["id", "title", "abstract", "update_date", "landed_at", "shard"]
    key = lambda df: sorted(tuple(str(x) for x in r) for r in df.select(*cols).collect())
    assert key(got) == key(want)
    again = delivery_jobs.ingest(spark, dump, lake)
    assert key(again) == key(want)


def test_read_json_corpus_splits_records_and_rejects(spark, odd, tmp_path):
    dump = _write_dump(spark, odd, tmp_path)
    records, rejects = read_json_corpus(spark, dump)
    total = spark.read.text(dump).count()
    assert records.count() + rejects.count() == total
    assert rejects.where(F.col("reason").isNull()).count() == 0


def test_source_tagging_keeps_uri_scheme(spark):
    df = spark.createDataFrame([("s3a://papers/10k/0704.0001.json",)], "p string")
    assert df.select(source_folder(F.col("p")).alias("s")).first().s == "s3a://papers/10k"
    tagged = tag_source(spark.createDataFrame([(1,)], "x int"), "s3a://papers/10k/")
    assert tagged.first().source == "s3a://papers/10k"


def test_projection_filter_and_lookup(spark):
    df = spark.createDataFrame([("a", "ta", "s1", "c"), ("b", "tb", "s2", "c")],
                               "id string, abstract string, source string, categories string")
    docs = project_documents(df, keep=["source"])
    assert docs.columns == ["doc_id", "text", "source"]
    assert [r.doc_id for r in filter_by_source(docs, "s2").collect()] == ["b"]
    assert filter_by_source(docs, None).count() == 2
    assert [tuple(r) for r in get_document(docs, "a").collect()] == [("a", "ta")]
    assert get_document(docs, "zz").count() == 0


def test_read_store_and_landing_stamp(spark, tmp_path):
    import datetime as dt

    from papersift.functions.timestamps import parse_landing_time, stamp_ingest_time
    from papersift.sources.tables import read_store

    path = str(tmp_path / "store")
    spark.createDataFrame([("a", 1)], "doc_id string, n int").write.parquet(path)
    store = read_store(spark, path)
    assert [tuple(r) for r in store.collect()] == [("a", 1)]
    stamped = stamp_ingest_time(store, "2024-06-04T19:38:02.486611").first().landed_at
    assert stamped == dt.datetime(2024, 6, 4, 19, 38, 2, 486611)
    assert stamp_ingest_time(store).first().landed_at is not None
    # Made-up stamps: with and without fraction, and two that must not parse.
    texts = spark.createDataFrame([("2024-06-04T19:38:02",), ("2024-06-04 19:38:02",), ("2024-02-30T00:00:00",)],
                                  "t string")
    got = [r.ts for r in texts.select(parse_landing_time(F.col("t")).alias("ts")).collect()]
    assert got == [dt.datetime(2024, 6, 4, 19, 38, 2), None, None]
