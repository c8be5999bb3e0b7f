"""Plan shapes: text and cosine stay in the JVM; corpus rows never meet in one partition."""

from __future__ import annotations
from papersift.plans import lake_jobs, store_jobs


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_sentence_splitting_runs_without_python(spark, sf001, capsys):
    plan = plan_of(lake_jobs.split_abstracts(spark, sf001), capsys)
    assert "EvalPython" not in plan and "Pandas" not in plan


def test_cosine_runs_without_python(spark, sf001, capsys):
    plan = plan_of(store_jobs.judged_pair_scores(spark, sf001), capsys)
    assert "EvalPython" not in plan and "Pandas" not in plan


def test_current_records_pre_aggregate_and_never_use_one_partition(spark, sf001, capsys):
    plan = plan_of(lake_jobs.current_papers(spark, sf001), capsys)
    assert "SinglePartition" not in plan
    assert "partial_max" in plan


def test_source_filter_is_pushed_to_the_scan(spark, tmp_path, capsys):
    from papersift.operators.corpus import filter_by_source

    path = str(tmp_path / "store")
    spark.createDataFrame([("a", "t", "s1"), ("b", "u", "s2")], "doc_id string, text string, source string") \
        .write.parquet(path)
    df = filter_by_source(spark.read.parquet(path), "s2").select("doc_id")
    plan = plan_of(df, capsys)
    assert "EqualTo(source,s2)" in plan
    assert [r.doc_id for r in df.collect()] == ["b"]
