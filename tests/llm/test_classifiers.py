"""Learned operators on rows that they have not seen, and URL rules and preference pairs."""

import numpy as np
from pyspark.sql import functions as F

from papersift.llm.language_id import fit_languages, identify_languages
from papersift.llm.preference_format import format_preferences
from papersift.llm.toxicity import drop_toxic, fit_toxicity, maximal_segments, score_toxicity
from papersift.llm.url_filter import judge_urls
from tests.llm.conftest import made_up_text


def test_maximal_segments_equal_their_definition():
    rng = np.random.default_rng(3)

    def divide(scores, low, high):
        """The best segment first, then those left and right of it."""
        best = max(((scores[i:j].sum(), i, j) for i in range(low, high) for j in range(i + 1, high + 1)), default=(0, 0, 0), key=lambda x: (round(x[0], 9), -(x[2] - x[1])))
        if best[0] <= 1e-9:
            return []
        return divide(scores, low, best[1]) + [(best[1], best[2], best[0])] + divide(scores, best[2], high)

    for _ in range(60):
        scores = rng.normal(-0.3, 1, 14)
        found, expected = maximal_segments(scores), divide(scores, 0, 14)
        assert [s[:2] for s in found] == [s[:2] for s in expected]
        assert np.allclose([s[2] for s in found], [s[2] for s in expected])


def test_toxicity_is_found_in_unseen_texts_and_forms(spark, odd_texts):
    # "grumf" stands for an insult; its endings differ from text to text.
    bad = lambda i: " ".join(["Grumf" + made_up_text(i, 1).lower().strip(",") if k == i % 20 else w for k, w in enumerate(made_up_text(i, 60).split())])
    rows = [(i, bad(i) if i % 4 == 0 else made_up_text(i, 60)) for i in range(800)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = documents.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    labels = labels.union(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int"))
    model = fit_toxicity(documents, labels)
    unseen = score_toxicity(documents.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in unseen]) > 0.95
    kept = drop_toxic(documents, model)
    assert kept.columns == documents.columns and 580 < kept.count() < 620
    odd = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in score_toxicity(odd, model).collect())
    untaught = fit_toxicity(documents, labels.limit(0))
    assert score_toxicity(documents, untaught).where("score >= 0.5").count() == 0
    assert score_toxicity(documents.limit(0), model).count() == 0


def test_languages_of_unseen_texts(spark, odd_texts):
    tongues = {"one": "abc", "two": "déf", "three": "ghiß"}
    def text(lang, i):
        rng = np.random.default_rng(i)
        return " ".join("".join(rng.choice(list(tongues[lang] + "xyz"), 4)) for _ in range(30))
    rows = [(i, text(lang, i), lang) for i in range(900) for lang in [list(tongues)[i % 3]]] + [(None, None, "one"), (5, "x", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(documents.where("doc_id < 600"), sample=100)
    unseen = identify_languages(documents.where("doc_id >= 600"), model).collect()
    assert np.mean([r.lang == list(tongues)[r.doc_id % 3] for r in unseen]) > 0.97
    odd = identify_languages(spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string"), model).collect()
    assert {r.doc_id for r in odd if r.lang == "und"} == {0, 1, 2, 9, 12}
    assert all(0 <= r.score <= 1 for r in odd)
    nothing = fit_languages(documents.limit(0))
    assert {r.lang for r in identify_languages(documents, nothing).collect()} == {"und"}


def test_url_rules(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block", "a.com/": "allow", "com/de/ok": "allow"}
    urls = {
        "http://X.Example.ORG/es/1?q=/de/": ("x.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://b.com/de/#x": ("b.com", "/de/", "com/de/", "block"),
        "http://a.com/de/okay": ("a.com", "/de/okay", "com/de/ok", "allow"),
        "http://a.com?x=://b": ("a.com", "", None, "allow"),
        "org/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"), "http:///org/": ("", "/org/", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("keys", F.lit(1))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))
    assert judge_urls(pages, {}).where("verdict = 'allow' AND rule IS NULL").count() == len(urls)
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_many_url_rules_are_never_mistaken(spark):
    pages = spark.range(20_000).selectExpr("id AS page_id", "concat('http://h', id, '.net/p') AS url")
    rules = {f"h{i}.net/": "block" for i in range(0, 20_000, 40)}
    found = judge_urls(pages, rules).where("verdict = 'block'").collect()
    assert {r.page_id for r in found} == set(range(0, 20_000, 40))


def test_preferences_share_a_prompt_and_mask_what_is_not_the_assistants(spark):
    # Turns are made up for the test.
    turns = [
        (1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "hello"), (1, "chosen", 2, "user", "more?"), (1, "chosen", 3, "assistant", "yes"),
        (1, "rejected", 3, "assistant", "no"), (1, "rejected", 2, "user", "more?"), (1, "rejected", 1, "assistant", "hello"), (1, "rejected", 0, "user", "hi"),
        (2, "chosen", 0, "user", None), (2, "rejected", 0, "user", None), (2, "rejected", 1, "assistant", "x"),
        (3, "chosen", 0, None, "a"), (None, "rejected", None, "user", "b"),
    ]
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string"), end="#").collect()}
    assert found[1].prompt == "<|user|>\nhi#<|assistant|>\nhello#<|user|>\nmore?#" and found[1].usable
    assert [tuple(s) for s in found[1].chosen] == [("<|assistant|>\n", False), ("yes#", True)]
    assert [tuple(s) for s in found[1].rejected] == [("<|assistant|>\n", False), ("no#", True)]
    assert found[2].prompt_turns == 1 and found[2].chosen == [] and not found[2].usable
    assert len(found) == 4
