"""Operators against plain versions over the made-up corpus."""

import collections
import hashlib
import re

import pytest
from pyspark.sql import functions as F
from papersift.llm.components import connected_components
from papersift.llm.decontamination import drop_leaks, find_leaks
from papersift.llm.exact_dedup import deduplicate
from papersift.llm import jaccard_join
from papersift.llm.jaccard_join import drop_near_copies, jaccard_groups
from papersift.llm.mixing import mix_sources, plan_mix, split_quotas, taken_words, targets
from papersift.llm.passage_dedup import repeated_passages
from papersift.session import new_location
from tests.llm.conftest import made_up_text


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


class Groups:
    """Smallest member of each group of joined ids."""

    def __init__(self, ids):
        self.parent = {i: i for i in ids}

    def find(self, i):
        while self.parent[i] != i:
            i = self.parent[i]
        return i

    def join(self, a, b):
        a, b = sorted((self.find(a), self.find(b)))
        self.parent[b] = a


@pytest.mark.parametrize("task_edges", [1000, 20])
def test_components_of_a_path_a_star_and_a_loop(spark, task_edges):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200), (200, 201)]
    groups = Groups({i for edge in edges for i in edge})
    for a, b in edges:
        groups.join(a, b)
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long"), task_edges).collect()}
    assert found == {i: groups.find(i) for i in groups.parent}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("percent", [90, 80])
def test_jaccard_groups_equal_all_pairs(documents, corpus, percent):
    sets, groups = {}, Groups([i for i, _ in corpus])
    for i, text in corpus:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                groups.join(a, b)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(documents, percent=percent).collect()}
    assert found == {i: (len(sets[i]), groups.find(i)) for i in sets}
    kept = drop_near_copies(documents, percent=percent)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if groups.find(i) == i}


def test_texts_that_may_be_linked_are_not_paired_one_by_one(spark, monkeypatch):
    import numpy as np

    counts = jaccard_join.packed_counts(np.full(jaccard_join.GROUPS, 2))
    rows = [(key, i, 128, counts) for key in range(5) for i in range(key, 120)]
    members = spark.createDataFrame(rows, "key long, doc_id long, n_shingles long, counts binary")
    found = {(r.a, r.b) for r in jaccard_join.propose(members, 80).collect()}
    assert {max(pair) for pair in found} == set(range(1, 120)) and len(found) <= 5 * 119
    # Families that are dealt into blocks give the same groups.
    words = made_up_text(90, 120).split()
    texts = [(i, " ".join(words[:i] + ["edited"] * (i % 4) + words[i:])) for i in range(60)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    whole = sorted(tuple(r) for r in jaccard_groups(documents).collect())
    monkeypatch.setattr(jaccard_join, "FAMILY_SHINGLES", 1000)
    assert sorted(tuple(r) for r in jaccard_groups(documents).collect()) == whole


def test_jaccard_groups_of_no_rows_and_of_rows_without_an_id(spark):
    assert jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, None)], "doc_id long, text string")
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_groups(rows).collect()]
    assert sorted(found, key=str) == sorted([(None, 1, 4), (4, 1, 4), (4, 1, 4), (None, 0, None)], key=str)


def test_leaks_equal_a_search_for_every_window(spark, documents, corpus):
    items = [(1, made_up_text(3, 60)), (2, " ".join(made_up_text(9, 140).split()[70:95])), (10, "22"), (3, None), (4, "never seen words"), (5, made_up_text(3, 60)), (6, "same same")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern, windows = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", collections.defaultdict(set)
    for item, text in items:
        words = re.findall(pattern, _lower(text))
        for k in range(max(len(words) - 9, min(len(words), 1))):
            windows[tuple(words[k : k + 10])].add(item)
    expected = {}
    for i, text in corpus:
        words, hit, found = re.findall(pattern, _lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    found |= own
                    hit |= set(range(k, k + size))
        expected[i] = (len(words), len(hit), sorted(found))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_leaks(documents, benchmark).collect()} == expected
    kept = drop_leaks(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in expected if not expected[i][1]}
    assert drop_leaks(documents, benchmark.limit(0)).count() == documents.count()
    assert find_leaks(documents.limit(0), benchmark).count() == 0


def test_exact_copies_keep_the_longest_and_an_index_remembers(spark, documents, corpus):
    path, groups = new_location(spark, "digest_index"), collections.defaultdict(list)
    for i, text in corpus:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in deduplicate(documents, path).collect()}
    assert found == {
        i: (min(rows)[1], len(rows), i == min(rows)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, rows in groups.items() for _, i in rows
    }
    later = spark.createDataFrame([(900, made_up_text(4, 82)), (901, "new here"), (902, "newhere"), (903, None)], "doc_id long, text string")
    again = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(later, path).collect()}
    empty = min(groups[""])[1]
    assert again == {900: (4, False), 901: (901, True), 902: (901, False), 903: (empty, False)}
    assert deduplicate(later.limit(0), new_location(spark, "digest_index")).count() == 0


def test_targets_reshare_what_full_sources_cannot_take():
    assert targets([100, 100, 1000], [5, 2, 1], 1800, 2.0).tolist() == [200, 200, 1400]
    assert targets([1000, 1000, 1000], [5, 2, 1], 800, 2.0).tolist() == [500, 200, 100]
    assert targets([], [], 0, 2.0).tolist() == []


def test_quotas_are_dealt_whole():
    import numpy as np

    quotas = np.array([17, 0, 400, 3])
    dealt = split_quotas(quotas, 7, np.random.default_rng(1))
    assert (dealt.sum(axis=0) == quotas).all() and (dealt >= 0).all()
    assert dealt.sum(axis=1).max() - dealt.sum(axis=1).min() <= 2


def test_mix_takes_what_it_reports(spark):
    rows = [(i, made_up_text(i, 5 + i % 7), None if i % 5 == 0 else f"s{i % 5}") for i in range(600)] + [(1000, None, "s1"), (1001, "", "s9")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {r.doc_id: r for r in taken_words(plan_mix(documents)).collect()}
    assert len(taken) == len(rows)
    words, wanted = collections.Counter(), {}
    for i, _, source in rows:
        assert taken[i].taken in (0, taken[i].size, 2 * taken[i].size)
        words[source] += taken[i].taken
        wanted[source] = taken[i].target
    assert all(abs(words[s] - wanted[s]) <= 12 for s in wanted)
    mixed = mix_sources(documents)
    assert mixed.columns == documents.columns
    counts = collections.Counter(r.doc_id for r in mixed.collect())
    assert all(counts[i] * taken[i].size == taken[i].taken for i in taken)
    twice = documents.union(documents.where("doc_id % 3 = 0"))
    mix = plan_mix(twice)
    rows = mix_sources(twice, mix=mix)
    assert sorted(taken_words(mix, rows).collect()) == sorted(taken_words(mix).collect())
    assert taken_words(mix, rows.limit(0)).agg(F.sum("taken")).first()[0] == 0
    assert mix_sources(documents.limit(0)).count() == 0


def test_passages_copied_into_other_texts_are_found(spark):
    passages = [made_up_text(500 + i, 55) for i in range(6)]
    rows = [(i, made_up_text(i, 80) + " " + passages[i % 6] + " " + made_up_text(100 + i, 40)) for i in range(18)]
    rows += [(100 + i, made_up_text(900 + i, 200)) for i in range(10)] + [(200, None), (201, ""), (202, "same " * 500), (203, "same " * 500)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {*range(18), 202, 203}
    assert [(r.start, r.stop, r.removed, r.keep_id) for r in found if r.doc_id == 203] == [(0, 500, True, 202)]
    found = [r for r in found if r.doc_id < 200]
    assert all(r.keep_id == r.doc_id % 6 and r.removed == (r.doc_id >= 6) for r in found)
    assert all(80 <= r.start < r.stop <= 135 for r in found)
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_with_one_changed_word_are_found_whole(spark):
    rows, expected = [], {}
    for i, (size, at) in enumerate([(51, 25), (55, 12), (60, 30), (70, 35), (70, 60)]):
        passage = made_up_text(600 + i, size).split()
        edited = passage[:at] + ["edited"] + passage[at + 1 :]
        for doc_id, words in ((i, passage), (100 + i, edited)):
            rows.append((doc_id, " ".join([made_up_text(700 + doc_id, 40), *words, made_up_text(900 + doc_id, 40)])))
            expected[doc_id] = (40, 40 + size, doc_id >= 100, i)
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.start, r.stop, r.removed, r.keep_id) for r in found} == expected


def test_passages_meet_although_an_earlier_text_shares_a_phrase(spark):
    phrase = made_up_text(40, 19)
    rows = [(i, f"{made_up_text(300 + i, 40)} {phrase} x{i // 2} {made_up_text(500 + i, 40)}") for i in range(40)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.stop, r.removed, r.keep_id) for r in found} == {(i, 40, 60, i % 2 == 1, i - i % 2) for i in range(40)}


def test_exact_copies_are_found_to_their_ends(spark):
    rows = []
    for i in range(60):
        passage = made_up_text(2000 + i, 20 + i % 36)
        rows += [(doc_id, f"{made_up_text(3000 + doc_id, 29)} {doc_id} {passage} {doc_id} {made_up_text(5000 + doc_id, 30)}") for doc_id in (i, 100 + i)]
    rows += [(200, "one two three " * 100), (201, "one two three " * 100)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.stop) for r in found if r.doc_id < 200} == {(i + j, 30, 50 + i % 36) for i in range(60) for j in (0, 100)}
    assert [(r.start, r.stop, r.removed, r.keep_id) for r in found if r.doc_id == 201] == [(0, 300, True, 200)]


def test_a_passage_is_found_after_its_pieces(spark):
    words = made_up_text(41, 20).split()
    source = " ".join(["a1", *words[:12], "b1", made_up_text(42, 30), "c1", *words[8:], "d1", made_up_text(43, 30), "e1", *words, "f1"])
    rows = [(1, source), (2, " ".join([made_up_text(44, 30), "g1", *words, "h1"]))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 2").collect()
    assert [(r.start, r.stop, r.removed, r.keep_id) for r in found] == [(31, 51, True, 1)]


def test_repeats_inside_one_document_leave_the_first(spark):
    passage = made_up_text(50, 100)
    text = " ".join(f"{i} {made_up_text(60 + i, 28)} {i} {passage}" for i in range(50))
    found = repeated_passages(spark.createDataFrame([(7, text)], "doc_id long, text string")).collect()
    assert {(r.start, r.stop, r.removed, r.keep_id) for r in found} == {(130 * i + 30, 130 * i + 130, i > 0, 7) for i in range(50)}


def test_edited_copies_of_a_passage_are_one(spark):
    base = made_up_text(77, 400).split()
    edited = [w if i != 200 else "edited" for i, w in enumerate(base)]
    found = repeated_passages(spark.createDataFrame([(1, " ".join(base)), (2, " ".join(edited))], "doc_id long, text string"))
    assert found.where("removed").agg(F.sum(F.col("stop") - F.col("start"))).first()[0] > 340
