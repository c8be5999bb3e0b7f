"""Spelling variants equal a comparison of all words; the index finds every word one edit away."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from papersift.llm.fm_index import BidirectionalIndex, one_edit_away
from papersift.llm.spelling import follow_forms, spelling_variants


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("letters,seed", [("ab", 1), ("abé", 2), ("abcdefgh", 3)])
def test_the_two_searches_find_each_pair_one_edit_apart(letters, seed):
    rng = random.Random(seed)
    words = sorted({"".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(90)})
    asked = [*words[::2], "zzzz", "abab"]
    index = BidirectionalIndex(pa.array(words), pa.array(asked))
    found = [(asked[i], words[j]) for front in (True, False)
             for own, near in one_edit_away(index, pa.array(asked), front) for i, j in zip(own.tolist(), near.tolist())]
    assert set(found) == {(a, b) for a in asked for b in words if one_edit_apart(a, b)}


def brute_force(texts, shortest, least):
    lower = lambda word: re.sub("[A-Z]", lambda m: m[0].lower(), word)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    forms, out = {}, []
    for word, n in counts.items():
        near = [w for w in counts if one_edit_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (best if best and counts[best] >= 2 * n else None, len(near))
    for word, n in counts.items():
        root, (form, n_near) = word, forms[word]
        while forms[root][0]:
            root = forms[root][0]
        out.append((word, form, root, n, n_near, counts[form] if form else None))
    return sorted(out)


@pytest.mark.parametrize("block", [40_000, 30])
def test_variants_equal_a_comparison_of_all_words(spark, block):
    rng = random.Random(5)
    pool = ["".join(rng.choices("abdé", k=rng.randint(3, 9))) for _ in range(150)] + ["x" * 3000, "x" * 2999, "Ünder", "ünder", "under"]
    texts = [" ".join(rng.choices(pool, [1 / (i + 1) for i in range(len(pool))], k=rng.randint(0, 90))) for _ in range(120)]
    texts += [None, "", "1 2 .", "abcde×fghij÷klmno" , "UNDER,under-Under'under", *["x" * 3000 + " " + "x" * 2999] * 3, *texts[:5]]
    docs = spark.createDataFrame([(text, 1, "w") for text in texts], "text string, n int, word string").repartition(3)
    assert sorted(map(tuple, spelling_variants(docs, 5, 3, block=block).collect()), key=str) == sorted(brute_force(texts, 5, 3), key=str)


def test_long_chains_of_forms_lead_to_the_last(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(11)], "word string, form string")
    assert {r.root for r in follow_forms(chain).collect()} == {"w11"}


def test_empty_tables(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
