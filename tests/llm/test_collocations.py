"""Collocations equal a count of all phrases, whatever the frontier, and their filter forgets no key."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from papersift.llm import collocations as module
from papersift.llm.collocations import collocations
from papersift.llm.key_filter import key_filter


def brute_force(rows, longest, least, top):
    """All phrases of all texts, counted in dictionaries."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        scored = []
        for p, a in frequent.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and b >= a and inside(q) for q, b in frequent.items()):
                continue
            cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Invented words of very different frequency, fixed phrases among them, and odd texts."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "x-y"]
    weights = [1 / (i + 1) for i in range(len(words))]
    out = [(None, None), ("en", None), ("en", ""), ("xx", "once only"), (None, "a a a a a a a"), ("en", "a " * 3000), ("en", "\t ,, .\n")]
    for i in range(150):
        text = rng.choices(words, weights, k=rng.randint(1, 60))
        for phrase in ("rare Fixed phrase of five", "rare fixed\tphrase", "w1 w2 then", "tied pair", "pair tied"):
            if rng.random() < 0.3:
                text.insert(rng.randrange(len(text)), phrase)
        marks = [" ", " ", " ", "  ", ", ", ".\n"]
        out.append((rng.choice(["en", "en", "de", None]), "".join(w + rng.choice(marks) for w in text)))
    return out + out[20:40]


@pytest.mark.parametrize("first_share,top", [(1 / 8, 5), (1 / 1000, 12), (1, 2000), (1 / 8, 2000)])
def test_every_frontier_gives_what_counting_all_phrases_gives(spark, rows, monkeypatch, first_share, top):
    monkeypatch.setattr(module, "FIRST_SHARE", first_share)
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, n int, key int").repartition(3)
    found = sorted(map(tuple, collocations(docs, least=5, top=top).collect()))
    assert found == brute_force(rows, 5, 5, top)


def test_tables_without_frequent_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert collocations(spark.createDataFrame([("en", "a b c")], "lang string, text string")).collect() == []


def test_a_filter_holds_all_its_keys_and_few_others(spark):
    keys = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 40_000)
    held = key_filter(spark.createDataFrame([(int(k),) for k in keys[:20_000]], "key long"))
    assert held.may_hold(keys[:20_000].view(np.uint64)).all()
    assert held.may_hold(keys[20_000:].view(np.uint64)).mean() < 0.1
