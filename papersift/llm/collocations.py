"""Phrases whose words occur together far more often than apart, by best-first growth.

A phrase of count ``a`` that falls into a first part of count ``l`` and a rest
of count ``r`` scores ``a * n / (l * r)`` among ``n`` words; its lowest-scoring
cut counts. No part is rarer than the whole phrase, so a phrase that begins or
ends with a word of count ``f`` never scores above ``n / f``. The rarest words
therefore have the highest bounds. They form the frontier: only phrases that
begin or end with one of its words are grown and counted. When a language's
last wanted phrase scores above the bound of every word outside its frontier,
the language is settled; otherwise its frontier is widened.

Growth goes from frequent words to frequent pairs to longer phrases, since no
part of a frequent phrase is rare. What is frequent reaches the tasks as filters
of a bounded size. They may let a rare phrase pass, which only costs its count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papersift.llm.key_filter import key_filter
from papersift.llm.words import Words, mix, row_hashes, text_runs
from papersift.session import new_location, write_parquet

#: Share of a language's frequent words, by occurrences, in its first frontier; each next one is WIDER times as large.
FIRST_SHARE = 1 / 8
WIDER = 8

#: Phrase occurrences whose counts a task gathers before it hands them on.
GATHERED = 2_000_000

#: Bytes between phrases, and bytes that belong to words.
_BREAK = np.isin(np.arange(256), list(b".,;:!?\x0a\x0b\x0c\x0d"))
_WORD = ~_BREAK & ~np.isin(np.arange(256), list(b" \t"))


class WordRun:
    """The words of some texts of one language: a key for each, and the piece that it lies in."""

    def __init__(self, run, lang: str):
        self.words = Words(run, _WORD)
        seed = int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
        self.keys = mix(self.words.hashes() ^ np.uint64(seed))
        self.piece = np.cumsum(_BREAK[run.data])[self.words.starts] + self.words.text_of if len(self.words) else np.zeros(0, int)

    def phrases(self, firsts: np.ndarray, size: int) -> np.ndarray:
        """Keys of the phrases of ``size`` words from the words ``firsts`` on."""
        return row_hashes(self.keys[firsts[:, None] + np.arange(size)])

    def whole(self, size: int) -> np.ndarray:
        """Whether ``size`` words from each word on lie in one piece."""
        last = len(self.piece) - size + 1
        return self.piece[: max(last, 0)] == self.piece[size - 1 :]


def _runs_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, WordRun]]:
    for lang in pc.unique(batch["lang"]).to_pylist():
        for run in text_runs(batch["text"].filter(pc.equal(batch["lang"], lang))):
            yield lang, WordRun(run, lang)


def count_phrases(documents: DataFrame, chosen: Callable[[WordRun], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """``lang``, ``size``, ``key``, ``n``: how often each phrase occurs of those that ``chosen`` names.

    ``chosen`` gives, for a run of words, a phrase size and the words that such phrases begin with.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[tuple[str, int], list[np.ndarray]] = {}

        def counts() -> Iterator[pa.RecordBatch]:
            for (lang, size), keys in waiting.items():
                values, numbers = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang], pa.string()).take(pa.array(np.zeros(len(values), int))), pa.array(np.full(len(values), size, np.int32)),
                     pa.array(values.view(np.int64)), pa.array(numbers, pa.int64())], ["lang", "size", "key", "n"])
            waiting.clear()

        total = 0
        for batch in batches:
            for lang, run in _runs_by_language(batch):
                for size, firsts in chosen(run):
                    waiting.setdefault((lang, size), []).append(run.phrases(firsts, size))
                    total += len(firsts)
                if total >= GATHERED:
                    yield from counts()
                    total = 0
        yield from counts()

    found = documents.mapInArrow(counted, "lang string, size int, key long, n long")
    return found.groupBy("lang", "size", "key").agg(F.sum("n").alias("n"))


class Growth:
    """Which phrases to count, given filters of frequent words, of the frontier's, and of frequent pairs."""

    def __init__(self, frequent, frontier, pairs=None):
        self.frequent, self.frontier, self.pairs = frequent, frontier, pairs

    def firsts(self, run: WordRun, sizes: range) -> Iterator[tuple[int, np.ndarray]]:
        """For each size, the words that begin a phrase which may be frequent and has an end in the frontier."""
        if len(run.keys) < 2:
            return
        single = row_hashes(run.keys[:, None])
        edge, known = self.frontier.may_hold(single), self.frequent.may_hold(single)
        linked = known[:-1] & known[1:] & run.whole(2)
        if self.pairs is not None:  # pairs without a frontier word were not counted and may be frequent
            at = np.flatnonzero(linked & (edge[:-1] | edge[1:]))
            linked[at] = self.pairs.may_hold(run.phrases(at, 2))
        whole = linked
        for size in range(2, sizes.stop):
            if size > 2:
                whole = whole[:-1] & linked[size - 2 :]
            if size in sizes:
                yield size, np.flatnonzero(whole & (edge[: len(whole)] | edge[size - 1 :]))
            if len(whole) < 2:
                return


def describe_phrases(documents: DataFrame, shared_growth, shared_filter, longest: int) -> DataFrame:
    """``lang``, ``size``, ``key``, ``phrase``, ``lefts``, ``rights``, ``inner`` of each frequent phrase.

    The broadcast filter says which phrases may be frequent.
    ``lefts`` and ``rights`` are the keys of both parts at every cut; ``inner``
    says that the phrase begins and ends in the frontier.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        growth, frequent, seen = shared_growth.value, shared_filter.value, np.zeros(0, np.uint64)
        for batch in batches:
            for lang, run in _runs_by_language(batch):
                new = []
                for size, firsts in growth.firsts(run, range(2, longest + 1)):
                    keys = run.phrases(firsts, size)
                    likely = np.flatnonzero(frequent.may_hold(keys))
                    values, at = np.unique(keys[likely], return_index=True)
                    fresh = ~np.isin(values, seen, assume_unique=True)
                    values, firsts = values[fresh], firsts[likely[at[fresh]]]
                    if not len(values):
                        continue
                    new.append(values)
                    lefts = np.stack([run.phrases(firsts, k) for k in range(1, size)], axis=1)
                    rights = np.stack([run.phrases(firsts + k, size - k) for k in range(1, size)], axis=1)
                    ends = growth.frontier.may_hold(lefts[:, 0]) & growth.frontier.may_hold(rights[:, -1])
                    data = run.words.run.data
                    spans = zip(run.words.starts[firsts].tolist(), run.words.ends[firsts + size - 1].tolist())
                    # Bytes lower-case only A to Z.
                    texts = [b" ".join(data[low:high].tobytes().lower().split()) for low, high in spans]
                    offsets = pa.array(np.arange(len(values) + 1) * (size - 1), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(values), pa.string()), pa.array(np.full(len(values), size, np.int32)), pa.array(values.view(np.int64)),
                         pa.array(texts, pa.binary()).cast(pa.string()),
                         *(pa.ListArray.from_arrays(offsets, pa.array(side.ravel().view(np.int64))) for side in (lefts, rights)), pa.array(ends)],
                        ["lang", "size", "key", "phrase", "lefts", "rights", "inner"])
                if new:
                    seen = np.sort(np.concatenate([seen, *new]))

    return documents.mapInArrow(
        described, "lang string, size int, key long, phrase string, lefts array<long>, rights array<long>, inner boolean"
    ).dropDuplicates(["lang", "size", "key"])


def score_phrases(described: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score`` of phrases that no longer one stands for.

    A phrase gives way to a longer one of the same count that holds it. Such a
    phrase exists only if one with a single word more does.
    """
    counted = described.join(counts.withColumnRenamed("n", "a"), ["lang", "size", "key"])
    counted = write_parquet(counted, new_location(described.sparkSession, "phrases"))
    longer = counted.where("size > 2").select(
        "lang", "a", F.explode(F.array(F.element_at("lefts", -1), F.element_at("rights", 1))).alias("key")
    ).groupBy("lang", "key").agg(F.max("a").alias("longer"))
    kept = counted.where("inner").join(longer, ["lang", "key"], "left").where("longer IS NULL OR longer < a")
    cuts = kept.select("lang", "key", "phrase", "a", F.posexplode(F.arrays_zip("lefts", "rights")).alias("cut", "part"))
    part = lambda name, side: counts.select("lang", F.col("key").alias(side), F.col("n").alias(name))
    cuts = (
        cuts.select("lang", "key", "phrase", "a", "cut", "part.lefts", "part.rights")
        .join(part("l", "lefts"), ["lang", "lefts"]).join(part("r", "rights"), ["lang", "rights"]).join(totals, "lang")
    )
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.withColumn("above", whole("a") * whole("n") * 1000).withColumn("below", whole("l") * whole("r"))
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("lowest")
    return cuts.groupBy("lang", "key", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``documents`` has ``text`` and ``lang``; a null text is empty, a null
    language ``und``. A phrase has 2 to ``longest`` words, A to Z in lower case,
    with no punctuation or line break between them, and occurs ``least`` times
    or more. The score is a thousandfold and rounded down; ties go to the
    greater count, then to the phrase first in byte order. Languages without
    such a phrase have no row.
    """
    spark = documents.sparkSession
    save = lambda df, name: write_parquet(df, new_location(spark, name))
    share = lambda growth: spark.sparkContext.broadcast(growth)
    docs = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")

    every_word = lambda run: iter([(1, np.arange(len(run.keys)))])
    marked = count_phrases(docs, every_word).groupBy(
        "lang", F.when(F.col("n") >= least, F.col("key")).alias("key")).agg(F.sum("n").alias("n"))
    words = save(marked, "word_counts")  # the rare words of a language share one row
    totals = save(words.groupBy("lang").agg(F.sum("n").alias("n")), "language_sizes")
    words = words.where("key IS NOT NULL")
    frequent, share_of_words, settled = key_filter(words), FIRST_SHARE, []
    waiting, open_docs = words, docs
    while waiting.limit(1).count():
        # Words of one count enter the frontier together; the next greater count bounds all others.
        by_count = waiting.groupBy("lang", F.col("n").alias("count")).agg(F.sum("n").alias("occurrences"))
        up_to = Window.partitionBy("lang").orderBy("count")
        by_count = by_count.withColumn("before", F.sum("occurrences").over(up_to) - F.col("occurrences"))
        by_count = by_count.withColumn("all", F.sum("occurrences").over(Window.partitionBy("lang")))
        outside = by_count.where(F.col("before") > share_of_words * F.col("all")).groupBy("lang").agg(F.min("count").alias("next"))
        outside = save(totals.select("lang").join(outside, "lang", "left"), "frontiers")
        edge = key_filter(waiting.join(outside, "lang").where("next IS NULL OR n < next"))

        pair_growth = share(Growth(frequent, edge))
        pairs = save(count_phrases(open_docs, lambda run: pair_growth.value.firsts(run, range(2, 3))).where(F.col("n") >= least), "pair_counts")
        growth = share(Growth(frequent, edge, key_filter(pairs)))
        more = save(count_phrases(open_docs, lambda run: growth.value.firsts(run, range(3, longest + 1))).where(F.col("n") >= least), "phrase_counts")
        counts = pairs.union(more)
        likely = share(key_filter(counts))
        described = describe_phrases(open_docs, growth, likely, longest)
        counts = counts.union(words.select("lang", F.lit(1).alias("size"), "key", "n"))
        scored = save(score_phrases(described, counts, totals), "scored_phrases")

        bound = outside.join(totals, "lang").select("lang", F.expr("1000 * n div next").alias("bound"))
        above = scored.join(bound, "lang").groupBy("lang").agg(F.count_if(F.col("score") > F.col("bound")).alias("above"))
        state = save(
            waiting.select("lang").distinct().join(bound, "lang").join(above, "lang", "left")
            .select("lang", (F.col("bound").isNull() | (F.coalesce("above", F.lit(0)) >= top)).alias("settled")), "settled_languages")
        settled.append(scored.join(state.where("settled").select("lang"), "lang", "left_semi"))
        waiting, open_docs = (x.join(state.where("NOT settled").select("lang"), "lang", "left_semi") for x in (waiting, docs))
        share_of_words *= WIDER

    if not settled:
        return spark.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    found = settled[0]
    for part in settled[1:]:
        found = found.union(part)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
