"""Toxic passages by maximum-scoring segments.

Each word carries the log-odds of coming from a toxic rather than a clean
text, learned with Dirichlet priors: a word's counts are smoothed towards the
share of its beginning (its first bytes), which is smoothed towards that of a
shorter beginning, so unseen forms of an insult still count. Ordinary words
score slightly below zero. One linear scan then finds all maximal segments of
positive total (Ruzzo and Tompa, 1999).

The segments of clean texts have an exponential upper tail, the extreme-value
law of such scans (Karlin and Altschul, 1990). It turns a segment's total into
the number of equally good segments expected in a clean text of that length;
segments expected rarely are the toxic passages, and their surprise, summed
over the text, gives the probability that the text is toxic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papersift.llm.words import ALPHANUMERIC, TextRun, Words, text_runs

#: Labelled texts that a model is fitted on, at most (in expectation).
MAX_TRAINING_ROWS = 200_000

#: Word counts are kept per hash bucket; a model is this many numbers per level.
BUCKETS = 1 << 18

#: Bytes of a word's beginning at each level; the last level is the whole word.
BEGINNINGS = (4, 5, 6, 1 << 30)

#: Weight of the shorter beginning's share, in words.
PRIOR_WORDS = 20.0

#: A word with lower log-odds than this is ordinary and scores ORDINARY_WORD:
#: below zero, as the scan needs a falling mean.
MIN_LOG_ODDS = 1.0
ORDINARY_WORD = -0.5

#: A segment is a toxic passage if a clean text of the same length is expected
#: to hold fewer than this many segments as good.
SIGNIFICANT = 0.05

#: Clean segments above this quantile of their totals fit the tail.
TAIL_QUANTILE = 0.9

PASSAGE_TYPE = "array<struct<start:int,stop:int,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Word counts by class, level and hash bucket; the clean tail; the final link.

    A clean text of n words is expected to hold ``rate * n * exp(-decay * x)``
    segments with a total above ``x``. ``link`` maps a text's summed surprise to
    the log-odds of being toxic.
    """

    counts: np.ndarray
    decay: float = 1.0
    rate: float = 1.0
    link: tuple[float, float] = (0.0, 0.0)


def _buckets(words: Words) -> Iterator[np.ndarray]:
    """Hash bucket of each word's beginning, level by level."""
    for size in BEGINNINGS:
        yield (words.hashes(np.minimum(words.ends, words.starts + size)) % np.uint64(BUCKETS)).astype(np.int64)


def count_words(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Words per class, level and bucket: an array of shape (2, levels, buckets)."""
    counts = np.zeros((2, len(BEGINNINGS), BUCKETS), np.int64)
    for run in text_runs(texts):
        words = Words(run, ALPHANUMERIC)
        of_toxic = toxic[run.first : run.first + len(run)].astype(bool)[words.text_of]
        for level, buckets in enumerate(_buckets(words)):
            counts[1, level] += np.bincount(buckets[of_toxic], minlength=BUCKETS)
            counts[0, level] += np.bincount(buckets[~of_toxic], minlength=BUCKETS)
    return counts


def word_scores(words: Words, counts: np.ndarray) -> np.ndarray:
    """Log-odds of each word, each level smoothed by the one before it."""
    totals = np.maximum(counts[:, -1].sum(axis=1), 1)
    weights = totals.sum() / (2 * totals)  # as if both classes had equally many words
    share = np.full(len(words), 0.5)
    for level, buckets in enumerate(_buckets(words)):
        toxic = counts[1, level][buckets] * weights[1]
        clean = counts[0, level][buckets] * weights[0]
        share = (toxic + PRIOR_WORDS * share) / (toxic + clean + PRIOR_WORDS)
    log_odds = np.log(share / (1 - share))
    return np.where(log_odds >= MIN_LOG_ODDS, log_odds, ORDINARY_WORD)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All disjoint segments of maximal positive total, as (start, stop, total).

    A segment is maximal if no part of it, and nothing that extends it without
    meeting a better segment, has a higher total. Time is linear in the scores:
    every segment is merged into another at most once.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []  # start, stop, sum before, sum after
    for at in np.flatnonzero(scores > 0):
        start, stop, low, high = int(at), int(at) + 1, float(sums[at]), float(sums[at + 1])
        waiting = len(found)
        while True:
            while waiting and found[waiting - 1][2] >= low:
                waiting -= 1
            if not waiting or found[waiting - 1][3] >= high:
                break
            waiting -= 1
            start, low = found[waiting][0], found[waiting][2]
            del found[waiting:]
        found.append((start, stop, low, high))
    return [(start, stop, high - low) for start, stop, low, high in found]


def score_texts(texts: pa.Array, model: ToxicityModel) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Number of words and maximal segments of each text, in order."""
    for run in text_runs(texts):
        words = Words(run, ALPHANUMERIC)
        scores = word_scores(words, model.counts)
        for first, last in zip(words.bounds[:-1], words.bounds[1:]):
            yield int(last - first), maximal_segments(scores[first:last])


def surprise(n_words: int, total: float, model: ToxicityModel) -> float:
    """Minus the log of the number of such segments expected in a clean text."""
    return model.decay * total - math.log(model.rate * max(n_words, 1))


def strongest(n_words: int, segments: list, model: ToxicityModel) -> tuple[float, list[tuple[int, int, float]]]:
    """Summed surprise of a text's significant segments, and those; else of its best segment, and none."""
    values = [(start, stop, surprise(n_words, total, model)) for start, stop, total in segments]
    passages = [value for value in values if value[2] > -math.log(SIGNIFICANT)]
    if passages:
        return sum(value for _, _, value in passages), passages
    return max([0.0, *(value for _, _, value in values)]), []


def judge(n_words: int, segments: list, model: ToxicityModel) -> tuple[float, list[tuple[int, int, float]]]:
    """Probability that a text is toxic, and its toxic passages with their surprise."""
    value, passages = strongest(n_words, segments, model)
    slope, intercept = model.link
    return 1 / (1 + math.exp(-min(max(slope * value + intercept, -30), 30))), passages


def fit_tail(samples: list[tuple[int, list]], counts: np.ndarray) -> ToxicityModel:
    """Fit the exponential tail to the segments of clean texts, given as (words, segments)."""
    n_words = max(sum(n for n, _ in samples), 1)
    totals = np.array([s[2] for _, segments in samples for s in segments])
    if len(totals) < 10:
        return ToxicityModel(counts, 1.0, 1.0 / n_words)
    threshold = np.quantile(totals, TAIL_QUANTILE)
    above = totals[totals >= threshold]
    decay = 1 / max(float((above - threshold).mean()), 1e-3)
    return ToxicityModel(counts, decay, len(above) / n_words * math.exp(min(decay * threshold, 700)))


def fit_link(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the summed surprise (Newton's method, slight ridge)."""
    design = np.stack([values, np.ones(len(values))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - toxic) + 1e-2 * weights
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(weights[0], 0.0)), float(weights[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of ``documents``.

    At most ``max_rows`` labelled rows are used in expectation, chosen by a hash
    of their id; that bounds the labels sent to all executors and the model.
    One row in five is left out of the word counts and fits the tail and the
    link. Null labels, ids and texts teach nothing. Without labels of both
    kinds every text scores low.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    share = min(1.0, max_rows / max(labels.count(), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    labels = labels.where(place < int(share * 1_000_000)).withColumn("calibrates", place % 5 == 0)
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(labels), "doc_id")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(count_words(b["text"], b["toxic"].to_numpy()) for b in batches)
        if not isinstance(total, int):
            clean, toxic = total.reshape(2, -1)
            cells = np.flatnonzero(clean + toxic)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells), pa.array(clean[cells]), pa.array(toxic[cells])], ["cell", "clean", "toxic"]
            )

    found = (
        texts.where(~F.col("calibrates")).select("text", "toxic")
        .mapInArrow(counted, "cell long, clean long, toxic long")
        .groupBy("cell").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .toArrow()
    )
    counts = np.zeros((2, len(BEGINNINGS) * BUCKETS))
    for row, name in enumerate(("clean", "toxic")):
        counts[row, found["cell"].to_numpy()] = found[name].to_numpy()
    counts = counts.reshape(2, len(BEGINNINGS), BUCKETS).astype(np.float32)

    shared = documents.sparkSession.sparkContext.broadcast(ToxicityModel(counts))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(score_texts(batch["text"], shared.value))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([n for n, _ in rows], pa.int64()),
                    pa.array([[s[2] for s in segments] for _, segments in rows], pa.list_(pa.float64())),
                    batch["toxic"].cast(pa.int32()),
                ],
                ["n_words", "totals", "toxic"],
            )

    held = (
        texts.where("calibrates").select("text", "toxic")
        .mapInArrow(scanned, "n_words long, totals array<double>, toxic int")
        .toArrow().to_pylist()
    )
    shared.unpersist()
    samples = [(row["n_words"], [(0, 0, total) for total in row["totals"]]) for row in held]
    toxic = np.array([row["toxic"] for row in held], float)
    model = fit_tail([s for s, label in zip(samples, toxic) if not label], counts)
    if not 0 < toxic.sum() < len(toxic):
        return replace(model, link=(1.0, -6.0))
    values = np.array([strongest(n, segments, model)[0] for n, segments in samples])
    return replace(model, link=fit_link(values, toxic))


def toxicity(text: Column, model: Broadcast) -> Column:
    """Struct of ``score`` (0 to 1) and ``passages`` (word spans with their surprise) of a text.

    Words are runs of ASCII letters, digits and non-ASCII characters. A null or
    empty text has no passage and the lowest score.
    """

    @F.arrow_udf(f"struct<score:double,passages:{PASSAGE_TYPE}>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            judged = [judge(n, segments, model.value) for n, segments in score_texts(texts, model.value)]
            passages = [
                [{"start": start, "stop": stop, "score": value} for start, stop, value in found] for _, found in judged
            ]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))
            yield pa.StructArray.from_arrays(
                [pa.array([score for score, _ in judged], pa.float64()), pa.array(passages, kind)], ["score", "passages"]
            )

    return scored(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``passages`` of every row of ``documents``, in one pass without a shuffle."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select("doc_id", toxicity(F.col("text"), shared).alias("t")).select("doc_id", "t.score", "t.passages")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents`` whose text scores below ``threshold``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.where(toxicity(documents["text"], shared)["score"] < threshold)
