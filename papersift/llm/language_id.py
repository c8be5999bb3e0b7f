"""Language identification by nearest centroid.

A text is a vector of hashed byte n-grams of its letters, weighted by term
frequency and inverse document frequency and scaled to length one. A language
has several centroids, found by clustering some of its texts, because one
language holds several kinds of text. The closest centroid by cosine names the
language; a text far from all of them is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papersift.llm.words import text_runs

#: Dimensions that n-grams are hashed to, a power of two.
FEATURES = 4096

#: Texts per language that its centroids are clustered from, in expectation.
SAMPLE = 2000

CENTROIDS = 4

#: Quantile of the training texts' similarity to their own language below which a text is rejected.
REJECTED = 0.001

#: ASCII letters in lower case; other ASCII bytes are one separator; other bytes stay.
_FOLD = np.full(256, 32, np.uint64)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def ngram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed 2-, 3- and 4-byte n-grams: a matrix per run of texts, a row per text."""
    for run in text_runs(texts):
        data = _FOLD[run.data]
        text = np.repeat(np.arange(len(run)), np.diff(run.offsets))
        counts = np.zeros((len(run), FEATURES), np.float32)
        code = data.copy()
        for size in (2, 3, 4):
            code = code[:-1] << np.uint64(8) | data[size - 1 :]
            if not len(code):
                break
            inside = text[: len(code)] == text[size - 1 :]
            cell = (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)).astype(np.int64)
            cells = text[: len(code)][inside] * FEATURES + cell[inside]
            counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
        yield counts


@dataclass(frozen=True)
class LanguageModel:
    """``centroids`` has a row of length one per centroid, of the language in ``languages``."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floor: float = 0.0


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one, with damped term frequencies."""
    rows = np.log1p(counts) * weights
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: centroids of length one; starts from rows far from each other."""
    centres = rows[:1]
    while len(centres) < min(count, len(rows)):
        centres = np.concatenate([centres, rows[[int((rows @ centres.T).max(axis=1).argmin())]]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def fit_languages(documents: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``documents`` (``doc_id``, ``text``, ``lang``); null texts and languages teach nothing.

    Document frequencies come from all rows. Centroids are clustered on about
    ``sample`` texts per language, chosen by a hash of the id; each language is
    one task.
    """
    known = documents.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for counts in ngram_counts(batch["text"]):
                total += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), pa.array(total)], ["feature", "n"])

    sums = known.select("text").mapInArrow(seen, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    rows = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    frequency = np.zeros(FEATURES)
    frequency[sums["feature"].to_numpy()] = sums["n"].to_numpy()
    weights = np.log((1 + sum(rows.values())) / (1 + frequency)).astype(np.float32) + 0.05
    if not rows:
        return LanguageModel(weights, np.zeros((0, FEATURES), np.float32), [])

    shares = documents.sparkSession.createDataFrame([(k, min(1.0, sample / n)) for k, n in rows.items()], "lang string, share double")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = known.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("lang", "text")

    def clustered(table: pa.Table) -> pa.Table:
        vecs = np.concatenate([vectors(c, weights) for c in ngram_counts(table["text"])])
        centres = cluster(vecs, CENTROIDS)
        floor = float(np.quantile((vecs @ centres.T).max(axis=1), REJECTED))
        return pa.table({
            "lang": pa.array([table["lang"][0].as_py()] * len(centres)),
            "centroid": pa.array(list(centres.astype(np.float32)), pa.list_(pa.float32())),
            "floor": pa.array([floor] * len(centres)),
        })

    found = chosen.groupBy("lang").applyInArrow(clustered, "lang string, centroid array<float>, floor double").orderBy("lang").toArrow()
    return LanguageModel(
        weights, np.array(found["centroid"].to_pylist(), np.float32).reshape(-1, FEATURES), found["lang"].to_pylist(),
        min(found["floor"].to_pylist(), default=0.0),
    )


def language(text: Column, model: Broadcast) -> Column:
    """Struct of ``lang``, ``score`` (cosine to the nearest centroid) and ``rejected``.

    Null texts and texts without a letter are ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def named(texts: pa.Array) -> pa.Array:
        fitted: LanguageModel = model.value
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for counts in ngram_counts(texts):
            near = vectors(counts, fitted.weights) @ fitted.centroids.T
            best.append(near.argmax(axis=1))
            score.append(near.max(axis=1))
        score = np.clip(np.concatenate(score).astype(float), 0, 1)
        names = pa.array(fitted.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(score < fitted.floor)], ["lang", "score", "rejected"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not model.value.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), named(text)).otherwise(unknown)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang``, ``score`` and ``rejected`` of every row of ``documents``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select("doc_id", language(F.col("text"), shared).alias("l")).select("doc_id", "l.lang", "l.score", "l.rejected")
