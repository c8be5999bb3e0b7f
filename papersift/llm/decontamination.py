"""Benchmark passages in documents, by a prefix-filtered join of word windows.

A benchmark item leaks where a document repeats a whole window of its words.
Every word shingle of a window must then occur in the document, so it is
enough to look for one of them: the rarest over all documents, which brings
the fewest candidates. Where it occurs, the window's place is known; it must
fit between the document's first and last word, and its words are compared
one by one.

The benchmark is handled in blocks of a bounded number of words, each sent to
all executors, so documents are scanned where they lie and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papersift.llm.words import ALPHANUMERIC, Words, row_hashes, sequence_hashes, text_runs

#: Words of benchmark text whose windows are sent to the executors at once (about 200 bytes each).
BLOCK_WORDS = 1_000_000

#: Words of the shingles that candidates are found by; shorter windows use all their words.
SHINGLE = 3

_FILTER_BITS = 22


@dataclass(frozen=True)
class Windows:
    """Distinct windows of one length: their word hashes, their items, and the shingle each is found by.

    ``items[bounds[i]:bounds[i + 1]]`` are the items of window ``i``. ``keys`` is
    sorted; ``window`` and ``offset`` say where each key lies.
    """

    words: np.ndarray
    items: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray
    window: np.ndarray
    offset: np.ndarray
    present: np.ndarray

    @property
    def shingle(self) -> int:
        return min(SHINGLE, self.words.shape[1])


def _with_keys(windows: Windows, keys: np.ndarray, window: np.ndarray, offset: np.ndarray) -> Windows:
    order = np.argsort(keys, kind="stable")
    present = np.zeros(1 << _FILTER_BITS, bool)
    present[keys & np.uint64((1 << _FILTER_BITS) - 1)] = True
    return replace(windows, keys=keys[order], window=window[order], offset=offset[order], present=present)


def item_windows(texts: pa.Array, items: np.ndarray, size: int) -> list[Windows]:
    """The windows of benchmark texts, by length, findable by any of their shingles."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for run in text_runs(texts):
        words = Words(run, ALPHANUMERIC)
        hashes = words.hashes()
        for text, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            if high > low:
                rows = np.lib.stride_tricks.sliding_window_view(hashes[low:high], min(size, high - low))
                found.setdefault(rows.shape[1], []).append((rows, np.full(len(rows), items[run.first + text])))
    out = []
    for length, parts in sorted(found.items()):
        rows, owners = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        _, first, same = np.unique(row_hashes(rows), return_index=True, return_inverse=True)
        order = np.lexsort((owners, same))
        bounds = np.searchsorted(same[order], np.arange(len(first) + 1))
        rows, none = rows[first], np.zeros(0, np.uint64)
        windows = Windows(rows, owners[order], bounds, none, none, none, none)
        places = length - windows.shingle + 1
        keys = np.stack([row_hashes(rows[:, at : at + windows.shingle]) for at in range(places)], axis=1)
        out.append(_with_keys(windows, keys.ravel(), np.repeat(np.arange(len(rows)), places), np.tile(np.arange(places), len(rows))))
    return out


def occurrences(windows: Windows, shingles: np.ndarray) -> np.ndarray:
    """Places of ``shingles`` that are among the windows' keys."""
    maybe = np.flatnonzero(windows.present[shingles & np.uint64((1 << _FILTER_BITS) - 1)])
    at = np.searchsorted(windows.keys, shingles[maybe])
    at[at == len(windows.keys)] = 0
    return maybe[windows.keys[at] == shingles[maybe]] if len(windows.keys) else maybe[:0]


def rarest_keys(windows: Windows, distinct: np.ndarray, counts: np.ndarray) -> Windows:
    """Keep, for every window, only its shingle with the fewest occurrences in the documents."""
    seen = counts[np.searchsorted(distinct, windows.keys)]
    order = np.lexsort((windows.offset, seen, windows.window))
    first = order[np.searchsorted(windows.window[order], np.arange(len(windows.words)))]
    return _with_keys(windows, windows.keys[first], windows.window[first], windows.offset[first])


def matches(windows: Windows, words: Words, hashes: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and window numbers of all places where a run's texts repeat a window."""
    places = occurrences(windows, shingles)
    low = np.searchsorted(windows.keys, shingles[places], "left")
    count = np.searchsorted(windows.keys, shingles[places], "right") - low
    key = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
    places = np.repeat(places, count)
    window, starts, length = windows.window[key], places - windows.offset[key], windows.words.shape[1]
    text = np.searchsorted(words.bounds, places, "right") - 1
    fits = (starts >= words.bounds[text]) & (starts + length <= words.bounds[text + 1])
    window, starts = window[fits], starts[fits]
    for at in range(length):
        equal = hashes[starts + at] == windows.words[window, at]
        window, starts = window[equal], starts[equal]
    return starts, window


def count_shingles(documents: DataFrame, index: list[Windows]) -> list[Windows]:
    """The index with each window's rarest shingle, counted over all ``documents``."""
    distinct = [np.unique(windows.keys) for windows in index]
    shared = documents.sparkSession.sparkContext.broadcast((index, distinct))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows_of, distinct_of = shared.value
        totals = [np.zeros(len(d), np.int64) for d in distinct_of]
        for batch in batches:
            for run in text_runs(batch["text"]):
                hashes, made = Words(run, ALPHANUMERIC).hashes(), {}
                for windows, keys, total in zip(windows_of, distinct_of, totals):
                    if windows.shingle not in made:
                        made[windows.shingle] = sequence_hashes(hashes, windows.shingle)
                    shingles = made[windows.shingle]
                    at = np.searchsorted(keys, shingles[occurrences(windows, shingles)])
                    total += np.bincount(at, minlength=len(keys))
        for number, total in enumerate(totals):
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), number)), pa.array(at), pa.array(total[at])], ["length", "key", "n"])

    sums = (
        documents.select("text").mapInArrow(counted, "length long, key long, n long")
        .groupBy("length", "key").agg(F.sum("n").alias("n")).toArrow()
    )
    shared.unpersist()
    number, key, n = (sums[c].to_numpy() for c in ("length", "key", "n"))
    out = []
    for i, (windows, keys) in enumerate(zip(index, distinct)):
        counts = np.zeros(len(keys), np.int64)
        counts[key[number == i]] = n[number == i]
        out.append(rarest_keys(windows, keys, counts))
    return out


def find_windows(documents: DataFrame, index: list[Windows]) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_words`` and ``spans`` (start, stop, item) of every row of ``documents``."""
    shared = documents.sparkSession.sparkContext.broadcast(index)
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("item_id", pa.int64())])

    def spans_of(windows: Windows, starts: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Rows (item, start, stop); overlapping windows of one item are one span."""
        count = windows.bounds[found + 1] - windows.bounds[found]
        at = np.repeat(windows.bounds[found] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        items, starts = windows.items[at], np.repeat(starts, count)
        order = np.lexsort((starts, items))
        items, starts, length = items[order], starts[order], windows.words.shape[1]
        new = np.ones(len(items), bool)
        new[1:] = (items[1:] != items[:-1]) | (starts[1:] > starts[:-1] + length)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(items)) - 1
        return np.stack([items[first], starts[first], starts[last] + length], axis=1) if len(first) else np.zeros((0, 3), np.int64)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, spans = [], []
            for run in text_runs(batch["text"]):
                words = Words(run, ALPHANUMERIC)
                hashes, made = words.hashes(), {}
                rows: list[list] = [[] for _ in range(len(run))]
                for windows in shared.value:
                    if windows.shingle not in made:
                        made[windows.shingle] = sequence_hashes(hashes, windows.shingle)
                    starts, window = matches(windows, words, hashes, made[windows.shingle])
                    text = np.searchsorted(words.bounds, starts, "right") - 1
                    for number in np.unique(text):
                        base = words.bounds[number]
                        own = text == number
                        for item, start, stop in spans_of(windows, starts[own] - base, window[own]).tolist():
                            rows[number].append({"start": start, "stop": stop, "item_id": item})
                n_words.append(words.counts)
                spans.extend(rows)
            counts = np.concatenate(n_words) if n_words else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(counts, pa.int64()), pa.array(spans, pa.list_(span))],
                ["doc_id", "text_hash", "n_words", "spans"],
            )

    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        found, "doc_id long, text_hash long, n_words long, spans array<struct<start:long,stop:long,item_id:long>>"
    )


def find_leaks(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """What each document shares with the items of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside any
    repeated window), ``items`` (ids of the items that lend a window, ascending)
    and ``spans``. A window is ``size`` consecutive words of an item, or the
    whole item if it has fewer. Words are runs of ASCII letters, digits and
    non-ASCII characters, A to Z in lower case. Null and empty texts have no
    words. Rows that repeat both id and text are one result row; items without
    an id are not reported.
    """
    items = benchmark.select("item_id", "text").dropna()
    words = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    blocks = int(words // (BLOCK_WORDS * 3)) + 1
    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        index = item_windows(rows["text"].combine_chunks(), rows["item_id"].to_numpy(), size) if len(rows) else []
        parts.append(find_windows(documents, count_shingles(documents, index) if index else []))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part.where(F.size("spans") > 0))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("stop"))
    merged = F.aggregate(
        F.array_sort("spans"), start,
        lambda done, s: F.struct(
            (done["hit"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], done["stop"]))).alias("hit"),
            F.greatest(done["stop"], s["stop"]).alias("stop"),
        ),
    )
    return (
        found.groupBy("doc_id", "text_hash")
        .agg(F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
        .select(
            "doc_id", "text_hash", "n_words", merged["hit"].alias("n_hit"),
            F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["item_id"]))).alias("items"), "spans",
        )
    )


def drop_leaks(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The rows of ``documents`` that repeat no window of any benchmark item, with all their columns."""
    leaks = find_leaks(documents, benchmark, size).where("n_hit > 0").select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash"))
    same = documents["doc_id"].eqNullSafe(leaks["leak_id"]) & (F.xxhash64(documents["text"]) == leaks["leak_hash"])
    return documents.join(leaks, same, "left_anti")
