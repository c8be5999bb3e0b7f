"""Repeated passages inside documents, by MinHash over sliding windows.

Copied passages rarely keep the line breaks around them, so their seeds are
chosen by content: of every window of consecutive word sequences the one with
the lowest hash is a seed. Two texts that share a run of ``WINDOW + SEED - 1``
words share its seeds too, wherever it stands in them.

Every document is compared with the first one that holds a seed of it, and with
itself if it repeats one. Seeds only say which texts to compare: there the runs
of equal words are followed to their true ends and joined across edits, as long
as the Jaccard similarity of the whole passage stays high.

The first document with a frequent phrase may share nothing else with the
others. Where a seed led to no passage, the documents meet once more by all
sequences around it that are as long as the shortest passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papersift.llm.words import ALPHANUMERIC, Words, sequence_hashes, text_runs
from papersift.session import new_location, write_parquet

#: Words of a seed, and sequences of the window whose lowest hash is one.
SEED = 8
WINDOW = 11

#: Words of the shingles that similarity counts; the shortest run of equal words.
SHINGLE = 5


def seeds(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` of each distinct seed, and whether the document repeats it."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch["text"]):
                words = Words(run, ALPHANUMERIC)
                values = sequence_hashes(words.hashes(), SEED)
                if len(values) < WINDOW:
                    continue
                text = words.text_of[: len(values)]
                inside = np.arange(len(values)) + SEED <= words.bounds[1:][text]
                windows = np.lib.stride_tricks.sliding_window_view(np.where(inside, values, np.uint64(2**64 - 1)), WINDOW)
                lowest = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
                lowest = lowest[inside[lowest]]
                lowest = lowest[np.lexsort((values[lowest], text[lowest]))]
                keys, text = values[lowest], text[lowest]
                first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))[: len(keys)])
                repeated = np.diff(np.append(first, len(keys))) > 1
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(text[first] + run.first)).cast(pa.int64()), pa.array(keys[first].view(np.int64)), pa.array(repeated)],
                    ["doc_id", "key", "repeated"],
                )

    return documents.select("doc_id", "text").mapInArrow(chosen, "doc_id long, key long, repeated boolean")


def meeting(keys: DataFrame) -> DataFrame:
    """Pairs of each document (``doc_id``) and the first one (``source``) that shares a ``key`` with it."""
    first = keys.groupBy("key").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last")
    return keys.join(first.drop("last"), "key").where("doc_id > source").select("doc_id", "source").distinct()


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Number of first values in which ``a`` and ``b`` agree."""
    count, done, size = min(len(a), len(b)), 0, 64
    while done < count:
        stop = min(done + size, count)
        differ = a[done:stop] != b[done:stop]
        if differ.any():
            return done + int(differ.argmax())
        done, size = stop, 4 * size
    return count


def equal_runs(words: np.ndarray, source: np.ndarray, apart: int = 0, size: int = SHINGLE) -> np.ndarray:
    """Longest runs of words that ``source`` holds too, as rows (start, stop, start in source).

    Each is followed from the first occurrence in ``source`` of ``size`` words of it. With ``apart``, both are one text, and a run starts at least so many words after its first occurrence.
    """
    own, theirs = sequence_hashes(words, size), sequence_hashes(source, size)
    if not len(own) or not len(theirs):
        return np.zeros((0, 3), np.int64)
    known, first = np.unique(theirs, return_index=True)
    place = np.minimum(np.searchsorted(known, own), len(known) - 1)
    hits = np.flatnonzero((known[place] == own) & ((np.arange(len(own)) - first[place] >= apart) | (apart == 0)))
    runs, at = [], 0
    while at < len(hits):
        i = int(hits[at])
        j = int(first[place[i]])
        back = _agreeing(words[:i][::-1], source[:j][::-1])
        stop = i + _agreeing(words[i:], source[j:])
        runs.append((i - back, stop, j - back))
        at = int(np.searchsorted(hits, max(stop - size, i) + 1))
    return np.array(sorted(set(runs)), np.int64).reshape(-1, 3)


def chains(runs: np.ndarray, min_words: int) -> list[list[int]]:
    """Runs that follow each other in both texts, with gaps shorter than they and than ``min_words``."""
    start, stop, at = runs.T
    size, end = stop - start, at + stop - start
    count, lag = len(runs), 1
    cost = np.full((2, count), np.iinfo(np.int64).max)
    near = np.full((2, count), -1)
    reach = np.maximum.accumulate(stop)
    while lag < count and (start[lag:] - reach[:-lag] < min_words).any():
        a, b = np.arange(count - lag), np.arange(lag, count)
        gaps = np.stack([start[b] - stop[a], at[b] - end[a]])
        fits = (gaps.max(axis=0) < min_words) & (gaps.max(axis=0) <= np.minimum(size[a], size[b]))
        fits &= (start[b] > start[a]) & (stop[b] > stop[a]) & (at[b] > at[a]) & (end[b] > end[a])
        price = np.abs(gaps).sum(axis=0)
        for side, (x, y) in enumerate(((b, a), (a, b))):
            better = fits & (price < cost[side, x])
            cost[side, x[better]], near[side, x[better]] = price[better], y[better]
        lag += 1
    found: dict[int, list[int]] = {}
    for i, before in enumerate(near[0]):
        found[i] = found.pop(int(before)) if before >= 0 and near[1, before] == i else []
        found[i].append(i)
    return list(found.values())


def similar_passages(runs: np.ndarray, similarity: float, min_words: int) -> list[tuple[int, int, int, int]]:
    """Passages (start, stop, and both in the source) that reach the Jaccard ``similarity`` as a whole.

    With s shared shingles of a and b, that is (1 + similarity) s >= similarity
    (a + b). All three are sums along a chain of runs, so the furthest run that
    a passage can reach follows from running sums.
    """
    passages = []
    for chain in chains(runs, min_words) if len(runs) else []:
        if len(chain) == 1:
            start, stop, at = runs[chain[0]].tolist()
            if stop - start >= min_words:
                passages.append((start, stop, at, at + stop - start))
            continue
        start, stop, at = runs[chain].T
        end, shingles = at + stop - start, stop - start - SHINGLE + 1
        twice = np.maximum(0, 1 - SHINGLE - np.minimum(start[1:] - stop[:-1], at[1:] - end[:-1]))
        shared = np.cumsum(shingles - np.append(0, twice))
        after = (1 + similarity) * shared - similarity * (stop + end - 2 * SHINGLE + 2)
        before = (1 + similarity) * (shared - shingles) - similarity * (start + at)
        most = np.maximum.accumulate(after[::-1])[::-1]
        last = np.searchsorted(-most, -before + 1e-6, "right") - 1
        covered = 0
        for i, j in enumerate(np.maximum(last, np.arange(len(chain)))):
            if stop[j] - start[i] >= min_words and stop[j] > covered:
                covered = stop[j]
                passages.append((int(start[i]), int(stop[j]), int(at[i]), int(end[j])))
    return passages


def compare(pairs: DataFrame, texts: DataFrame, similarity: float, min_words: int) -> DataFrame:
    """What the documents of ``pairs`` repeat of their sources.

    Rows without a ``key`` are passages. The others are the sequences of
    ``min_words`` words around a shared seed that belongs to no passage.
    """
    both = (
        pairs.join(texts.withColumnRenamed("text", "own"), "doc_id")
        .join(texts.select(F.col("doc_id").alias("source"), F.col("text").alias("theirs")), "source")
    )

    def hashed(column: pa.Array) -> Iterator[np.ndarray]:
        for run in text_runs(column):
            words = Words(run, ALPHANUMERIC)
            hashes = words.hashes()
            yield from (hashes[low:high] for low, high in zip(words.bounds[:-1], words.bounds[1:]))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "stop", "source", "at", "end", "key"]
        for batch in batches:
            rows, ids, keys = [], [], []
            # The join leaves rows with the same source together: its text is hashed once for them.
            sources = batch["source"].to_numpy()
            changes = np.append(True, sources[1:] != sources[:-1])[: len(sources)]
            others, theirs = hashed(batch["theirs"].filter(pa.array(changes))), None
            for doc_id, source, changed, own in zip(batch["doc_id"].to_pylist(), sources.tolist(), changes, hashed(batch["own"])):
                theirs = next(others) if changed else theirs
                apart = min_words if doc_id == source else 0
                # Pieces of a passage can occur earlier in the source than the whole, so whole ones are looked up too.
                runs = np.unique(np.concatenate([equal_runs(own, theirs, apart, size) for size in (SHINGLE, min_words)]), axis=0)
                passages = similar_passages(runs, similarity, min_words)
                rows += [(doc_id, start, stop, source, at, end) for start, stop, at, end in passages]
                alone = [
                    np.arange(max(0, start + SEED - min_words), min(stop - SEED, len(own) - min_words) + 1)
                    for start, stop, _ in runs.tolist()
                    if doc_id != source and stop - start >= SEED and not any(p[0] <= start and stop <= p[1] for p in passages)
                ]
                if alone and len(own) >= min_words:
                    keys.append(np.unique(sequence_hashes(own, min_words)[np.concatenate(alone)]).view(np.int64))
                    ids.append(np.full(len(keys[-1]), doc_id))
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.nulls(len(rows), pa.int64())], names)
            if keys:
                ids, keys = np.concatenate(ids), np.concatenate(keys)
                yield pa.RecordBatch.from_arrays([pa.array(ids), *[pa.nulls(len(ids), pa.int64())] * 5, pa.array(keys)], names)

    return both.select("doc_id", "source", "own", "theirs").mapInArrow(
        compared, "doc_id long, start long, stop long, source long, at long, end long, key long"
    )


def first_sources(found: DataFrame) -> DataFrame:
    """``found`` with the source of each source that is itself a repeated passage, until one that stays."""
    spark = found.sparkSession
    earlier = found.select(F.col("doc_id").alias("source"), F.col("start").alias("low"), F.col("stop").alias("high"), F.struct("source", "at", "end").alias("next"))
    done, open_ = [], found
    while True:
        hops = open_.join(earlier, "source", "left").withColumn("next", F.when((F.col("low") <= F.col("at")) & (F.col("high") >= F.col("end")), F.col("next")))
        hops = hops.groupBy("doc_id", "start", "stop", "source", "at", "end").agg(F.min("next").alias("next"))
        hops = write_parquet(hops, new_location(spark, "sources"))
        done.append(hops.where("next IS NULL").select("doc_id", "start", "stop", "source"))
        open_ = hops.where("next IS NOT NULL").select("doc_id", "start", "stop", "next.*")
        if open_.isEmpty():
            break
    for more in done[1:]:
        done[0] = done[0].union(more)
    return done[0]


def repeated_passages(documents: DataFrame, similarity: float = 0.8, min_words: int = 20) -> DataFrame:
    """Passages that occur more than once, in one document or several, one row per occurrence.

    Returns ``doc_id``, ``start`` and ``stop`` (word places), ``removed`` and
    ``keep_id``, the document whose occurrence stays: the first by id, and within
    it by place. Passages that touch and share their fate are one row. Every
    sequence of ``min_words`` equal words is found, and passages around it with
    edits, if their five-word shingles reach the Jaccard ``similarity``. Rows of
    fewer than ``min_words`` words, at least 18, are left out. Words are runs of
    ASCII letters, digits and non-ASCII characters, A to Z in lower case. Null
    and short texts, and rows without an id, hold no passage; of rows that
    repeat an id, the lowest text counts.
    """
    if min_words < WINDOW + SEED - 1:
        raise ValueError(f"min_words must be at least {WINDOW + SEED - 1}")
    spark = documents.sparkSession
    save = lambda df, name: write_parquet(df, new_location(spark, name))
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keys = save(seeds(documents), "seeds")
    itself = keys.where("repeated").select("doc_id", F.col("doc_id").alias("source")).distinct()

    def passages(pairs: DataFrame) -> DataFrame:
        pairs = save(pairs, "pairs")
        wanted = pairs.select("doc_id").union(pairs.select("source")).distinct()
        texts = documents.join(wanted, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
        return save(compare(pairs, texts, similarity, min_words), "passages")

    found = passages(meeting(keys.select("doc_id", "key")).union(itself))
    more = passages(meeting(found.where("key IS NOT NULL").select("doc_id", "key")))
    found = save(found.union(more).where("key IS NULL").drop("key").distinct(), "repeated")
    removed = first_sources(found).select("doc_id", "start", "stop", F.col("source").alias("keep_id"))
    staying = found.select(F.col("source").alias("doc_id"), F.col("at").alias("start"), F.col("end").alias("stop"), F.lit(None).cast("long").alias("keep_id"))

    def merged(table: pa.Table) -> pa.Table:
        """One document's passages; what stays is what others repeat and it doesn't."""
        doc_id = table["doc_id"][0].as_py()
        start, stop = table["start"].to_numpy(), table["stop"].to_numpy()
        gone = ~np.asarray(table["keep_id"].is_null())
        keep = table["keep_id"].fill_null(doc_id).to_numpy()
        fate = np.zeros(stop.max() + 2, np.int8)
        for value, rows in ((1, ~gone), (2, gone)):
            depth = np.zeros(len(fate), np.int64)
            np.add.at(depth, start[rows], 1)
            np.add.at(depth, stop[rows], -1)
            fate[np.cumsum(depth) > 0] = value
        bounds = np.flatnonzero(np.diff(fate, prepend=0))
        rows = [
            (doc_id, low, high, bool(fate[low] == 2), int(keep[gone & (start < high) & (stop > low)].min()) if fate[low] == 2 else doc_id)
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()) if fate[low] and high - low >= min_words
        ]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "stop", "removed", "keep_id"])

    return removed.union(staying).distinct().groupBy("doc_id").applyInArrow(
        merged, "doc_id long, start int, stop int, removed boolean, keep_id long"
    )
