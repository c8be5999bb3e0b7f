"""URL rules as a cascade of Bloom filters.

A rule is a host and the beginning of a path. The keys that a URL could be
listed under are its host and each parent domain, joined with the beginnings
of its path. The distinct keys of all URLs are the filter's universe: the first
level holds the listed keys, the second the other keys that the first lets
pass, the third the listed keys that the second lets pass, and so on until
nothing is mistaken. Within the universe, membership is exact, and URLs are
judged where they lie, without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papersift.llm.words import mix
from papersift.session import new_location, write_parquet

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

HASHES = 6  # bits set per key

BITS_PER_KEY = 12


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Keys that a URL may be listed under, longest first.

    ``path_lengths`` are the path lengths that occur in the rules. Of keys with
    equal length the one with the longer host comes first.
    """
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(lengths, lambda n: F.struct(
        (-F.length(h) - n).alias("length"), (-F.length(h)).alias("host"), F.concat(h, F.substring(path, F.lit(1), n)).alias("key")
    ))))
    return F.when(host != "", F.transform(F.array_sort(keys), lambda k: k["key"])).otherwise(F.array().cast("array<string>"))


@dataclass(frozen=True)
class BloomCascade:
    """Bit arrays, one per level; odd levels hold listed keys, even levels the others."""

    levels: list[np.ndarray]

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each key, given by its 64-bit hash, is listed."""
        listed = np.zeros(len(hashes), bool)
        at = np.arange(len(hashes))
        for number, bits in enumerate(self.levels):
            passes = _passes(bits, hashes[at], number)
            # A key that a level does not hold belongs to the other kind than the level's.
            listed[at[~passes]] = number % 2 == 1
            at = at[passes]
        listed[at] = len(self.levels) % 2 == 1
        return listed


def _positions(hashes: np.ndarray, n_bits: int, level: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        first = mix(hashes + np.uint64(2 * level + 1))
        step = mix(first) | np.uint64(1)
        return (first[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(n_bits)


def _passes(bits: np.ndarray, hashes: np.ndarray, level: int) -> np.ndarray:
    at = _positions(hashes, len(bits) * 8, level)
    return ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def build_cascade(keys: DataFrame) -> BloomCascade:
    """Cascade over ``keys``: the distinct ``hash`` of every key of the universe and whether it is ``listed``.

    Each level is built on the executors from the keys that the last one
    mistook; the driver only joins the levels' bits, about twelve per key held.
    """
    spark, levels, waiting = keys.sparkSession, [], keys
    while True:
        kind = len(levels) % 2 == 0
        held = waiting.where(F.col("listed") == kind)
        count = held.count()
        if levels and not count:
            return BloomCascade(levels)
        size = max(count * BITS_PER_KEY // 8, 8) + 1
        number = len(levels)

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = _positions(batch["hash"].to_numpy().view(np.uint64), size * 8, number).ravel()
                place, bit = (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(bit.astype(np.int32))], ["place", "bits"])

        found = held.select("hash").mapInArrow(packed, "place long, bits int").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
        bits = np.zeros(size, np.uint8)
        bits[found["place"].to_numpy()] = found["bits"].to_numpy()
        levels.append(bits)
        shared = spark.sparkContext.broadcast(bits)

        def mistaken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(_passes(shared.value, batch["hash"].to_numpy().view(np.uint64), number)))

        rest = waiting.where(F.col("listed") != kind).mapInArrow(mistaken, "hash long, listed boolean")
        waiting = write_parquet(held.select("hash", "listed").union(rest), new_location(spark, "mistaken"))


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages`` (``page_id``, ``url``).

    ``rules`` maps ``host/path`` to its verdict. A rule covers its host and all
    subdomains where the path starts with the rule's; the longest rule decides.
    A URL under no rule, a null one and one without ``://`` get ``default`` and
    a null rule.
    """
    spark = pages.sparkSession
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keyed = urls.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), lengths) if rules else F.array().cast("array<string>"))
    cascades = {}
    for verdict in sorted(set(rules.values())):
        listed = spark.createDataFrame([(rule,) for rule, v in rules.items() if v == verdict], "key string")
        universe = (
            keyed.select(F.explode("keys").alias("key")).select(F.xxhash64("key").alias("hash"), F.lit(False).alias("listed"))
            .union(listed.select(F.xxhash64("key"), F.lit(True)))
            .groupBy("hash").agg(F.max("listed").alias("listed"))
        )
        cascades[verdict] = build_cascade(write_parquet(universe, new_location(spark, "url_keys")))
    shared = spark.sparkContext.broadcast(cascades)

    def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"]
            offsets = np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy())])
            hashes = batch["hashes"].flatten().to_numpy().view(np.uint64)
            rule, verdict = np.full(len(keys), -1), np.full(len(keys), default, object)
            for name, cascade in shared.value.items():
                at = np.flatnonzero(cascade.contains(hashes))
                row, first = np.unique(np.searchsorted(offsets, at, "right") - 1, return_index=True)
                better = (rule[row] < 0) | (at[first] < rule[row])
                rule[row[better]], verdict[row[better]] = at[first][better], name
            named = keys.flatten().take(pa.array(rule, mask=rule < 0))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("page_id", "host", "path")), named, pa.array(verdict, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    hashed = keyed.withColumn("hashes", F.transform("keys", lambda key: F.xxhash64(key)))
    return hashed.mapInArrow(decided, "page_id long, host string, path string, rule string, verdict string")
