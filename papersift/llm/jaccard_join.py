"""N-gram Jaccard join over an index of count vectors.

Every text is a set of word shingles. The shingles are hashed into groups, and
the number of shingles per group makes the text a point. Two texts share at
most the sum over groups of the smaller count, which bounds their similarity
from above without comparing the sets.

Points of long texts lie closer together than the search radius, so a tree
over all of them could not tell them apart. The top of the index is therefore
exact matching: the hash space is cut into more strips than two linked texts
can have differing shingles, so they agree on at least one whole strip. Texts
that share a strip meet in one bucket, and there a packed tree of bounding
corners finds the pairs whose summed minima still allow a link.

Linked texts are wanted as groups, not pairs. A bucket therefore only tells
which texts may reach one another over such pairs; all buckets together give
families of texts that may be linked. The texts of a family then meet once, and
their full sets decide. So a text is moved a few times at most, however many
near copies or nearly linked texts it has, and no link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papersift.llm.components import connected_components, star_edges
from papersift.llm.key_filter import rows_that_may_match
from papersift.llm.words import NOT_SPACE, Words, mix, shingle_hashes, text_runs
from papersift.session import new_location, write_parquet

#: Groups that a set's shingles are counted in: the dimensions of the index.
GROUPS = 64

#: Points in a leaf of the packed tree.
LEAF = 64

#: Members of a bucket that are all compared with each other, many buckets at once.
SMALL = 16

#: Members of a bucket compared in one task; larger buckets are compared block by block.
BLOCK = 4096

#: Shingles of a family compared in one task; larger families are compared block by block.
FAMILY_SHINGLES = 500_000

#: Ratio between the bounds of a size class.
CLASS_WIDTH = 1.5


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for run in text_runs(texts):
        words = Words(run, NOT_SPACE)
        values, firsts = shingle_hashes(words, words.hashes(), size)
        bounds = np.searchsorted(firsts, words.bounds)
        for low, high in zip(bounds[:-1], bounds[1:]):
            yield np.unique(values[low:high])


def most_differences(a: int, b: int, percent: int) -> int:
    """Most shingles in one of two linked sets only, for sets of ``a`` and ``b`` shingles."""
    return (a + b) * (100 - percent) // (100 + percent)


def strip_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two linked, different sets share at least one.

    Sets of similar size meet in a size class. The class cuts the hash space
    into one strip more than any two linked sets of the class differ in, so some
    strip is equal in both. Empty strips identify nothing. A set with so few
    filled strips that all of them could differ also gives its lowest shingles,
    of which linked sets share one.
    """
    n, keys = len(shingles), []
    largest = n * 100 // percent
    if most_differences(n, largest, percent) < 1:
        return np.zeros(0, np.int64)
    level = int(np.floor(np.log(n) / np.log(CLASS_WIDTH) + 1e-9))
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
        for cls in (level, level + 1):
            bound = int(np.ceil(CLASS_WIDTH ** (cls + 1) + 1e-6))
            if cls > level and largest < np.floor(CLASS_WIDTH**cls - 1e-6):
                break
            strips = most_differences(bound, bound, percent) + 1
            strip = ((shingles >> np.uint64(32)) * np.uint64(strips)) >> np.uint64(32)
            first = np.flatnonzero(np.diff(strip, prepend=np.uint64(strips)))
            contents = sums[np.append(first[1:], n)] - sums[first]
            keys.append(mix(contents + strip[first] * np.uint64(2654435761) + np.uint64(cls << 40)))
            if len(first) <= most_differences(n, min(largest, bound), percent):
                prefix = n - -(-n * percent // 100) + 1
                keys.append(mix(shingles[:prefix] + np.uint64((cls << 40) + 1)))
    return np.unique(np.concatenate(keys)).view(np.int64)


def packed_counts(counts: np.ndarray) -> bytes:
    """The counts as bytes, in the narrowest type that holds them all."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def unpacked_counts(packed: list[bytes]) -> np.ndarray:
    """One row of counts for each of ``packed``."""
    points = np.zeros((len(packed), GROUPS), np.uint32)
    widths = np.fromiter(map(len, packed), np.int64, len(packed)) // GROUPS
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        points[own] = np.frombuffer(b"".join([packed[i] for i in own]), f"u{width}").reshape(-1, GROUPS)
    return points


def profile(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, set size, digest of the set, bucket keys and group counts of every text."""

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for shingles in shingle_sets(batch["text"], size):
                columns[0].append(len(shingles))
                columns[1].append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                columns[2].append(strip_keys(shingles, percent) if len(shingles) else [])
                counts = np.bincount((mix(shingles) % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
                columns[3].append(packed_counts(counts))
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_shingles", "digest", "keys", "counts"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        profiled, "doc_id long, n_shingles long, digest binary, keys array<long>, counts binary"
    )


def bounded_pairs(points: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Pairs of points whose summed minima allow a link, as two rows.

    The points are packed into leaves by size; two leaves are compared only if
    the minima of their upper corners, the most that any two of their points can
    share, reach what their smallest sets need.
    """
    order = np.argsort(sizes, kind="stable")
    leaves = [order[i : i + LEAF] for i in range(0, len(order), LEAF)]
    corners = np.stack([points[leaf].max(axis=0) for leaf in leaves])
    smallest = sizes[order[::LEAF]]
    for i, leaf in enumerate(leaves):
        share = np.minimum(corners[i:], corners[i]).sum(axis=1)
        for j in i + np.flatnonzero(share * (100 + percent) >= percent * (smallest[i:] + smallest[i])):
            other = leaves[j]
            shared = np.minimum(points[leaf][:, None], points[other][None]).sum(axis=2, dtype=np.int64)
            a, b = np.nonzero(shared * (100 + percent) >= percent * (sizes[leaf][:, None] + sizes[other][None]))
            yield np.stack([leaf[a], other[b]])


def pairs_of_small_groups(points: np.ndarray, sizes: np.ndarray, bucket: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """As ``bounded_pairs``, within each run of equal ``bucket``; all buckets are compared at once."""
    for apart in range(1, SMALL):
        a = np.flatnonzero(bucket[apart:] == bucket[:-apart])
        b = a + apart
        shared = np.minimum(points[a], points[b]).sum(axis=1, dtype=np.int64)
        yield np.stack([a, b])[:, shared * (100 + percent) >= percent * (sizes[a] + sizes[b])]


def _sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups of rows that agree in ``keys``, and the groups' bounds, for input sorted by them."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        changes = np.zeros(max(len(table) - 1, 0), bool)
        for key in keys:
            values = table[key].to_numpy()
            changes |= values[1:] != values[:-1]
        bounds = np.concatenate([[0], np.flatnonzero(changes) + 1])
        yield table.slice(0, bounds[-1]), bounds
        rest = table.slice(bounds[-1])
    if rest is not None and len(rest):
        yield rest, np.array([0, len(rest)])


def _edges(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Few edges (``a``, ``b``) that connect what the pairs of ids connect."""
    return pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()) for ends in star_edges(pairs)], ["a", "b"])


def propose(members: DataFrame, percent: int) -> DataFrame:
    """Edges (``a``, ``b``) between bucket members; texts that may be linked are connected by them.

    ``members`` has ``key``, ``doc_id``, ``n_shingles`` and ``counts``. A bucket
    of more than BLOCK members is dealt into blocks, and each pair of blocks is a
    task's work, so no task holds more than two blocks.
    """
    sizes = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n"))
    sizes = write_parquet(sizes.where("n > 1").drop("n"), new_location(members.sparkSession, "buckets"))
    dealt = _dealt(members.join(sizes, "key")).select("key", "i", "j", "doc_id", "n_shingles", "counts")

    def proposed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for rows, bounds in _sorted_groups(batches, ["key", "i", "j"]):
                counts = np.diff(bounds)
                few = np.repeat(counts <= SMALL, counts)
                ids, sizes = rows["doc_id"].to_numpy(), rows["n_shingles"].to_numpy()
                points = unpacked_counts(rows["counts"].to_pylist())
                bucket = np.repeat(np.arange(len(counts)), counts)
                for a, b in pairs_of_small_groups(points[few], sizes[few], bucket[few], percent):
                    yield ids[few][a], ids[few][b]
                for group in np.flatnonzero(counts > SMALL):
                    own = slice(bounds[group], bounds[group + 1])
                    for a, b in bounded_pairs(points[own], sizes[own], percent):
                        yield ids[own][a], ids[own][b]

        yield _edges(pairs())

    return (
        dealt.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "doc_id")
        .mapInArrow(proposed, "a long, b long").distinct()
    )


def _dealt(members: DataFrame) -> DataFrame:
    """Each row of a group once for every pair of blocks (``i``, ``j``) that its block is in, of ``blocks``."""
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("block")) | (F.col("blocks") == 1))
    return members.withColumn("block", block).withColumn("other", F.explode(others)).withColumns(
        {"i": F.least("block", "other"), "j": F.greatest("block", "other")})


def first_linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, which is not empty, the place of the first one that it reaches over links.

    Every set is compared with those that nothing has reached yet.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values, cells = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(cells, np.cumsum(sizes)[:-1])
    held, first, left, waiting = np.zeros(len(values), np.int32), np.arange(len(sets)), np.arange(len(sets)), []
    starts = np.cumsum(sizes) - sizes
    while len(left):
        at = waiting.pop() if waiting else left[0]
        held[own[at]] = 1
        shared = np.add.reduceat(held[cells], starts)
        held[own[at]] = 0
        linked = 100 * shared >= percent * (sizes[left] + sizes[at] - shared)
        if linked.any():
            reached = left[linked]
            first[reached] = first[at]
            waiting += reached[reached != at].tolist()
            cells, left = cells[np.repeat(~linked, sizes[left])], left[~linked]
            starts = np.cumsum(sizes[left]) - sizes[left]
    return first


def linked_in_families(families: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect what links connect, within each family.

    ``families`` has ``doc_id``, ``family`` and ``n_shingles``. Each text is read
    once and sent to its family, or to each pair of blocks of a large one.
    """
    save = lambda df, name: write_parquet(df, new_location(documents.sparkSession, name))
    blocks = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / FAMILY_SHINGLES).cast("int").alias("blocks"))
    families = save(families.drop("n_shingles").join(blocks, "family"), "families")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = rows_that_may_match(texts, families.select("doc_id"), "doc_id")
    dealt = _dealt(texts.join(families, "doc_id")).select("family", "i", "j", "doc_id", "text")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for rows, bounds in _sorted_groups(batches, ["family", "i", "j"]):
                ids = rows["doc_id"].to_numpy()
                sets = list(shingle_sets(rows["text"], size))
                for low, high in zip(bounds[:-1], bounds[1:]):
                    filled = [i for i in range(low, high) if len(sets[i])]
                    if len(filled) > 1:
                        yield ids[filled], ids[filled][first_linked([sets[i] for i in filled], percent)]

        yield _edges(pairs())

    return dealt.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j").mapInArrow(linked, "a long, b long")


def jaccard_groups(documents: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Two texts are linked when their sets of ``size``-word shingles have at least
    ``percent`` hundredths of their union in common; ``component_id`` is the
    smallest id reachable over links. Letters A to Z count as lower case. A text
    of fewer words has its whole word sequence as its only shingle; one without
    words, or null, has none and is linked with nothing. Rows that repeat an id
    get one row each.
    """
    spark = documents.sparkSession
    save = lambda df, name: write_parquet(df, new_location(spark, name))
    profiles = save(profile(documents, size, percent), "profiles")
    classes = save(
        profiles.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first_id")), "classes"
    )
    # Equal sets are one node: the row with the smallest id stands for them.
    nodes = save(
        profiles.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id")
        .select("doc_id", "n_shingles", "counts").dropDuplicates(["doc_id"]),
        "nodes",
    )
    bucket = Window.partitionBy("key").orderBy("doc_id")
    buckets = save(
        profiles.where("doc_id IS NOT NULL").select(F.explode("keys").alias("key"), "doc_id")
        .select("key", "doc_id", F.lag("doc_id").over(bucket).alias("before"), F.lead("doc_id").over(bucket).alias("after"))
        .where("before IS NOT NULL OR after IS NOT NULL").select("key", "doc_id").distinct(),
        "buckets",
    )
    # Most keys occur once and are gone by now; of equal sets only one goes on.
    points = save(buckets.join(nodes, "doc_id"), "members")

    families = connected_components(propose(points, percent)).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
    families = save(families.join(nodes.select("doc_id", "n_shingles"), "doc_id"), "families")
    groups = save(connected_components(linked_in_families(families, documents, size, percent)), "groups")
    classes = save(
        classes.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
        .select("digest", F.coalesce("component", "first_id").alias("component_id")),
        "classes",
    )
    return (
        profiles.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def drop_near_copies(documents: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``documents`` without the rows whose group holds a smaller id; all columns are kept."""
    groups = jaccard_groups(documents, size, percent)
    return documents.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
