"""Connected components of a graph kept in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papersift.session import new_location, write_parquet


#: Edges that one task joins into stars before the rounds of shuffles.
TASK_EDGES = 250_000


def lowest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of the edges (``a``, ``b``), and the smallest node that each one reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(ends, 2)
    low = np.arange(len(nodes))
    while (apart := low[a] != low[b]).any():
        a, b = a[apart], b[apart]
        # Hook the root of each higher end to the lowest root it meets, then shorten all paths to their roots.
        np.minimum.at(low, np.maximum(low[a], low[b]), np.minimum(low[a], low[b]))
        while (nearer := low[low]).tobytes() != low.tobytes():
            low = nearer
    return nodes, nodes[low]


def star_edges(pairs: Iterator[tuple[np.ndarray, np.ndarray]], most: int = TASK_EDGES) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the edges in ``pairs`` but the smallest ones, and the smallest node that it reaches.

    Only about ``most`` edges are held besides those of the result.
    """
    low, held, count = (np.zeros(0, np.int64), np.zeros(0, np.int64)), [], 0

    def joined() -> tuple[np.ndarray, np.ndarray]:
        nodes, lowest = lowest_reachable(*(np.concatenate(ends) for ends in zip(low, *held)))
        return nodes[nodes != lowest], lowest[nodes != lowest]

    for pair in pairs:
        held.append(pair)
        count += len(pair[0])
        if count > max(most, len(low[0])):
            low, held, count = joined(), [], 0
    return joined()


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from each node to the smallest one that the task's edges connect it with."""
    ends = star_edges((batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches)
    yield pa.RecordBatch.from_arrays([pa.array(nodes) for nodes in ends], ["a", "b"])


def connected_components(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node of ``edges`` (``a``, ``b``).

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    each round hooks every node's neighbours to its smallest neighbour, until
    only stars around the smallest ids are left. Before that, tasks of at most
    about ``task_edges`` edges join theirs, which leaves fewer rounds; edges that fit
    one task need none. Each round's edges are written, so a lost executor
    repeats one round.
    """
    spark = edges.sparkSession
    save = lambda df: write_parquet(df, new_location(spark, "components"))

    def star(pairs: DataFrame) -> DataFrame:
        """Hook each node's neighbours (``b`` of ``a``), and itself, to its smallest one."""
        lowest = save(pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")))
        hooked = pairs.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return hooked.union(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()

    edges = save(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    tasks = -(-edges.count() // task_edges)
    edges = save(edges.repartition(max(tasks, 1)).mapInArrow(_stars, "a long, b long"))
    measure = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = measure(edges)
    while tasks > 1:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: only neighbours above the node are hooked; the node keeps its own link to the smallest.
        lowest = save(both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")))
        large = (
            both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        )
        edges = save(star(save(large)))
        after = measure(edges)
        if after == before:
            break
        before = after
    nodes = edges.groupBy("a").agg(F.min("b").alias("b"))
    return nodes.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
