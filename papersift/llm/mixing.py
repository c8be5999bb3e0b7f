"""Mix sources to target weights by a splitting tree over blocks.

Each source's documents are dealt into blocks by a hash of their id, so a
source's blocks in order are a random permutation of it. The words that the
mix wants of a source become a number of block draws: whole passes over the
source, then a part of one more pass, whose last block is cut between two
documents.

The draws are then dealt to output shards by a tree: each node splits its exact
number of draws per source between its two halves, at random as if all draws
were shuffled (a multivariate hypergeometric draw). A shard takes the next
blocks of each source, so no draw is used twice, and mixes its documents
locally. Only numbers per source and block pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papersift.session import new_location, write_parquet

#: Blocks that all sources together are dealt into, about; bounds what the driver holds.
BLOCKS = 16_384

#: Words of a shard, about.
SHARD_WORDS = 5_000_000

SPACE = r"[^\x20\x09-\x0D]+"


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> np.ndarray:
    """Share ``total`` by weight, no source getting over ``most`` times its size.

    What a full source can't take is shared again among the others by weight.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    out, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        share = np.where(open_, (total - out[~open_].sum()) * weights / weights[open_].sum(), 0)
        full = open_ & (share > most * sizes)
        if not full.any():
            out[open_] = share[open_]
            break
        out[full] = most * sizes[full]
        open_ &= ~full
    return out


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas`` draws per source to ``shards`` leaves; returns one row per shard."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    take = int(quotas.sum()) * left // shards
    own = rng.multivariate_hypergeometric(quotas, take) if take else np.zeros_like(quotas)
    return np.concatenate([split_quotas(own, left, rng), split_quotas(quotas - own, shards - left, rng)])


@dataclass(frozen=True)
class Mix:
    """What a mix takes: ``sizes`` has a row per document, ``sources`` per source, ``draws`` per drawn block.

    A draw takes the documents of its block whose ``place`` is at most ``cut``.
    """

    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame
    shards: int


def _place(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def plan_mix(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
    shards: int | None = None, blocks: int = BLOCKS, seed: int = 17,
) -> Mix:
    """Decide how often each document of ``documents`` enters the mix.

    Sources in code point order, null last, weigh ``weights`` in turn. The mix
    wants ``share`` times all words, at most ``most`` times those of a source.
    Rows with the same id are taken or left together. The mix is dealt to
    ``shards``, by default as many as hold about SHARD_WORDS words each.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(SPACE)), F.lit(0)).cast("long")
    sizes = write_parquet(
        documents.select("doc_id", "source", size.alias("size"), _place(seed).alias("place")), new_location(spark, "sizes")
    )
    rows = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    words = [r["size"] for r in rows]
    wanted = targets(words, [weights[i % len(weights)] for i in range(len(rows))], share * sum(words), most)
    shards = shards or int(wanted.sum() // SHARD_WORDS) + 1
    counts = [max(1, round(blocks * n / max(sum(words), 1))) for n in words]
    sources = spark.createDataFrame(
        [(i, r["source"], n, float(t), b) for i, (r, n, t, b) in enumerate(zip(rows, words, wanted, counts))],
        "number int, source string, source_size long, target double, blocks int",
    )
    sizes = _numbered(sizes, sources).select("doc_id", "size", "place", "number", "block", "source_size", "target")
    in_block = {(r["number"], r["block"]): r["words"] for r in sizes.groupBy("number", "block").agg(F.sum("size").alias("words")).collect()}

    draws, partial = [], []  # (source, block) in drawing order; the last one of a source may be cut
    for number, (n, target, count) in enumerate(zip(words, wanted, counts)):
        passes = int(target // n) if n else 0
        draws.append([(block, None) for _ in range(passes) for block in range(count)])
        rest = target - passes * n
        for block in range(count):
            here = in_block.get((number, block), 0)
            if rest < here:
                partial.append((number, block, float(rest)))
                draws[-1].append((block, number))
                break
            draws[-1].append((block, None))
            rest -= here
    cuts = _cuts(sizes, partial)
    dealt = split_quotas(np.array([len(d) for d in draws], np.int64), shards, np.random.default_rng(seed)) if draws else []
    at, out = [0] * len(draws), []
    for shard, quota in enumerate(dealt):
        for number, n in enumerate(quota.tolist()):
            for block, cut in draws[number][at[number] : at[number] + n]:
                limit = (1 << 63) - 1 if cut is None else cuts.get(number)
                if limit is not None:
                    out.append((number, block, limit, shard))
            at[number] += n
    return Mix(sizes, sources, spark.createDataFrame(out, "number int, block int, cut long, shard int"), shards)


def _numbered(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each row's source number and block; ``rows`` has ``source`` and ``place``."""
    named = F.broadcast(sources.withColumnRenamed("source", "named"))
    return rows.join(named, rows["source"].eqNullSafe(named["named"])).withColumn(
        "block", F.pmod(F.xxhash64("place"), F.col("blocks")).cast("int")
    )


def _cuts(sizes: DataFrame, partial: list[tuple[int, int, float]]) -> dict[int, int]:
    """Last place taken of each partly drawn block, so that its words come nearest to what is wanted."""
    if not partial:
        return {}
    wanted = F.broadcast(sizes.sparkSession.createDataFrame(partial, "number int, block int, words double"))
    before = F.sum("size").over(Window.partitionBy("number", "block").orderBy("place")) - F.col("size") / 2
    taken = sizes.join(wanted, ["number", "block"]).withColumn("middle", before).where("middle <= words")
    return {r["number"]: r["cut"] for r in taken.groupBy("number").agg(F.max("place").alias("cut")).collect()}


def taken_words(mix: Mix, mixed: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes) of every document.

    With ``mixed``, the rows that ``mix_sources`` returned for this mix, the copies
    of each document are counted there; otherwise they are what the mix plans.
    """
    columns = ("doc_id", "size", "source_size", "target")
    if mixed is not None:
        named = F.broadcast(mix.sources.select(F.col("source").alias("named"), F.col("number").alias("_number")))
        held = mixed.select("doc_id", "source").join(named, F.col("source").eqNullSafe(F.col("named"))).groupBy(
            F.col("doc_id").alias("_id"), "_number").agg(F.count("*").alias("held"))
        # Rows that repeat an id are taken together.
        rows = mix.sizes.withColumn("rows", F.count("*").over(Window.partitionBy("number", "doc_id")))
        found = rows.join(held, (F.col("number") == F.col("_number")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        return found.select(*columns, (F.col("size") * F.coalesce(F.expr("held div rows"), F.lit(0))).alias("taken"))
    cuts = mix.draws.groupBy("number", "block").agg(F.collect_list("cut").alias("cuts"))
    copies = F.coalesce(F.size(F.filter("cuts", lambda cut: F.col("place") <= cut)), F.lit(0))
    return mix.sizes.join(F.broadcast(cuts), ["number", "block"], "left").select(
        *columns, (F.col("size") * F.when(F.col("cuts").isNull(), 0).otherwise(copies)).alias("taken"),
    )


def mix_sources(documents: DataFrame, seed: int = 17, mix: Mix | None = None, **options) -> DataFrame:
    """The mixed rows of ``documents``, repeated as often as drawn, shard by shard in random order.

    ``mix`` is what ``plan_mix`` decided for these documents and this seed; without it that is done first.
    """
    mix = mix or plan_mix(documents, seed=seed, **options)
    rows = documents.select(F.struct("*").alias("row"), F.col("source"), _place(seed).alias("place"))
    drawn = _numbered(rows, mix.sources).join(F.broadcast(mix.draws), ["number", "block"]).where("place <= cut")
    order = F.xxhash64(F.lit(seed + 1), F.col("place"), F.col("shard"))
    return (
        drawn.select("row", "shard", order.alias("order")).repartition(mix.shards, "shard")
        .sortWithinPartitions("shard", "order").select("row.*")
    )
