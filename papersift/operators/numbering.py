"""Global ordinals and shard labels without a single-task numbering.

A ``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the ordering key and sorted within
each partition, then written to the checkpoint folder so that every later
pass sees the same partitions. Each partition is counted (one row per
partition), the counts become cumulative offsets through a window over that
tiny table, and the offsets are broadcast back: its size is bounded by the
number of partitions, not by the data. A row's ordinal is its partition's
offset plus its position inside the partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papersift.session import cut_lineage

SHARD_SIZE = 10_000


def with_ordinal(df: DataFrame, order: Sequence[str], name: str = "ordinal",
                 partitions: int | None = None, rows_per_partition: int = 2_000_000) -> DataFrame:
    """Add a zero-based, gap-free ordinal following ``order`` (ascending).

    Rows must be unique on ``order`` for the result to be repeatable. Without
    ``partitions`` the number of ranges grows with the row count, so that no
    range holds much more than ``rows_per_partition`` rows.
    """
    spark = df.sparkSession
    if partitions is None:
        df = cut_lineage(df)
        rows = df.count()
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                         math.ceil(rows / rows_per_partition), 1)
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    ranged = cut_lineage(ranged)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    tagged = tagged.withColumn(
        "_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_part", "_mono", "_local", "_offset")


def shard_label(ordinal: Column, size: int = SHARD_SIZE) -> Column:
    """``<bound/1000>k`` when size is a multiple of 1,000, else ``<bound>``.

    ``bound = (ordinal div size + 1) * size``: with size 10,000, ordinals 0
    and 9,999 give ``10k``, 10,000 gives ``20k`` and 99,999 gives ``100k``.
    """
    bound = (F.floor(ordinal / F.lit(size)) + 1) * F.lit(size)
    if size % 1000 == 0:
        return F.concat((bound / 1000).cast("long").cast("string"), F.lit("k"))
    return bound.cast("long").cast("string")


def assign_shards(ids: DataFrame, key: str = "id", size: int = SHARD_SIZE) -> DataFrame:
    """``<key>, ordinal, shard`` for the distinct keys in code-point order."""
    distinct = ids.select(key).distinct()
    numbered = with_ordinal(distinct, [key])
    return numbered.select(key, "ordinal", shard_label(F.col("ordinal"), size).alias("shard"))
