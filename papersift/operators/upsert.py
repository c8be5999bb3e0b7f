"""Keyed writes of a store: replace whole rows, or merge supplied fields.

Plain Parquet has no ``MERGE``; both operators return the new store as a
DataFrame to be written to a new location, never over the one being read.
Both are idempotent: applying the same updates twice gives the same store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _check_unique(updates: DataFrame, key: Sequence[str]) -> None:
    dupes = updates.groupBy(*key).count().where(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError(f"updates hold a key more than once: {list(key)}")


def upsert_replace(target: DataFrame, updates: DataFrame, key: str | Sequence[str] = "doc_id",
                   check_unique: bool = False) -> DataFrame:
    """New keys are inserted; existing rows are replaced whole.

    Fields the update does not carry become null (so stale vectors drop).
    """
    keys = [key] if isinstance(key, str) else list(key)
    if check_unique:
        _check_unique(updates, keys)
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates, allowMissingColumns=True)


def upsert_merge(target: DataFrame, updates: DataFrame, key: str | Sequence[str] = "doc_id",
                 check_unique: bool = False) -> DataFrame:
    """Supplied fields are added or overwritten by key; other fields are kept.

    A key present only in the updates gets nulls for the target's other
    fields. A supplied null overwrites.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if check_unique:
        _check_unique(updates, keys)
    supplied = [c for c in updates.columns if c not in keys]
    t = target.withColumn("_in_target", F.lit(True))
    u = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in supplied]).withColumn(
        "_in_update", F.lit(True))
    joined = t.join(u, keys, "full_outer")
    cols = [F.col(k) for k in keys]
    for c in target.columns:
        if c in keys:
            continue
        if c in supplied:
            cols.append(F.when(F.col("_in_update"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    cols += [F.col(f"_new_{c}").alias(c) for c in supplied if c not in target.columns]
    return joined.select(*cols)
