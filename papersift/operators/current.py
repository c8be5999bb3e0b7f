"""One current record per paper.

The lake keeps every landing of a paper: repeats of the same record and later
landings with a revised text. A paper's current record is its landing with the
latest ``landed_at``; among distinct rows tied on it, the one with the greatest
abstract in code-point order, nulls lowest.

This is a keyed ``max`` over a struct whose first fields are the ordering
keys. It runs as a partial aggregate before the shuffle, so a paper landed a
million times costs one row per map task, not one task holding all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papersift.functions.timestamps import parse_landing_time


def current_records(
    records: DataFrame,
    columns: Sequence[str] = ("abstract",),
    key: str = "id",
    count_landings: bool = False,
) -> DataFrame:
    """``key``, ``landed_at`` (parsed), the chosen ``columns`` of the current record.

    With ``count_landings`` a ``landings`` column counts all input rows of
    the key, repeats included.
    """
    rest = [c for c in columns if c not in ("abstract", key, "landed_at")]
    latest = F.struct(
        parse_landing_time(F.col("landed_at")).alias("_ts"),
        F.col("abstract").alias("_abstract"),
        *[F.col(c).alias(c) for c in rest],
    )
    aggs = [F.max(latest).alias("_cur")]
    if count_landings:
        aggs.append(F.count(F.lit(1)).alias("landings"))
    out = records.groupBy(key).agg(*aggs)
    picked = [F.col("_cur._ts").alias("landed_at")]
    if "abstract" in columns:
        picked.append(F.col("_cur._abstract").alias("abstract"))
    picked += [F.col(f"_cur.{c}").alias(c) for c in rest]
    if count_landings:
        picked.append(F.col("landings"))
    return out.select(F.col(key), *picked)


def distinct_ids(records: DataFrame, key: str = "id") -> DataFrame:
    """The distinct keys of ``records`` as a one-column table."""
    return records.select(key).distinct()


def latest_run(
    runs: DataFrame,
    key: Sequence[str],
    order: str,
    columns: Sequence[str],
) -> DataFrame:
    """Per ``key``, the columns of the row with the greatest ``order``.

    Rows equal in key and order are copies, so which copy wins does not matter;
    the remaining columns still break ties so the result is repeatable.
    """
    latest = F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in columns if c != order])
    out = runs.groupBy(*key).agg(F.max(latest).alias("_run"))
    return out.select(*key, *[F.col(f"_run.{c}").alias(c) for c in [order, *[c for c in columns if c != order]]])
