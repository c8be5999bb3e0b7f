"""A bounded filter of 64-bit keys: says no only to keys that are not in it.

The bits are set and packed on the executors; the driver gets whole pieces of
the bitmap, never keys, and no more than MOST_BITS bits however many keys there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each key, as long as MOST_BITS (64 MB) allow; beyond that more other keys pass.
BITS_PER_KEY = 16
MOST_BITS = 1 << 29

#: Parts in which the driver fetches the bitmap.
FETCHES = 4

_PIECE = 32768  # bits in one value of bitmap_construct_agg


class KeyFilter:
    """Which of some uint64 keys may be in the table that the filter was built from."""

    def __init__(self, pieces: dict[int, bytes], bits: int):
        self._shift = np.uint64(64 - bits.bit_length() + 1)
        self._bytes = np.zeros(bits // 8, np.uint8)
        for piece, data in pieces.items():
            self._bytes[piece * _PIECE // 8 : (piece + 1) * _PIECE // 8] = np.frombuffer(data, np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots = keys >> self._shift
        return (self._bytes[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def key_filter(keys: DataFrame, most_bits: int = MOST_BITS) -> KeyFilter:
    """A filter of the column ``key`` (bigint, evenly spread over all values)."""
    wanted = keys.count() * BITS_PER_KEY
    bits = min(max(_PIECE, 1 << (wanted - 1).bit_length() if wanted else 0), most_bits)
    slots = keys.select(F.shiftrightunsigned("key", 64 - bits.bit_length() + 1).alias("slot"))
    pieces = slots.groupBy(F.expr(f"slot div {_PIECE}").alias("piece")).agg(
        F.bitmap_construct_agg(F.col("slot") % _PIECE).alias("data"))
    # The driver fetches one partition at a time, with a job for each.
    return KeyFilter({row.piece: bytes(row.data) for row in pieces.repartition(FETCHES).toLocalIterator()}, bits)


def rows_that_may_match(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``rows`` without most of those whose column ``name`` is not among the ``ids`` (one column).

    A filter in front of a join: rows that match nothing are dropped where they are read, not shuffled.
    """
    held = rows.sparkSession.sparkContext.broadcast(key_filter(ids.select(F.xxhash64(ids.columns[0]).alias("key"))))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(batch.num_columns - 1).to_numpy().view(np.uint64)
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(held.value.may_hold(keys)))

    return rows.select("*", F.xxhash64(name).alias("_key")).mapInArrow(kept, rows.schema)
