"""Wavelet matrix: a sequence of token ids as bit planes that can be searched.

The top bit of every id is the first plane; ids with a 0 there then go before
those with a 1, keeping their order, and the next bit makes the next plane
(Claude, Navarro and Ordóñez, 2015). With the number of ones before every
block of each plane, any token can be read, counted in a range, or located by
one step per plane, without unpacking the sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bits between two stored counts of ones.
RANK_BITS = 512

_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


@dataclass
class WaveletMatrix:
    """``planes`` are packed bits, top bit first; ``ranks`` the ones before each RANK_BITS bits."""

    length: int
    planes: list[np.ndarray]
    ranks: list[np.ndarray]
    zeros: list[int]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Encode ``ids`` (unsigned integers) in as many planes as the largest needs."""
        width = max(int(ids.max()).bit_length(), 1) if len(ids) else 1
        rows = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes, ranks, zeros = [], [], []
        for bit in range(width - 1, -1, -1):
            ones = (rows >> bit & 1).astype(bool)
            plane = np.packbits(ones)
            planes.append(plane)
            blocks = np.add.reduceat(_ONES[plane], np.arange(0, max(len(plane), 1), RANK_BITS // 8), dtype=np.int64) if len(plane) else np.zeros(0, np.int64)
            ranks.append(np.concatenate([[0], np.cumsum(blocks)]).astype(np.uint32))
            zeros.append(len(rows) - int(ranks[-1][-1]))
            rows = np.concatenate([rows[~ones], rows[ones]])
        return cls(len(ids), planes, ranks, zeros)

    def decode(self) -> np.ndarray:
        """The whole sequence, undoing one plane's order after the other."""
        rows = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.length).astype(bool)
            before = np.empty_like(rows)
            before[~ones] = rows[: self.zeros[level]]
            before[ones] = rows[self.zeros[level] :] | rows.dtype.type(1 << (len(self.planes) - 1 - level))
            rows = before
        return rows.astype(np.uint32)

    def _ones_before(self, level: int, at: int) -> int:
        block, plane = at // RANK_BITS, self.planes[level]
        first, last = block * RANK_BITS // 8, at // 8
        count = int(self.ranks[level][block]) + int(_ONES[plane[first:last]].sum())
        return count + (int(_ONES[plane[last] >> (8 - at % 8)]) if at % 8 else 0)

    def access(self, at: int) -> int:
        """The id at place ``at``."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for level, plane in enumerate(self.planes):
            one = int(plane[at // 8]) >> (7 - at % 8) & 1
            ones = self._ones_before(level, at)
            at = self.zeros[level] + ones if one else at - ones
            value = value << 1 | one
        return value

    def _range(self, value: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` in [start, stop) lie after the last plane."""
        if value < 0 or value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            low, high = self._ones_before(level, start), self._ones_before(level, stop)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, stop = self.zeros[level] + low, self.zeros[level] + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``value`` occurs in [start, stop)."""
        low, high = self._range(value, start, self.length if stop is None else stop)
        return high - low

    def locate(self, value: int, number: int) -> int:
        """Place of the occurrence ``number`` (from 0) of ``value``."""
        low, high = self._range(value, 0, self.length)
        if not 0 <= number < high - low:
            raise IndexError(number)
        at = low + number
        for level in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, one, at - self.zeros[level] if one else at)
        return at

    def _select(self, level: int, one: int, number: int) -> int:
        """Place of bit ``number`` (from 0) among a plane's ones or zeros."""
        ranks = self.ranks[level].astype(np.int64)
        before = ranks if one else np.arange(len(ranks)) * RANK_BITS - ranks
        block = int(np.searchsorted(before[:-1], number, "right")) - 1
        first = block * RANK_BITS
        bits = np.unpackbits(self.planes[level][first // 8 : first // 8 + RANK_BITS // 8])[: self.length - first]
        return first + int(np.flatnonzero(bits == one)[number - int(before[block])])
