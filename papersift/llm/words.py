"""Words of UTF-8 texts as NumPy arrays: where they lie and what they hash to.

Every corpus operator here works on words of whole texts. An Arrow batch of
texts is one buffer of bytes with offsets, so word boundaries, case folding
and word hashes are computed for all texts of a run at once, without a Python
call per word. Runs hold a bounded number of bytes; only a single text longer
than that makes a longer run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a run's arrays take about 40 bytes per byte.
RUN_BYTES = 1_000_000

#: Odd multiplier of the polynomial word hash, its inverse modulo 2**64, and
#: one random 64-bit value for each byte.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    members = np.zeros(256, bool)
    for first, last in ranges:
        members[first : last + 1] = True
    return members


_IDENTITY = np.arange(256, dtype=np.uint8)
_LOWER = _IDENTITY.copy()
_LOWER[65:91] += 32

#: Bytes that belong to words: all but ASCII white space, or ASCII letters and
#: digits with every non-ASCII character.
NOT_SPACE = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the letters A to Z in lower case."""
    return _LOWER[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the SplitMix64 finaliser)."""
    values = values.astype(np.uint64, copy=True)
    with np.errstate(over="ignore"):
        values ^= values >> np.uint64(30)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        values ^= values >> np.uint64(27)
        values *= np.uint64(0x94D049BB133111EB)
        values ^= values >> np.uint64(31)
    return values


class TextRun:
    """Some consecutive texts of a batch as one array of bytes.

    ``first`` is the number of the run's first text in its batch; ``offsets``
    bounds each text within ``data``. A null text is an empty one.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[TextRun]:
    """Cut a batch of texts into runs of about ``run_bytes`` bytes of whole texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + run_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        low, high = offsets[start], offsets[stop]
        yield TextRun(data[low:high], offsets[start : stop + 1] - low, start)
        start = stop


class Words:
    """The words of a run: byte spans ``starts``/``ends`` and the text each lies in.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, run: TextRun, members: np.ndarray = NOT_SPACE, lower: bool = True):
        self.run = run
        inside = members[run.data]
        step = np.diff(inside.astype(np.int8), prepend=0, append=0)
        # A text's first and last bytes bound words too: texts follow each other without a gap.
        cuts = run.offsets[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(inside))])
        cuts = cuts[inside[cuts] & inside[cuts - 1]]
        self.starts, self.ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
        if len(cuts):
            self.starts = np.sort(np.concatenate([self.starts, cuts]))
            self.ends = np.sort(np.concatenate([self.ends, cuts]))
        self.bounds = np.searchsorted(self.starts, run.offsets)
        self._fold = _LOWER if lower else _IDENTITY
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        """Number of the text that each word lies in."""
        return np.repeat(np.arange(len(self.run)), self.counts)

    def hashes(self, ends: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes; with ``ends``, of its bytes up to there."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        with np.errstate(over="ignore"):
            if self._sums is None:
                values = (_BYTE_VALUES[self._fold])[self.run.data]
                self._sums = np.zeros(len(values) + 1, np.uint64)
                np.cumsum(values * _powers(_BASE, len(values)), out=self._sums[1:])
            ends = self.ends if ends is None else ends
            sums = self._sums[ends] - self._sums[self.starts]
            return mix(sums * _powers(_INVERSE, len(self._sums))[self.starts])


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for the next run unless very many."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        size = max(count, RUN_BYTES + 1)
        with np.errstate(over="ignore"):
            known = np.full(size, base, np.uint64)
            known[0] = 1
            np.cumprod(known, out=known)
        if size <= 4 * RUN_BYTES:
            _POWERS[base] = known
    return known[:count]


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """One hash for each row of a matrix of hashes; order within the row counts."""
    out = np.full(len(rows), rows.shape[1], np.uint64)
    with np.errstate(over="ignore"):
        for column in rows.T:
            out = (out + column) * np.uint64(_BASE)
            out ^= out >> np.uint64(29)
    return mix(out)


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive values; entry ``i`` covers ``i`` to ``i + size - 1``."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    return row_hashes(np.lib.stride_tricks.sliding_window_view(hashes, size))


def shingle_hashes(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles within texts, and each one's first word.

    A text with words, but fewer than ``size``, has its whole word sequence as
    its only shingle.
    """
    firsts = np.arange(len(words))
    last = words.bounds[1:][words.text_of] if len(words) else firsts
    whole = firsts + size <= last
    values = sequence_hashes(hashes, size)
    firsts = firsts[whole]
    values = values[firsts] if len(firsts) else np.zeros(0, np.uint64)
    counts = words.counts
    for length in np.unique(counts[(counts > 0) & (counts < size)]):
        at = words.bounds[:-1][counts == length]
        rows = hashes[at[:, None] + np.arange(length)]
        firsts = np.concatenate([firsts, at])
        values = np.concatenate([values, row_hashes(rows)])
    order = np.argsort(firsts, kind="stable")
    return values[order], firsts[order]
