"""A bidirectional FM-index over a vocabulary, searched for words that are one edit away.

The words stand in sorted order in one circular text, each followed by a
delimiter. All places that begin with the same pattern are neighbours in the
sorted order of suffixes, so a pattern is an interval of suffix ranks. One table
of rank counts extends the interval by a letter in front; a second index, over
the reversed words, extends it behind. Both intervals are kept in step, so a
search can start in the middle of a word and grow to either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _symbols(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and the bounds of each word."""
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    return points, np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy())]).astype(np.int64)


class _Ranks:
    """Rank counts over the letters in front of each suffix; ``text`` holds sorted words, each ended by a 0."""

    def __init__(self, text: np.ndarray, alphabet: int):
        ends = np.flatnonzero(text == 0)
        # A delimiter sorts by the word behind it; the last one stands before the first word.
        rank = text + len(ends) - 1
        rank[ends] = (np.arange(len(ends)) + 1) % len(ends)
        step = 1
        while True:
            values, rank = np.unique(rank * (len(text) + alphabet) + np.roll(rank, -step), return_inverse=True)
            if len(values) == len(text):
                break
            step *= 2
        front = np.empty(len(text), np.int64)
        front[rank] = np.roll(text, 1)
        counts = np.zeros((len(text) + 1, alphabet + 1), np.int32)
        counts[np.arange(1, len(text) + 1), front + 1] = 1
        np.cumsum(counts, axis=0, out=counts)
        #: below[i, c]: letters less than c among the first i.
        self.below = np.cumsum(counts, axis=1, out=counts)
        self.first = self.below[-1]


class BidirectionalIndex:
    """The index of distinct ``words`` in code-point order; ``asked`` only adds its letters to the alphabet."""

    def __init__(self, words: pa.Array, asked: pa.Array):
        points, bounds = _symbols(words)
        self.letters = np.unique(np.concatenate([points, _symbols(asked)[0]]))
        text = np.insert(np.searchsorted(self.letters, points) + 1, bounds[1:], 0)
        backwards = pc.utf8_reverse(words)
        points, bounds = _symbols(backwards.take(pc.sort_indices(backwards)))
        reverse = np.insert(np.searchsorted(self.letters, points) + 1, bounds[1:], 0)
        alphabet = len(self.letters) + 1
        self.size, self.front, self.behind = len(text), _Ranks(text, alphabet), _Ranks(reverse, alphabet)


def _extend(side: _Ranks, at: np.ndarray, other: np.ndarray, size: np.ndarray, letter: np.ndarray):
    """The intervals after growing by one letter on ``side``: its own start, the other side's, and the size."""
    low, high = side.below[at, letter], side.below[at + size, letter]
    inside = side.below[at, letter + 1] - low
    return side.first[letter] + inside, other + high - low, side.below[at + size, letter + 1] - high - inside


def one_edit_away(index: BidirectionalIndex, words: pa.Array, front_exact: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (asked word, indexed word) that differ by one letter inserted, deleted or replaced.

    A word falls into halves, the first one shorter if they differ. With
    ``front_exact`` the first half matches as it is and the edit lies in the
    second; otherwise the other way round. Both searches together find all pairs.
    """
    points, bounds = _symbols(words)
    text = np.append(np.searchsorted(index.letters, points) + 1, 0)
    middle = bounds[:-1] + np.diff(bounds) // 2
    # Both walks lead from the middle to the ends: the first letter, the direction and the number of letters.
    leftwards, rightwards = (middle - 1, -1, middle - bounds[:-1]), (middle, 1, bounds[1:] - middle)
    exact, edited = (leftwards, rightwards) if front_exact else (rightwards, leftwards)
    near, far = (index.front, index.behind) if front_exact else (index.behind, index.front)

    def letter(walk: tuple, asked: np.ndarray, step: np.ndarray) -> np.ndarray:
        first, way, count = walk
        return np.where(step < count[asked], text[np.minimum(np.maximum(first[asked] + way * step, 0), len(text) - 1)], 0)

    def matched(side: _Ranks, walk: tuple, asked, at, other, size, step) -> Iterator[tuple]:
        """Extend by the rest of the walk and the delimiter behind it; yields what is left of those that end."""
        while len(asked):
            at, other, size = _extend(side, at, other, size, letter(walk, asked, step))
            ended, alive = step == walk[2][asked], size > 0
            yield tuple(x[alive & ended] for x in (asked, at, other, size))
            asked, at, other, size, step = (x[alive & ~ended] for x in (asked, at, other, size, step + 1))

    everyone, zero = np.arange(len(words)), np.zeros(len(words), np.int64)
    parts = list(matched(near, exact, everyone, zero, zero, np.full(len(words), index.size), zero))
    if not parts:
        return
    asked, far_at, at, size = (np.concatenate(x) for x in zip(*parts))
    step = np.zeros(len(asked), np.int64)
    while len(asked):
        own, following = letter(edited, asked, step), letter(edited, asked, step + 1)
        low, high = far.below[at], far.below[at + size]
        counts = np.diff(high, axis=1) - np.diff(low, axis=1)
        counts[:, 0] = 0
        counts[np.arange(len(asked)), own] = 0  # of equal letters in a row, only the last is edited
        state, new = np.nonzero(counts)
        grown = (
            asked[state], far.first[new] + low[state, new + 1] - low[state, new],
            far_at[state] + high[state, new] - low[state, new], counts[state, new],
        )
        replaced = own[state] > 0
        deleted = (own > 0) & (own != following)
        edits = [
            (*grown, step[state]),
            (*(x[replaced] for x in grown), step[state][replaced] + 1),
            tuple(x[deleted] for x in (asked, at, far_at, size, step + 1)),
        ]
        for found, at_far, at_near, _ in matched(far, edited, *(np.concatenate(x) for x in zip(*edits))):
            if len(found):
                yield found, at_near if front_exact else at_far
        at, far_at, size = _extend(far, at, far_at, size, own)
        alive = (own > 0) & (size > 0)
        asked, at, far_at, size, step = (x[alive] for x in (asked, at, far_at, size, step + 1))
