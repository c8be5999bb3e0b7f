"""Runs of Latin letters in UTF-8 texts: A to Z in either case, and U+00C0 to U+00FF."""

from __future__ import annotations

import numpy as np

from papersift.llm.words import TextRun

_ASCII_LETTER = np.isin(np.arange(256) | 32, np.arange(ord("a"), ord("z") + 1)) & (np.arange(256) < 128)


def letter_mask(run: TextRun) -> np.ndarray:
    """Which bytes belong to letters. U+00C0 to U+00FF are the byte C3 and the one after it."""
    inside = _ASCII_LETTER[run.data]
    lead = run.data == 0xC3
    inside |= lead
    inside[1:] |= lead[:-1]
    return inside


def letter_runs(run: TextRun, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each maximal run of letters within a text."""
    texts = np.unique(run.offsets)
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
    before[texts[texts < len(inside)]] = False
    after[texts[texts > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
