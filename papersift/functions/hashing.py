"""The offline hashing encoder: signed feature hashing of tokens.

A text becomes a 384-wide vector that starts as zeros. For each occurrence of
a token (a maximal run of letters or digits of the lower-cased text), ``h`` is
the value of the first 8 hex digits of the MD5 digest of its UTF-8 bytes; the
vector gets -1 at index ``h mod 384`` when ``h >= 2^31``, else +1 (Weinberger
et al., 2009). Integer components keep dot products exact.

Tokenising and hashing run as JVM expressions; only the scatter of hashes into
dense vectors is a vectorised Arrow UDF, since Spark has no expression that
adds into an array by index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papersift.functions.text import tokens

HASH_WIDTH = 384
HASH_MODEL_ID = "hash-384"
_SIGN_BIT = 2**31

#: Sentence vectors that a task makes at a time; only a longer paper has more.
VECTORS_AT_ONCE = 2048


def token_hashes(text: Column) -> Column:
    """``array<bigint>``: the 32-bit MD5 prefix of each token occurrence."""
    return F.transform(
        tokens(text), lambda t: F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("bigint")
    )


def sentence_token_hashes(sentences: Column) -> Column:
    """``array<array<bigint>>``: token hashes of every sentence, in order."""
    return F.transform(sentences, token_hashes)


def scatter(hashes: np.ndarray, width: int = HASH_WIDTH) -> np.ndarray:
    """Dense vector of one list of token hashes."""
    h = np.asarray(hashes, dtype=np.int64)
    vec = np.zeros(width, dtype=np.float64)
    if h.size:
        np.add.at(vec, h % width, np.where(h >= _SIGN_BIT, -1.0, 1.0))
    return vec


def scatter_rows(rows, width: int = HASH_WIDTH) -> np.ndarray:
    """Dense ``len(rows) x width`` matrix of many lists of token hashes."""
    lengths = np.fromiter((0 if r is None else len(r) for r in rows), dtype=np.int64, count=len(rows))
    out = np.zeros((len(rows), width), dtype=np.float64)
    if lengths.sum() == 0:
        return out
    flat = np.concatenate([np.asarray(r, dtype=np.int64) for r in rows if r is not None and len(r)])
    row_of = np.repeat(np.arange(len(rows)), lengths)
    np.add.at(out, (row_of, flat % width), np.where(flat >= _SIGN_BIT, -1.0, 1.0))
    return out


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def hashes_to_vector(hashes: pd.Series) -> pd.Series:
    """Dense vector of each row's token hashes; null stays null."""
    dense = scatter_rows([h if h is not None else [] for h in hashes])
    return pd.Series([None if h is None else dense[i] for i, h in enumerate(hashes)])


def sentence_vectors(papers: pa.Array) -> pa.Array:
    """Dense vectors of each paper's sentences, given as token hashes; null stays null."""
    sentences = papers.flatten()
    counts, lengths = (pc.fill_null(pc.list_value_length(lists), 0).to_numpy() for lists in (papers, sentences))
    hashes = sentences.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    cells = np.repeat(np.arange(len(sentences)), lengths) * HASH_WIDTH + hashes % HASH_WIDTH
    values = np.bincount(cells, np.where(hashes >= _SIGN_BIT, -1.0, 1.0), len(sentences) * HASH_WIDTH).astype(np.float64)
    vectors = pa.ListArray.from_arrays(pa.array(np.arange(len(sentences) + 1) * HASH_WIDTH, pa.int32()), pa.array(values))
    ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pa.ListArray.from_arrays(ends, vectors, mask=papers.is_null())


def sentence_vector_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``sentence_vectors`` of runs of papers with about VECTORS_AT_ONCE sentences, so that few vectors are held."""
    for papers in batches:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(papers), 0).to_numpy())
        start, before = 0, 0
        while start < len(papers):
            stop = max(int(np.searchsorted(ends, before + VECTORS_AT_ONCE, "right")), start + 1)
            yield sentence_vectors(papers.slice(start, stop - start))
            start, before = stop, ends[stop - 1]


@F.arrow_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def hashes_to_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Dense vectors of each row's per-sentence token hashes; null stays null."""
    yield from sentence_vector_runs(batches)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def hashed_cosines(texts: pd.Series, sentences: pd.Series) -> pd.Series:
    """Cosine of each row's text with each of its sentences, all given as token hashes; NaN for a zero vector.

    Only the texts become dense vectors; the sentences, many more, stay sparse.
    """
    dense = scatter_rows(list(texts))
    counts = [0 if s is None else len(s) for s in sentences]
    flat = [hashes for s in sentences if s is not None for hashes in s]
    n, row = len(flat), np.repeat(np.arange(len(counts)), counts)
    h = np.concatenate([np.zeros(0, np.int64), *flat]).astype(np.int64)
    owner = np.repeat(np.arange(n), [len(hashes) for hashes in flat]).astype(np.int64)
    cells, at = np.unique(owner * HASH_WIDTH + h % HASH_WIDTH, return_inverse=True)
    values = np.bincount(at, np.where(h >= _SIGN_BIT, -1.0, 1.0), len(cells))
    owner, index = np.divmod(cells, HASH_WIDTH)
    dots = np.bincount(owner, values * dense[row[owner], index], n)
    norms = np.sqrt((dense * dense).sum(axis=1))[row] * np.sqrt(np.bincount(owner, values * values, n))
    cosines = np.divide(dots, norms, out=np.full(n, np.nan), where=norms > 0)
    ends = np.cumsum(counts)
    return pd.Series([cosines[end - count:end] for end, count in zip(ends, counts)], dtype=object)


def hash_encode(text: Column) -> Column:
    """``array<double>``: the hashing encoder's vector of a whole text."""
    return hashes_to_vector(token_hashes(text))


def hash_encode_sentences(sentences: Column) -> Column:
    """``array<array<double>>``: one hashing-encoder vector per sentence."""
    return hashes_to_vectors(sentence_token_hashes(sentences))
