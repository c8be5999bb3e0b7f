"""Properties of the block scorer, checked without Spark on random inputs."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from papersift.functions import hashing
from papersift.functions.hashing import scatter, scatter_rows


def _round6(x: float) -> float:
    return float(f"{x:.6f}")


vectors = st.integers(min_value=1, max_value=60).flatmap(
    lambda n: st.tuples(
        st.lists(st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=n, max_size=n),
        st.lists(st.sampled_from(list("abcdefgh")), min_size=n, max_size=n),
    ))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=12), max_size=8))
def test_batch_scatter_equals_row_scatter(rows):
    dense = scatter_rows(rows)
    for i, r in enumerate(rows):
        assert np.array_equal(dense[i], scatter(r))


def test_few_sentence_vectors_are_made_at_a_time(monkeypatch):
    monkeypatch.setattr(hashing, "VECTORS_AT_ONCE", 5)
    rng = np.random.default_rng(1)
    papers = [None if i % 7 == 3 else [rng.integers(0, 2**32, i % 4).tolist() for _ in range(i % 9)] for i in range(60)]
    column = pa.array(papers, pa.list_(pa.list_(pa.int64())))
    runs = [run.to_pylist() for run in hashing.sentence_vector_runs(iter([column.slice(0, 9), column.slice(9)]))]
    assert all(len(run) == 1 or sum(len(paper or []) for paper in run) <= 5 for run in runs)
    assert [paper for run in runs for paper in run] == [None if paper is None else scatter_rows(paper).tolist() for paper in papers]
