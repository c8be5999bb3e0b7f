import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from papersift.llm.token_files import SHARD_TYPE, open_shard, read_token_files, token_files, write_token_files
from papersift.llm.wavelet import WaveletMatrix
from papersift.session import new_location


@pytest.mark.parametrize("size,high", [(0, 1), (1, 1), (7, 2), (1024, 50_000), (5000, 3), (4097, 1 << 20)])
def test_wavelet_matrix_answers_like_the_plain_sequence(size, high):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, high, size).astype(np.uint32)
    matrix = WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all()
    for at in rng.integers(0, size, 50) if size else []:
        value, places = int(ids[at]), np.flatnonzero(ids == ids[at])
        assert matrix.access(int(at)) == value
        assert matrix.count(value) == len(places)
        assert matrix.count(value, 3, int(at)) == (ids[3:at] == value).sum() if at >= 3 else True
        assert [matrix.locate(value, i) for i in range(min(len(places), 5))] == places[:5].tolist()
    assert matrix.count(1 << 30) == 0
    with pytest.raises(IndexError):
        matrix.access(size)


def _expected(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, out = 0, []
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_files_hold_what_the_tokenizer_gives(documents, corpus):
    assert sorted(map(tuple, token_files(documents, shard_tokens=2000).collect())) == _expected(corpus)


def test_files_without_rows_and_with_repeated_and_missing_ids(spark):
    assert token_files(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (1, "c"), (1, "c")], "doc_id long, text string")
    found = sorted((r.start, r.doc_id, r.n_tokens) for r in token_files(rows).collect())
    assert found == [(0, None, 3), (3, 1, 2), (5, 1, 2)]


def test_shards_can_be_searched(spark, documents):
    path = new_location(spark, "token_files")
    write_token_files(documents, path, shard_tokens=2000)
    for row in spark.read.schema(SHARD_TYPE).parquet(path).collect():
        ids, lengths, matrix = open_shard(row.asDict())
        tokens = matrix.decode()
        assert len(ids) == len(lengths) and lengths.sum() == len(tokens)
        assert matrix.count(1) == (tokens == 1).sum()
    assert read_token_files(spark, path).count() == documents.count()
