"""Byte-pair encoding equals the tokenizers library's, also for odd texts, and decodes the same."""

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from papersift.llm import word_bpe
from papersift.sources.tables import read_table

ODD_TEXTS = [
    "", None, " \t\r\n", "Hello, World's best!! 123 I'LL don't", "ΑΣ ΟΔΟΣ İstanbul ẞ éa x y\x1cz q",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>", "x" * 500 + " " + "abcde" * 100, "😀😀 日本語 ½ ²³ ́a",
    "''s 's' 'LLL", "\x00\x01 a\x00b", "the the the", "\n", "\t0\t",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_odd_texts_encode_and_decode_as_in_the_library(spark, library):
    rows = [(i, text, 1, "x") for i, text in enumerate(ODD_TEXTS)] + [(None, "the", 1, "x"), (1, "twice", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int, decoded string")
    found = word_bpe.decode_tokens(word_bpe.encode_texts(docs)).collect()
    expected = [(row[0], library.encode(row[1] or "", add_special_tokens=False).ids) for row in rows]
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted([(r.doc_id, r.tokens) for r in found], key=key) == sorted(expected, key=key)
    assert all(r.decoded == library.decode(r.tokens, skip_special_tokens=False) for r in found)


def test_whole_documents_encode_as_in_the_library(spark, library, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text")
    texts = dict(docs.collect())
    for row in word_bpe.encode_texts(docs).collect():
        assert row.tokens == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids


def test_long_words_merge_alike_by_scans_and_by_heap(library, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = word_bpe.WordBpe(file.read())
    words = pa.array(["internationalization", "aaaaaaaaaaa", "thethethe", "zqzq"])
    scanned = encoder.encode_words(words)
    monkeypatch.setattr(word_bpe, "SHORT", 2)
    assert encoder.encode_words(words).equals(scanned)


def test_empty_tables_and_text_ids(spark):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert word_bpe.decode_tokens(word_bpe.encode_texts(empty)).collect() == []
    named = spark.createDataFrame([("a", "of the")], "doc_id string, text string")
    assert word_bpe.encode_texts(named).first().doc_id == "a"


def test_null_and_unknown_tokens_decode(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [-1, 320, 10**8])], "doc_id long, tokens array<int>")
    found = {r.doc_id: r.decoded for r in word_bpe.decode_tokens(rows).collect()}
    assert found[1] is None and found[2] == "" and " " not in found[3] and found[3]
