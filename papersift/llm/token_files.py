"""Token ids of a corpus in searchable binary files.

Documents are sorted by id over the cluster, encoded where they lie, and packed
into shards of a bounded number of tokens. A shard is one compressed Parquet
file with one row: the bit planes of a wavelet matrix over its tokens, and the
ids and token counts of its documents. A token can be read, counted or located
in a shard without unpacking it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.llm.wavelet import WaveletMatrix
from papersift.llm.words import ALPHANUMERIC, NOT_SPACE, lower_case, text_runs
from papersift.session import new_location

#: Tokens of a shard, unless its last document is longer.
SHARD_TOKENS = 4_000_000

#: Pieces whose ids a worker remembers, about 150 bytes each.
REMEMBERED = 500_000

#: Bytes of text whose distinct pieces are looked up together.
ENCODED_BYTES = 2_000_000

#: A text can be cut between an ASCII letter or digit and ASCII punctuation, but not at an
#: apostrophe, which may open a suffix such as 's.
_LETTER = ALPHANUMERIC & (np.arange(256) < 128)
_PUNCTUATION = NOT_SPACE & ~ALPHANUMERIC & (np.arange(256) > 32) & (np.arange(256) < 127) & (np.arange(256) != ord("'"))

SHARD_TYPE = (
    "shard long, n_tokens long, doc_ids binary, known_ids binary, lengths binary, "
    "planes array<binary>, ranks array<binary>, zeros array<long>"
)

_ARROW_TYPES = {
    "shard": pa.int64(), "n_tokens": pa.int64(), "doc_ids": pa.binary(), "known_ids": pa.binary(), "lengths": pa.binary(),
    "planes": pa.list_(pa.binary()), "ranks": pa.list_(pa.binary()), "zeros": pa.list_(pa.int64()),
}


class PieceEncoder:
    """Encode texts piece by piece with a tokenizer that drops white space and case.

    Such a tokenizer never joins text across white space, or letters with
    punctuation, so each distinct piece between them is encoded once and its ids
    are copied wherever it occurs. Texts that hold one of the tokenizer's
    special tokens are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        # A task has one core, and every thread of the tokenizer would keep memory of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}

    def _new(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in encoded]

    def _ids(self, pieces: list[str]) -> list[bytes]:
        new = [piece for piece in pieces if piece not in self._known]
        if len(self._known) + len(new) > REMEMBERED:
            self._known, new = {}, pieces
        for first in range(0, len(new), 10_000):
            part = new[first : first + 10_000]
            self._known.update(zip(part, self._new(part)))
        return [self._known[piece] for piece in pieces]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token ids of each run of texts, and how many each of its texts has."""
        special = np.zeros(len(texts), bool)
        for token in self._special:
            special |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        for run in text_runs(texts, ENCODED_BYTES):
            if special[run.first : run.first + len(run)].any():
                whole = self._new(texts.slice(run.first, len(run)).fill_null("").to_pylist())
                yield np.frombuffer(b"".join(whole), np.uint32), np.array([len(ids) // 4 for ids in whole])
                continue
            inside = NOT_SPACE[run.data]
            letter, mark = _LETTER[run.data], _PUNCTUATION[run.data]
            cut = np.zeros(len(run.data) + 1, bool)
            cut[1:-1] = ~inside[:-1] | letter[1:] & mark[:-1] | mark[1:] & letter[:-1]
            cut[run.offsets] = True
            place = np.zeros(len(cut), np.int32)  # of each byte once white space is gone
            np.cumsum(inside, dtype=np.int32, out=place[1:])
            cut[:-1] &= inside
            cut[-1] = True
            bounds = place[cut]
            data = lower_case(run.data[inside])
            pieces = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
            ids = self._ids(pieces.dictionary.to_pylist())
            flat, piece = np.frombuffer(b"".join(ids), np.uint32), pieces.indices.to_numpy()
            lengths = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
            first, count = (np.cumsum(lengths, dtype=np.int32) - lengths)[piece], lengths[piece]
            ends = np.zeros(len(piece) + 1, np.int32)
            np.cumsum(count, dtype=np.int32, out=ends[1:])
            at = np.arange(ends[-1], dtype=np.int32)
            at += np.repeat(first - ends[:-1], count)
            yield flat[at], np.diff(ends[np.searchsorted(bounds, place[run.offsets])])


_ENCODERS: dict[int, PieceEncoder] = {}


def _encoder(tokenizer_json: str) -> PieceEncoder:
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(tokenizer_json)
    return _ENCODERS[key]


def with_end(tokens: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """``tokens`` with the id ``end`` after each text's."""
    return np.insert(tokens, np.cumsum(lengths), np.uint32(end)) if len(lengths) else tokens


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str | None = None, end: int = 1, shard_tokens: int = SHARD_TOKENS,
    by_id: bool = True,
) -> None:
    """Encode ``documents`` (``doc_id``, ``text``) in ascending id order into shards below ``path``.

    With ``by_id`` off they stay in the order that they lie in, as a mix needs.

    ``tokenizer`` is the file of a tokenizer that drops white space and case; by default
    ``word_bpe_49k.json`` in the folder TOKENIZER_DIR. Each text is followed by
    the id ``end``; a null text is an empty one. A null id comes first; rows
    with the same id follow each other in any order.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(tokenizer, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, waiting, total = _encoder(shared.value), 0, [], 0
        partition = TaskContext.get().partitionId()

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate([w[3] for w in waiting]))
            row = {
                "shard": (partition << 32) + number, "n_tokens": matrix.length,
                "doc_ids": np.concatenate([w[0] for w in waiting]).tobytes(),
                "known_ids": np.concatenate([w[1] for w in waiting]).tobytes(),
                "lengths": np.concatenate([w[2] for w in waiting]).astype(np.int64).tobytes(),
                "planes": [p.tobytes() for p in matrix.planes], "ranks": [r.tobytes() for r in matrix.ranks],
                "zeros": matrix.zeros,
            }
            return pa.RecordBatch.from_pydict({k: pa.array([row[k]], t) for k, t in _ARROW_TYPES.items()})

        for batch in batches:
            # Copies: a slice of the batch would keep all its texts in memory until the shard is full.
            ids = batch["doc_id"].fill_null(0).to_numpy().astype(np.int64)
            known, first = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False), 0
            for tokens, lengths in encoder.encode(batch["text"]):
                own = slice(first, first + len(lengths))
                waiting.append((ids[own], known[own], lengths + 1, with_end(tokens, lengths, end)))
                first, total = own.stop, total + len(tokens) + len(lengths)
                if total >= shard_tokens:
                    yield shard()
                    number, waiting, total = number + 1, [], 0
        if waiting:
            yield shard()

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if by_id:
        texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = texts.mapInArrow(packed, SHARD_TYPE)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def open_shard(row: dict) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Document ids, token counts and wavelet matrix of a shard's row."""
    known = np.frombuffer(row["known_ids"], bool)
    ids = [int(i) if k else None for i, k in zip(np.frombuffer(row["doc_ids"], np.int64), known)]
    matrix = WaveletMatrix(
        row["n_tokens"], [np.frombuffer(p, np.uint8) for p in row["planes"]],
        [np.frombuffer(r, np.uint32) for r in row["ranks"]], list(row["zeros"]),
    )
    return ids, np.frombuffer(row["lengths"], np.int64), matrix


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` of every document in the files below ``path``.

    ``start`` counts the tokens of all documents before; ``ids_crc32`` is the
    checksum of the document's ids as little-endian 32-bit integers. The driver
    holds two numbers per shard.
    """
    shards = spark.read.schema(SHARD_TYPE).parquet(path)
    rows = sorted(shards.select("shard", "n_tokens").collect())
    starts = dict(zip([r[0] for r in rows], np.cumsum([0, *(r[1] for r in rows)]).tolist()))
    shared = spark.sparkContext.broadcast(starts)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                ids, lengths, matrix = open_shard(row)
                data, ends = memoryview(matrix.decode().astype("<u4").tobytes()), np.cumsum(lengths)
                sums = [zlib.crc32(data[4 * (end - n) : 4 * end]) for end, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(ends - lengths + shared.value[row["shard"]]), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return shards.mapInArrow(unpacked, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(documents: DataFrame, **options) -> DataFrame:
    """Write ``documents`` as token files in the shared folder and return what the files hold."""
    path = new_location(documents.sparkSession, "token_files")
    write_token_files(documents, path, **options)
    return read_token_files(documents.sparkSession, path)
