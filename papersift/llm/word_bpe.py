"""Byte-pair encoding and decoding with arrays of adjacent ranks.

A word starts as one part per byte. Next to its parts lies the rank of each
adjacent pair among the tokenizer's merges. As long as some pair has a rank,
the word's lowest one is found by a scan, the boundary inside that pair is
deleted, and the ranks beside it are looked up anew. Words are short, so a scan
costs less than keeping a heap; all distinct words of a run with the same number
of parts go through these steps together, as rows of one array. The rare word
of more than SHORT parts is merged with a heap.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papersift.llm.words import NOT_SPACE, text_runs

#: Most parts of a word that is merged by scans.
SHORT = 64

#: Bytes of text whose distinct words are encoded together.
ENCODED_BYTES = 4_000_000

#: The rank of a pair that no merge joins.
_NONE = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class WordBpe:
    """A tokenizer file's byte-pair encoding: splits words, merges their bytes, names the tokens."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [merge if isinstance(merge, list) else merge.split(" ") for merge in merges]
        end = spec["model"].get("end_of_word_suffix") or ""
        self._special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        names = vocabulary | self._special
        self.names: list[str | None] = [None] * (max(names.values()) + 1)
        for name, number in names.items():
            self.names[number] = name
        characters = byte_characters()
        self._inner = np.array([vocabulary[c] for c in characters], np.int64)
        self._last = np.array([vocabulary[c + end] for c in characters], np.int64)
        pairs = np.array([(vocabulary[a] << 32) + vocabulary[b] for a, b in merges], np.int64)
        self._rank_of = np.argsort(pairs, kind="stable").astype(np.int32)
        self._pairs = pairs[self._rank_of]
        self._joined = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        # White space has been cut away before; a line break stands between the words, tabs around a special token.
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self._split = regex.compile(rf"\n|\t[0-9]+\t|{split}")

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left << 32) + right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._rank_of[at], _NONE)

    def _merge_rows(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words with equally many parts; yields which rows are done, and their tokens."""
        rows, ranks = np.arange(len(parts)), self._ranks(parts[:, :-1], parts[:, 1:])
        while len(rows):
            if not ranks.shape[1]:
                yield rows, parts
                return
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            done = lowest == _NONE
            if done.any():
                yield rows[done], parts[done]
                rows, parts, ranks, at, lowest = (x[~done] for x in (rows, parts, ranks, at, lowest))
            each, width = np.arange(len(rows)), parts.shape[1] - 1
            parts[each, at] = self._joined[lowest]
            stays = np.ones(parts.shape, bool)
            stays[each, at + 1] = False
            parts = parts[stays].reshape(len(rows), width)
            stays = np.ones(ranks.shape, bool)
            stays[each, at] = False
            ranks = ranks[stays].reshape(len(rows), width - 1)
            for beside in (at - 1, at):
                own = np.flatnonzero((beside >= 0) & (beside < width - 1))
                ranks[own, beside[own]] = self._ranks(parts[own, beside[own]], parts[own, beside[own] + 1])

    def _merge_long(self, parts: list[int]) -> list[int]:
        """Merge one long word: a heap of ranked pairs over parts linked to their neighbours."""
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        ranks = self._ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(rank, at, parts[at], parts[at + 1]) for at, rank in enumerate(ranks) if rank < _NONE]
        heapq.heapify(heap)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            other = after[at]
            if parts[at] != left or other == len(parts) or parts[other] != right:
                continue
            parts[at], parts[other], after[at] = int(self._joined[rank]), -1, after[other]
            if after[at] < len(parts):
                before[after[at]] = at
            for first, second in ((before[at], at), (at, after[at])):
                if first >= 0 and second < len(parts):
                    rank = int(self._ranks(np.array(parts[first]), np.array(parts[second])))
                    if rank < _NONE:
                        heapq.heappush(heap, (rank, first, parts[first], parts[second]))
        return [part for part in parts if part >= 0]

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """The tokens of each word, as split off and normalised before."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        lengths, done = np.diff(offsets), []
        for length in np.unique(lengths[lengths > 0]):
            own = np.flatnonzero(lengths == length)
            parts = self._inner[data[offsets[own][:, None] + np.arange(length)]]
            parts[:, -1] = self._last[data[offsets[own] + length - 1]]
            if length > SHORT:
                done += [(own[i : i + 1], np.array([self._merge_long(parts[i].tolist())])) for i in range(len(own))]
            else:
                done += [(own[rows], tokens) for rows, tokens in self._merge_rows(parts)]
        counts = np.zeros(len(words), np.int64)
        for own, tokens in done:
            counts[own] = tokens.shape[1]
        ends = np.concatenate([[0], np.cumsum(counts)])
        flat = np.zeros(ends[-1], np.int32)
        for own, tokens in done:
            flat[ends[own][:, None] + np.arange(tokens.shape[1])] = tokens
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))

    def encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        """The tokens of each piece of text between white space."""
        text = "\n".join(pieces) + "\n"
        for number, token in enumerate(self._special):
            text = text.replace(token, f"\t{number}\t")
        # Letters are lower-cased one by one: a capital sigma becomes the same letter everywhere.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = pa.array(self._split.findall(text), pa.string()).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        tokens = self.encode_words(pa.array(["" if word[0] in "\n\t" else word for word in distinct], pa.string()))
        special = [i for i, word in enumerate(distinct) if word[0] == "\t"]
        if special:
            known, tokens = list(self._special.values()), tokens.to_pylist()
            for i in special:
                tokens[i] = [known[int(distinct[i])]]
            tokens = pa.array(tokens, pa.list_(pa.int32()))
        ends = np.cumsum(pc.list_value_length(tokens).to_numpy()[words.indices.to_numpy()])
        breaks = pc.equal(words.indices, distinct.index("\n")).to_numpy(zero_copy_only=False)
        return pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], ends[breaks]]), pa.int32()), tokens.take(words.indices).flatten()
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Tokens of each text, in arrays of some consecutive texts."""
        for run in text_runs(texts, ENCODED_BYTES):
            inside = NOT_SPACE[run.data]
            starts = inside.copy()
            starts[1:] &= ~inside[:-1]
            firsts = run.offsets[:-1][np.diff(run.offsets) > 0]
            starts[firsts] = inside[firsts]
            place = np.concatenate([[0], np.cumsum(inside)])  # of each byte once white space is gone
            bounds = np.append(place[:-1][starts], place[-1]).astype(np.int32)
            pieces = pa.StringArray.from_buffers(
                len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(run.data[inside])
            ).dictionary_encode()
            tokens = self.encode_pieces(pieces.dictionary.to_pylist())
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(tokens).to_numpy()[pieces.indices.to_numpy()])])
            pieces_before = np.concatenate([[0], np.cumsum(starts)])[run.offsets]
            yield pa.ListArray.from_arrays(pa.array(ends[pieces_before], pa.int32()), tokens.take(pieces.indices).flatten())

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The tokens' names, joined by spaces; numbers without a name are left out."""
        names = pa.array(self.names, pa.string())
        flat = tokens.flatten()
        known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(names)))
        named = names.take(pc.if_else(known, flat, None))
        if named.null_count:
            rows = [[name for name in row if name is not None] if row is not None else None
                    for row in pa.ListArray.from_arrays(_from_zero(tokens), named, mask=tokens.is_null()).to_pylist()]
            return pc.binary_join(pa.array(rows, pa.list_(pa.string())), " ")
        return pc.binary_join(pa.ListArray.from_arrays(_from_zero(tokens), named, mask=tokens.is_null()), " ")


def _from_zero(lists: pa.ListArray) -> pa.Array:
    """Offsets of ``lists`` into its flattened values, where null rows hold none."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())


_TOKENIZERS: dict[int, WordBpe] = {}


def _shared_tokenizer(documents: DataFrame, path: str | None):
    """A function that gives a task the tokenizer of the file ``path``, read once per worker."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def tokenizer() -> WordBpe:
        key = hash(shared.value)
        if key not in _TOKENIZERS:
            _TOKENIZERS[key] = WordBpe(shared.value)
        return _TOKENIZERS[key]

    return tokenizer


def encode_texts(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``tokens`` (array of int) of every row of ``documents`` (``doc_id``, ``text``).

    ``tokenizer`` is the file of a byte-level BPE tokenizer with word ends that
    drops white space and case; by default ``word_bpe_49k.json`` in the folder
    TOKENIZER_DIR. A null text is an empty one and has no tokens. Ids may be of
    any type, null or repeated; other columns are left out.
    """
    shared = _shared_tokenizer(documents, tokenizer)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for tokens in shared().encode(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(tokens)), tokens], ["doc_id", "tokens"])
                first += len(tokens)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        encoded, f"doc_id {kind}, tokens array<int>"
    )


def decode_tokens(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``tokens`` and their ``decoded`` text, for every row of ``encoded``.

    The text is the tokens' names joined by spaces, as a tokenizer file without
    a decoder has it. Null tokens give null, an empty list an empty text.
    """
    shared = _shared_tokenizer(encoded, tokenizer)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["tokens"], shared().decode(batch["tokens"])], ["doc_id", "tokens", "decoded"]
            )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "tokens").mapInArrow(decoded, f"doc_id {kind}, tokens array<int>, decoded string")
