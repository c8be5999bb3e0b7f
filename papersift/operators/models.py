"""Model inference as DataFrame operators, with pluggable backends.

A backend is a small picklable spec with a ``model_id`` and a ``load()`` that
returns a batch function; the loaded function is cached once per Python
worker, so a model is read once per executor process, not once per batch or
row. Inference runs in Arrow batches (iterator pandas UDFs and
``mapInPandas``), and model calls are bounded by sentence count rather than
row count, since one paper can hold hundreds of sentences.

The offline backends are deterministic stand-ins that need no weights:
``HashingEncoder`` (signed feature hashing), ``LexicalReader`` (the context
sentence sharing most question words) and ``ContextEchoGenerator`` (returns
the prompt's sources, cut at the stop marker and the token limit). They test
the dataflow; they are lexical and are not a substitute for neural models.
Adapters for real models import their libraries lazily.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOADED: dict[tuple, Callable] = {}


def _loaded(spec) -> Callable:
    key = (type(spec).__name__, spec.model_id, repr(spec))
    fn = _LOADED.get(key)
    if fn is None:
        fn = spec.load()
        _LOADED[key] = fn
    return fn


# Encoders: texts -> n x width matrix.

@dataclass(frozen=True)
class HashingEncoder:
    """Signed feature hashing of lower-cased letter-or-digit tokens (MD5 prefix)."""

    model_id: str = "hash-384"
    width: int = 384

    def load(self) -> Callable[[list[str]], np.ndarray]:
        import regex

        token = regex.compile(r"[\p{L}\p{N}]+")
        width = self.width

        def encode(texts: list[str]) -> np.ndarray:
            out = np.zeros((len(texts), width))
            for i, text in enumerate(texts):
                for tok in token.findall(text.lower()):
                    h = int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16)
                    out[i, h % width] += -1.0 if h >= 2**31 else 1.0
            return out

        return encode


@dataclass(frozen=True)
class SentenceTransformerEncoder:
    """A pretrained sentence encoder, loaded from a local path or name on each worker."""

    model_id: str
    path: str
    width: int = 384

    def load(self) -> Callable[[list[str]], np.ndarray]:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as err:
            raise ImportError("the sentence-transformers package is needed for this encoder") from err
        model = SentenceTransformer(self.path)
        return lambda texts: np.asarray(model.encode(texts), dtype=np.float64)


# Readers: (questions, contexts) -> (answers, confidences).

@dataclass(frozen=True)
class LexicalReader:
    """The context sentence sharing the largest share of the question's distinct tokens."""

    model_id: str = "lexical-reader"

    def load(self) -> Callable[[list[str], list[str]], tuple[list, list]]:
        import regex

        token = regex.compile(r"[\p{L}\p{N}]+")
        cut = regex.compile(r"(?<=[.!?]) +")
        edge = regex.compile(r"\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\Z")

        def read(questions: list, contexts: list) -> tuple[list, list]:
            answers, scores = [], []
            for q, ctx in zip(questions, contexts):
                wanted = set(token.findall(q.lower())) if q else set()
                if not wanted or not ctx:
                    answers.append(None)
                    scores.append(None)
                    continue
                best = None
                for i, piece in enumerate(cut.split(ctx)):
                    s = regex.sub(r"[\r\n]", " ", edge.sub("", piece))
                    share = len(set(token.findall(s.lower())) & wanted) / len(wanted)
                    if best is None or share > best[0]:
                        best = (share, i, s)
                answers.append(best[2])
                scores.append(float(best[0]))
            return answers, scores

        return read


@dataclass(frozen=True)
class QuestionAnsweringReader:
    """A pretrained extractive reader, loaded on each worker."""

    model_id: str
    path: str

    def load(self):
        try:
            from transformers import pipeline
        except ImportError as err:
            raise ImportError("the transformers package is needed for this reader") from err
        qa = pipeline("question-answering", model=self.path, tokenizer=self.path)

        def read(questions, contexts):
            answers, scores = [], []
            for q, c in zip(questions, contexts):
                if not q or not c:
                    answers.append(None)
                    scores.append(None)
                    continue
                out = qa(question=q, context=c)
                answers.append(out["answer"])
                scores.append(float(out["score"]))
            return answers, scores

        return read


# Generators: (prompts, max_tokens, stop) -> texts.

@dataclass(frozen=True)
class ContextEchoGenerator:
    """Test double: the text between the prompt's source delimiters, cut at the stop marker and token limit."""

    model_id: str = "context-echo"
    open_mark: str = "<<<\n"
    close_mark: str = "\n>>>"

    def load(self):
        def generate(prompts: list, max_tokens: int, stop: str | None) -> list:
            out = []
            for p in prompts:
                if p is None:
                    out.append(None)
                    continue
                start = p.find(self.open_mark)
                end = p.find(self.close_mark, start + len(self.open_mark)) if start >= 0 else -1
                text = p[start + len(self.open_mark):end] if start >= 0 and end >= 0 else ""
                if stop:
                    text = text.split(stop, 1)[0]
                out.append(" ".join(text.split()[:max_tokens]))
            return out

        return generate


@dataclass(frozen=True)
class LlamaCppGenerator:
    """A local quantised chat model, loaded on each worker."""

    model_id: str
    path: str
    context_window: int = 4096
    threads: int = 8

    def load(self):
        try:
            from llama_cpp import Llama
        except ImportError as err:
            raise ImportError("the llama-cpp-python package is needed for this generator") from err
        llm = Llama(model_path=self.path, n_ctx=self.context_window, n_threads=self.threads, verbose=False)

        def generate(prompts, max_tokens, stop):
            return [None if p is None else
                    llm(p, max_tokens=max_tokens, stop=[stop] if stop else None, echo=False)["choices"][0]["text"]
                    for p in prompts]

        return generate


# Operators.

def embed_sentences(docs: DataFrame, encoder, sentences: str = "sentences", out: str = "embeddings",
                    max_sentences_per_call: int = 4096) -> DataFrame:
    """One vector per sentence, aligned with ``sentences``, plus the encoder's ``model_id``.

    Each Arrow batch of papers is cut into runs of rows holding at most
    ``max_sentences_per_call`` sentences (a paper longer than that is its own
    run); each run is encoded in one call and yielded at once, so a worker
    holds the vectors of one run, not of the whole batch.
    """
    spec = encoder

    def runs(batch: pd.Series):
        start, held = 0, 0
        for i, s in enumerate(batch):
            n = 0 if s is None else len(s)
            if i > start and held + n > max_sentences_per_call:
                yield batch.iloc[start:i]
                start, held = i, 0
            held += n
        if start < len(batch):
            yield batch.iloc[start:]

    @F.pandas_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = _loaded(spec)
        for batch in batches:
            for run in runs(batch):
                flat = [str(x) for s in run if s is not None for x in s]
                matrix = encode(flat) if flat else np.zeros((0, 0))
                rows, at = [], 0
                for s in run:
                    n = 0 if s is None else len(s)
                    rows.append(None if s is None else [matrix[j] for j in range(at, at + n)])
                    at += n
                yield pd.Series(rows)

    return docs.withColumn(out, _embed(F.col(sentences))).withColumn("model_id", F.lit(spec.model_id))


def embed_queries(queries: DataFrame, encoder, text: str = "text", out: str = "embedding") -> DataFrame:
    """The encoder's vector of each whole question text (unsplit); null text gives null."""
    spec = encoder

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = _loaded(spec)
        for batch in batches:
            present = [t for t in batch if t is not None]
            matrix = encode(present) if present else np.zeros((0, 0))
            rows, at = [], 0
            for t in batch:
                if t is None:
                    rows.append(None)
                else:
                    rows.append(matrix[at])
                    at += 1
            yield pd.Series(rows)

    return queries.withColumn(out, _embed(F.col(text)))


def extract_answers(contexts: DataFrame, reader, question: str = "question",
                    context: str = "context") -> DataFrame:
    """The input rows plus ``answer`` and ``confidence`` from the reader.

    Every input column passes through, so no join back to the input is needed.
    """
    spec = reader
    schema = T.StructType(list(contexts.schema.fields) + [
        T.StructField("answer", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
    ])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = _loaded(spec)
        for pdf in batches:
            answers, scores = read(list(pdf[question]), list(pdf[context]))
            yield pdf.assign(answer=answers, confidence=pd.Series(scores, index=pdf.index, dtype="float64"))

    return contexts.mapInPandas(run, schema)


def generate_answers(prompts: DataFrame, generator, max_tokens: int = 256, stop: str | None = None,
                     prompt: str = "prompt", partitions: int | None = None) -> DataFrame:
    """The input rows plus ``answer``, the generator's completion of each prompt (not echoing it).

    Generation is slow per row, so ``partitions`` spreads prompts over more
    tasks than the input has.
    """
    spec = generator
    schema = T.StructType(list(prompts.schema.fields) + [T.StructField("answer", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        generate = _loaded(spec)
        for pdf in batches:
            yield pdf.assign(answer=generate(list(pdf[prompt]), max_tokens, stop))

    rows = prompts.repartition(partitions) if partitions else prompts
    return rows.mapInPandas(run, schema)


def confident(confidence: Column, threshold: float = 0.5) -> Column:
    """Confident when the score reaches the threshold; null is not confident."""
    return F.coalesce(confidence >= F.lit(threshold), F.lit(False))
