"""Groups of spelling variants: words one edit apart, led by the much more frequent one.

Two words that differ by one edit agree in their first or in their second half.
Words are therefore dealt out by their halves, so a task holds all words that
share one. There a bidirectional FM-index over its part of the vocabulary finds
the neighbours: one half matches as it is, the other allows an edit. A half that
very many words share is dealt into blocks, each pair of which is a task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papersift.llm.fm_index import BidirectionalIndex, one_edit_away
from papersift.llm.letters import letter_mask, letter_runs
from papersift.llm.words import lower_case, text_runs
from papersift.session import new_location, write_parquet

#: Rows of the vocabulary that one index and its questions are made from.
BLOCK = 40_000

#: Distinct words whose counts a task gathers before it hands them on.
GATHERED = 1_000_000


def count_words(documents: DataFrame, shortest: int) -> DataFrame:
    """``word``, ``n`` of all runs of Latin letters of at least ``shortest``; A to Z in lower case."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []

        def merged() -> pa.Table:
            return pa.concat_tables(waiting).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

        for batch in batches:
            for run in text_runs(batch["text"]):
                inside = letter_mask(run)
                starts, _ = letter_runs(run, inside)
                place = np.cumsum(inside)
                bounds = np.append(place[starts] - 1, place[-1:]).astype(np.int32)
                if not len(starts):
                    continue
                words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(lower_case(run.data[inside])))
                counts = words.filter(pc.greater_equal(pc.utf8_length(words), shortest)).value_counts()
                waiting.append(pa.table({"word": counts.field("values"), "n": counts.field("counts")}))
                if sum(map(len, waiting)) >= GATHERED:
                    waiting = [merged()]
                    if len(waiting[0]) >= GATHERED / 2:
                        yield from waiting.pop().to_batches()
        if waiting:
            yield from merged().to_batches()

    return documents.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_halves(words: DataFrame, block: int) -> DataFrame:
    """``front``, ``half``, ``i``, ``j``, ``asks``, ``word``, ``n``: every word as indexed and as asked.

    A word asks with both halves of its own. It is found by words one letter
    shorter or longer too, whose halves can be a letter shorter or longer.
    """
    size = F.char_length("word")
    start = lambda length: F.substring("word", F.lit(1), length)
    end = lambda length: F.expr("right(word, {})".format(length))
    role = lambda front, half, asks: F.struct(F.lit(front).alias("front"), half.alias("half"), F.lit(asks).alias("asks"))
    short, long = F.floor(size / 2).cast("int"), "int(ceil(char_length(word) / 2))"
    other = lambda odd, even: f"if(char_length(word) % 2 = 1, {odd}, {even})"
    roles = F.array(
        role(True, start(short), True), role(True, start(short), False),
        role(True, start(short + F.expr(other(1, -1))), False),
        role(False, end(long), True), role(False, end(long), False),
        role(False, end(f"{long} + {other(-1, 1)}"), False),
    )
    rows = words.select("word", "n", F.explode(roles).alias("role")).select("role.*", "word", "n").where("half <> ''")
    crowded = rows.where("NOT asks").groupBy("front", "half").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    rows = rows.join(crowded, ["front", "half"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own, every = F.pmod(F.xxhash64("word"), "blocks"), F.expr("sequence(0L, blocks - 1)")
    return rows.withColumn("own", own).withColumn("other", F.explode(every)).select(
        "front", "half", F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("i"),
        F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("j"), "asks", "word", "n")


def _blocks(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``block`` rows that part no group."""
    keys, rest = ["front", "half", "i", "j"], None
    for batch in batches:
        rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if len(rest) < block:
            continue
        last = np.ones(len(rest), bool)
        for key in keys:
            last &= pc.equal(rest[key], rest[key][-1]).to_numpy()
        whole = len(rest) - int(last.sum())
        if whole:
            yield rest.slice(0, whole)
            rest = rest.slice(whole)
    if rest is not None and len(rest):
        yield rest


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word``, ``near``, ``near_n``: all pairs of ``words`` (``word``, ``n``) one edit apart, both ways round.

    Words are distinct and have two letters or more. An edit inserts, deletes or replaces one code point.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches, block):
            targets = table.filter(pc.invert(table["asks"])).group_by("word").aggregate([("n", "min")]).sort_by("word")
            if len(targets) < 2:
                continue
            indexed, counts = targets["word"].combine_chunks(), targets["n_min"].combine_chunks()
            questions = {front: table.filter(pc.and_(table["asks"], pc.equal(table["front"], front)))["word"].combine_chunks()
                         for front in (True, False)}
            index = BidirectionalIndex(indexed, pa.concat_arrays(questions.values()))
            for front, asked in questions.items():
                if len(asked):
                    for own, near in one_edit_away(index, asked, front):
                        yield pa.RecordBatch.from_arrays([asked.take(pa.array(own)), indexed.take(pa.array(near)), counts.take(pa.array(near))],
                                                         ["word", "near", "near_n"])

    keys = ["front", "half", "i", "j"]
    pairs = _by_halves(words, block).repartition(*keys).sortWithinPartitions(*keys)
    # A letter more or less in a row of equal ones across the middle is found from both halves.
    return pairs.mapInArrow(found, "word string, near string, near_n long").repartition("word").dropDuplicates(["word", "near"])


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: the last word that each word of ``forms`` (``word``, ``form``) leads to.

    Forms lead to ever more frequent words, so there are no circles. Each round
    doubles the steps taken, and is written.
    """
    save = lambda df: write_parquet(df, new_location(forms.sparkSession, "roots"))
    roots = save(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while roots.where("moved").limit(1).count():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = save(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return roots.drop("moved")


def spelling_variants(documents: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2, block: int = BLOCK) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n`` of the words in ``documents`` (``text``).

    A word is a maximal run of Latin letters, A to Z in lower case, of at least
    ``shortest`` letters (two or more) and ``least`` occurrences ``n``. Its form is the most
    frequent word one edit away (on ties the first in code-point order), if that
    occurs at least ``ratio`` times as often; else null. Its root is where forms
    lead in the end, or the word itself. Null and empty texts have no words.
    """
    if shortest < 2:
        raise ValueError("words of a single letter have no halves")
    save = lambda df, name: write_parquet(df, new_location(documents.sparkSession, name))
    words = save(count_words(documents, shortest).where(F.col("n") >= least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words, block).groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = words.join(near, "word", "left")
    leads = -F.col("best.rank") >= ratio * F.col("n")
    found = save(joined.select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("best.rank")).alias("form_n")), "forms")
    roots = follow_forms(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
