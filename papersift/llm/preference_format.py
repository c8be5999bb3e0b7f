"""Format preference pairs for training.

The chosen and the rejected conversation of a pair usually start alike. Their
longest common run of turns is rendered once, as the prompt; what follows in
each becomes its completion, in segments that say whether they are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(side: str) -> Column:
    turn = F.when(F.col("side") == side, F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    return F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _rendered(turns: Column, end: str) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(end))), "")


def _segments(turns: Column, end: str) -> Column:
    """Two segments per turn: the header, never trained on, and the text, trained on if the assistant's."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["text"], F.lit(end)).alias("text"), (t["role"] == "assistant").alias("trained")),
    )))


def format_preferences(pairs: DataFrame, end: str = "<|end|>\n") -> DataFrame:
    """One row per pair: ``pair_id``, ``prompt``, ``prompt_turns``, ``chosen`` and ``rejected``.

    ``pairs`` has a row per turn: ``pair_id``, ``side`` (``chosen`` or
    ``rejected``), ``turn``, ``role`` and ``text``. Turns are alike if role and
    text are; null counts as empty. ``chosen`` and ``rejected`` are arrays of
    ``(text, trained)``, which joined to the prompt give the conversation. If one
    conversation starts with the whole other one, the other's completion is
    empty; ``usable`` says whether both sides have something to train on. Turns
    that repeat a number keep an order by role and text.
    """
    both = pairs.groupBy("pair_id").agg(_turns("chosen").alias("c"), _turns("rejected").alias("r"))
    longest = F.greatest(F.size("c"), F.size("r"))
    differing = F.filter(F.sequence(F.lit(0), longest), lambda i: ~F.get("c", i).eqNullSafe(F.get("r", i)))
    both = both.withColumn("same", F.coalesce(F.get(differing, F.lit(0)), longest))
    rest = lambda side: _segments(F.slice(side, F.col("same") + 1, longest + 1), end)
    trained = lambda side: F.exists(side, lambda s: s["trained"])
    return both.select(
        "pair_id", _rendered(F.slice("c", F.lit(1), F.col("same")), end).alias("prompt"), F.col("same").alias("prompt_turns"),
        rest("c").alias("chosen"), rest("r").alias("rejected"),
    ).withColumn("usable", trained("chosen") & trained("rejected"))
