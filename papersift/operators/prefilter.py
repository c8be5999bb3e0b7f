"""Pre-filters: narrowing the corpus before scoring.

A question may carry a regular expression that paper ids must contain a match
of. The distinct patterns are tested once, each on the distinct ids that hold
the letters it requires, and the result is joined back by pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prefilter(df: DataFrame, condition=None) -> DataFrame:
    """Narrow ``df`` before scoring.

    ``condition`` is a Column, a Spark SQL predicate string, or a function
    from DataFrame to DataFrame for several stages; None keeps all rows.
    """
    if condition is None:
        return df
    if callable(condition) and not isinstance(condition, Column):
        return condition(df)
    return df.where(condition)


def id_matches(ids: Column, pattern: str) -> Column:
    """Unanchored, case-sensitive regular-expression match on ids."""
    return ids.rlike(pattern)


def required_letters(pattern: Column) -> Column:
    """Three letters that every match of ``pattern`` holds in a row; empty where none can be told.

    They are taken from plain text at the start of the pattern. The last letter
    before ``*``, ``?`` or ``{`` may be absent from a match, and so may
    everything in a pattern with alternatives.
    """
    start = F.regexp_extract(pattern, r"^\^?((?:[A-Za-z0-9_/-]|\\[./-])+)(?![*?{])", 1)
    letters = F.substring(F.replace(start, F.lit("\\")), 1, 3)
    return F.when((F.length(letters) == 3) & ~pattern.contains("|"), letters).otherwise("")


def match_patterns(ids: DataFrame, patterns: DataFrame, id_col: str = "id",
                   pattern_col: str = "id_pattern") -> DataFrame:
    """``(id, pattern)`` for every distinct id containing a match of a distinct pattern.

    Ids are indexed by every three letters they hold in a row, and a pattern is
    tested only on ids that hold its ``required_letters``. Ids that share letters
    are spread over buckets, each of which meets the pattern, so no task holds all
    of them. Null ids and null patterns match nothing. Aggregate the pairs
    directly where only counts are needed: Spark then never moves them.
    """
    buckets = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = F.transform(F.sequence(F.lit(1), F.greatest(F.length(id_col) - 2, F.lit(1))),
                       lambda at: F.col(id_col).substr(at, F.lit(3)))
    indexed = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct().select(
        id_col, F.pmod(F.xxhash64(id_col), F.lit(buckets)).cast("int").alias("_bucket"),
        F.explode(F.array_distinct(F.concat(held, F.array(F.lit(""))))).alias("_letters"))
    wanted = patterns.select(pattern_col).where(F.col(pattern_col).isNotNull()).distinct().select(
        pattern_col, required_letters(F.col(pattern_col)).alias("_letters"),
        F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_bucket"))
    return (indexed.join(wanted, ["_bucket", "_letters"])
            .where(F.expr(f"regexp(`{id_col}`, `{pattern_col}`)")).select(id_col, pattern_col))
