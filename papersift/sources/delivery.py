"""Raw JSON-lines deliveries: validation, quarantine reasons and parsing.

A line is accepted when it is exactly one JSON object whose top-level ``id``
is a JSON string that is not empty after trimming. Spark's JSON readers
stop at the end of the first value and ignore what follows, so acceptance is
decided by a strict parse in a vectorised Arrow UDF; the fields themselves are
read in the JVM with ``from_json`` and the dump's declared schema, never an
inferred one.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papersift.sources.tables import DUMP_SCHEMA, LAKE_RENAMES

# Spark's JSON parser refuses very long numbers and texts and deep nesting unless told otherwise.
JSON_LIMITS = {name: str(2**31 - 1) for name in ("maxNumLen", "maxNestingDepth", "maxStringLen")}

REASONS = ("blank", "malformed", "missing_id", "bad_id")

_VERDICT = T.StructType([T.StructField("reason", T.StringType()), T.StructField("id", T.StringType())])


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _verdict(line: str | None) -> tuple[str | None, str | None]:
    if line is None or not line.strip():
        return "blank", None
    try:
        # Only the syntax of numbers matters here, so they are not converted.
        obj = json.loads(line, parse_int=len, parse_float=len, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    value = obj.get("id")
    if value is None:
        return "missing_id", None
    if not isinstance(value, str) or not value.strip():
        return "bad_id", None
    try:
        value.encode()
    except UnicodeEncodeError:  # half of a surrogate pair, which no text can hold
        return "bad_id", None
    return None, value.strip()


@F.pandas_udf(_VERDICT)
def line_verdict(lines: pd.Series) -> pd.DataFrame:
    """``struct<reason, id>``: the rejection reason (null when accepted) and trimmed id."""
    verdicts = [_verdict(line) for line in lines]
    return pd.DataFrame(verdicts, columns=["reason", "id"])


@F.pandas_udf(T.ArrayType(T.StringType()))
def field_names(lines: pd.Series) -> pd.Series:
    """The distinct top-level names of each accepted line, in code-point order."""
    names = (json.loads(line, parse_int=len, parse_float=len) for line in lines)
    # Half of a surrogate pair can stand in a name, but not in a column.
    return pd.Series([sorted({name.encode(errors="replace").decode() for name in found}) for found in names], dtype=object)


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason`` (null for accepted lines) and ``id`` (trimmed) to each line."""
    v = line_verdict(F.col(line_col))
    # A line that only the record parser gives up on must not land empty.
    lost = F.col("_v.reason").isNull() & parse_record(F.col(line_col))["id"].isNull()
    checked = lines.withColumn("_v", v).withColumn("_lost", lost)
    return checked.select(
        "*", F.when(F.col("_lost"), F.lit("malformed")).otherwise(F.col("_v.reason")).alias("reason"),
        F.when(~F.col("_lost"), F.col("_v.id")).alias("id")).drop("_v", "_lost")


def parse_record(line: Column) -> Column:
    """The dump's fields of one line as a struct (declared schema)."""
    return F.from_json(line, DUMP_SCHEMA, JSON_LIMITS)


def version_count(versions: Column) -> Column:
    """Entries of ``versions``; 0 when absent or null."""
    return F.when(versions.isNull(), F.lit(0)).otherwise(F.size(versions)).cast("int")


def accepted_records(lines: DataFrame, classified: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted lines with the record's fields, under lake column names.

    ``id`` is the trimmed id; every other dump field is kept as written.
    Pass ``classified=True`` when ``lines`` already carries ``reason`` and ``id``.
    ``keep`` names further columns of ``lines`` to pass on.
    """
    verdicts = lines if classified else classify_lines(lines)
    parsed = verdicts.where(F.col("reason").isNull()).withColumn("_r", parse_record(F.col("line")))
    fields = [f.name for f in DUMP_SCHEMA.fields if f.name != "id"]
    return parsed.select(
        "line_no", "line", "id", *keep,
        *[F.col(f"_r.`{f}`").alias(LAKE_RENAMES.get(f, f)) for f in fields],
    )


def latest_line_per_id(lines: DataFrame) -> DataFrame:
    """For an id on several accepted lines, the one with the greatest ``line_no``; parsed once it is chosen."""
    accepted = classify_lines(lines).where(F.col("reason").isNull())
    latest = accepted.groupBy("id", "reason").agg(F.max(F.struct("line_no", "line")).alias("_l"))
    return accepted_records(latest.select("id", "reason", "_l.*"), classified=True)


def distinct_accepted(verdicts: DataFrame) -> DataFrame:
    """``line``, ``id``, ``reason`` (null) and the first ``line_no`` of each distinct accepted line."""
    accepted = verdicts.where(F.col("reason").isNull())
    return accepted.groupBy("line", "id", "reason").agg(F.min("line_no").alias("line_no"))


def rejected_lines(lines: DataFrame, classified: bool = False) -> DataFrame:
    """``line_no, line, reason`` of every line that cannot be landed."""
    verdicts = lines if classified else classify_lines(lines)
    return verdicts.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
