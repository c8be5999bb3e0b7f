"""Corpus projections and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_documents(df: DataFrame, id_col: str = "id", text_col: str = "abstract",
                      keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, text`` plus the ``keep`` columns (metadata wanted by later filters)."""
    return df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *keep)


def filter_by_source(df: DataFrame, source: str | None = None) -> DataFrame:
    """Rows whose ``source`` equals ``source``; None or empty keeps all rows.

    An equality on a column, so Parquet scans receive it as a pushed filter.
    """
    if not source:
        return df
    return df.where(F.col("source") == source)


def get_document(df: DataFrame, doc_id: str) -> DataFrame:
    """``doc_id, text`` of one document (no row when unknown)."""
    return df.where(F.col("doc_id") == doc_id).select("doc_id", "text")
