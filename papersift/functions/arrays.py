"""Array helpers that behave the same whatever the session's SQL dialect settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def size_or_null(arr: Column | str) -> Column:
    """Number of elements; null for a null array.

    Spark's ``size`` returns -1 for null when ANSI mode is off, which would
    pass for a count; this form is null in every mode.
    """
    col = F.col(arr) if isinstance(arr, str) else arr
    return F.when(col.isNotNull(), F.size(col))
