"""Landing stamps.

The loader writes local landing times as ISO text without a zone, with an
optional fraction of a second, e.g. ``2024-06-04T19:38:02.486611``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_landing_time(text: Column) -> Column:
    """ISO text without zone to TIMESTAMP_NTZ; a timestamp stays as it is, anything else gives null."""
    parsed = F.typeof(text).startswith("timestamp") | text.cast("string").rlike(ISO_LOCAL)
    return F.when(parsed, text.try_cast("timestamp_ntz"))


def stamp_ingest_time(df, at=None, name: str = "landed_at"):
    """Add one landing time for the whole run.

    ``at`` (a datetime or ISO text) makes reruns repeatable; without it the
    session's current local time is used, evaluated once per query.
    """
    value = F.localtimestamp() if at is None else F.lit(at).cast("timestamp_ntz")
    return df.withColumn(name, value)
