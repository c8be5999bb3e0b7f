"""End-to-end jobs, each a function of ``(spark, root)`` over a folder of tables.

Some jobs have a DuckDB statement of what they return, kept as a ``.sql``
file beside the job's modules and named after the job; the tests run both and
compare. A streaming job whose final result equals a batch job shares that
job's statement.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

# Jobs whose result is stated by another job's SQL.
SHARED_SQL = {
    "stream_preprocess_lake": "preprocess_lake",
}


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what job ``name`` returns."""
    with open(os.path.join(_HERE, f"{SHARED_SQL.get(name, name)}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    """Jobs that have a DuckDB statement."""
    files = [f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql")]
    return sorted(files + list(SHARED_SQL))
