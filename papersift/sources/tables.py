"""Reading the service's tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<root>/<name>.parquet``. Reads are
lazy: Catalyst prunes columns and pushes filters into the scan, so callers
select what they need and nothing else is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Fields of one raw paper record as the dump writes them (JSON field names).
VERSION_TYPE = T.StructType(
    [T.StructField("version", T.StringType()), T.StructField("created", T.StringType())]
)

DUMP_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("submitter", T.StringType()),
        T.StructField("authors", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("comments", T.StringType()),
        T.StructField("journal-ref", T.StringType()),
        T.StructField("doi", T.StringType()),
        T.StructField("report-no", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("license", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("versions", T.ArrayType(VERSION_TYPE)),
        T.StructField("update_date", T.StringType()),
        T.StructField("authors_parsed", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

# Lake column names: the dump's fields with dashes turned into underscores.
LAKE_RENAMES = {"journal-ref": "journal_ref", "report-no": "report_no"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_store(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Scan a written store or lake in any format Spark reads."""
    return spark.read.format(fmt).options(**options).load(path)
