"""Raw dumps and the lake on files: reading JSON lines, landing records by shard.

A dump is one or more JSON-lines files on any Hadoop file system. Lines are
read as text and validated strictly (see ``papersift.sources.delivery``), so a
dump read from files and a dump held as a table of lines land the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.session import cut_lineage
from papersift.sources import delivery


def read_json_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """``line_no, line, source_file``: every line of the files under ``path``.

    ``line_no`` is unique per run (not consecutive across files); globs and
    folders work as in ``spark.read.text``; ``recursive`` also reads
    subfolders of a lake that is not partitioned by folder name.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    text = reader.text(path)
    return text.select(
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
    )


def read_json_corpus(spark: SparkSession, path: str, recursive: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse a JSON-lines dump with the declared dump schema.

    Returns ``(records, rejects)``: accepted records under lake column names
    (trimmed ``id``, every other field as written) and rejected lines with
    their reason. Nothing is dropped silently.
    """
    lines = read_json_lines(spark, path, recursive)
    verdicts = delivery.classify_lines(lines)
    records = delivery.accepted_records(verdicts, classified=True)
    return records, delivery.rejected_lines(verdicts, classified=True)


def land_raw(df: DataFrame, path: str, fmt: str = "json", partition: str = "shard",
             key: Sequence[str] | None = None) -> DataFrame:
    """Append records, all fields kept, to ``path`` in folders by ``partition``.

    One file per task and folder instead of one object per record. The lake
    is append-only: with ``key``, records whose key is already in the lake
    are skipped, so rerunning a landing after a stop adds only what is
    missing and never repeats a record; nothing already landed is removed.
    Returns the records appended.
    """
    spark = df.sparkSession
    fresh = df
    if key:
        try:
            landed = spark.read.format(fmt).schema(df.schema).load(path).select(*key)
            fresh = df.join(landed, list(key), "left_anti")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    fresh = cut_lineage(fresh)
    fresh.write.partitionBy(partition).format(fmt).mode("append").save(path)
    return fresh


def source_folder(path_col: Column) -> Column:
    """The parent folder of a file path, URI scheme kept intact (``s3a://b/x/f.json`` gives ``s3a://b/x``)."""
    return F.regexp_replace(path_col, r"/[^/]*$", "")


def tag_source(df: DataFrame, path: str | None = None, name: str = "source") -> DataFrame:
    """Add the folder the records came from: ``path`` when given, else each row's file folder."""
    if path is not None:
        return df.withColumn(name, F.lit(path.rstrip("/")))
    return df.withColumn(name, source_folder(F.col("_metadata.file_path")))
