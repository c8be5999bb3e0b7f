"""Where jobs keep what they write.

Every job that materialises a table (a lake, a store, hits, a quarantine) or
cuts lineage writes below the shared folder that the session names in
``spark.checkpoint.dir``. On a cluster that folder must be on shared storage;
only a local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def workspace(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for it "
                "before running jobs on a cluster"
            )
        folder = tempfile.mkdtemp(prefix="papersift-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A folder below the workspace that no earlier run has used."""
    return f"{workspace(spark)}/papersift/{name}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  compression: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from it.

    Reading back cuts the lineage, so a lost executor later re-reads files
    instead of recomputing the whole plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder."""
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)
