"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to
one row per digest, a sort-merge anti-join leaves the digests that the index
lacks, and these are appended. The index side of that join is read bucket by
bucket and never shuffled, so a batch costs its own size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papersift.session import new_location, write_parquet

INDEX_COLUMNS = "digest BINARY, keep_id BIGINT, n_chars INT"

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def open_index(spark: SparkSession, path: str, buckets: int = 64) -> str:
    """Name of the digest index stored below ``path``, which is created if new.

    An index keeps the number of buckets that it was created with.
    """
    name = f"text_digests_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} ({INDEX_COLUMNS}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return name


def digests(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the text without white space, and ``n_chars`` of the text; null is empty."""
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256))
    return documents.select("doc_id", digest.alias("digest"), F.length(text).alias("n_chars"))


def add_to_index(batch: DataFrame, index: str, buckets: int = 64) -> None:
    """Append the texts of ``batch`` (as from ``digests``) that ``index`` does not hold.

    Of equal texts the longest stays, then the one with the smallest id.
    """
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order")))
    first = batch.groupBy("digest").agg(best.alias("best")).select(
        "digest", (-F.col("best.order")).alias("keep_id"), F.col("best.n_chars").alias("n_chars")
    )
    known = batch.sparkSession.table(index).select("digest")
    new = first.join(known.hint("merge"), "digest", "left_anti")
    new.repartition(buckets, "digest").sortWithinPartitions("digest").write.insertInto(index)


def deduplicate(documents: DataFrame, path: str, buckets: int = 64) -> DataFrame:
    """Add ``documents`` to the index below ``path`` and say for each row which row stays.

    Returns ``doc_id``, ``keep_id`` (the indexed document with the same text),
    ``group_size`` (rows of this batch with that text), ``kept`` and ``digest``.
    A row stays if the index names its id; texts indexed by an earlier batch
    keep that batch's document.
    """
    spark = documents.sparkSession
    batch = write_parquet(digests(documents), new_location(spark, "digests"))
    index = open_index(spark, path, buckets)
    add_to_index(batch, index, buckets)
    sizes = batch.groupBy("digest").agg(F.count("*").alias("group_size"))
    # Read as plain files: a text with very many copies can then be split over tasks.
    keepers = spark.read.schema(INDEX_COLUMNS).parquet(path).select("digest", "keep_id")
    keepers = write_parquet(sizes.join(keepers, "digest"), new_location(spark, "keepers"))
    return batch.join(keepers, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
