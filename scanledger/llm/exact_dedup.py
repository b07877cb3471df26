"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, with one row per distinct text ever seen.  A
new batch is reduced to one row per digest, anti-joined with the index (both sides lie in the same
buckets, so the index isn't shuffled) and what is left is appended.  The index then tells for
every document which one stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanledger.llm.common import read
from scanledger.session import fresh_folder

#: Stands for a missing id, so that ids can be compared; it is below every real one.
NO_ID = -(1 << 63)


def digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 as 32 bytes; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


class DigestIndex:
    """A digest index in a folder that all executors share; opening it again continues it."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digests_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table}
            (digest BINARY, keep_id BIGINT, group_size BIGINT, batch STRING) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'""")

    def add(self, docs: DataFrame, batch: str) -> None:
        """Append the digests of ``docs`` that the index lacks.

        Of equal texts in a batch the row with the largest ``doc_id`` stays.  Adding a batch again
        after a stop changes nothing, since its digests are known by then.
        """
        own = docs.select(digest(F.col("text")).alias("digest"), F.coalesce("doc_id", F.lit(NO_ID)).alias("id"))
        groups = own.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        fresh = groups.join(self.spark.table(self.table).hint("merge"), "digest", "left_anti")
        (fresh.withColumn("batch", F.lit(batch)).repartition(self.buckets, "digest")
         .write.insertInto(self.table))

    def rows(self) -> DataFrame:
        """The index as plain files: joins with it deal out both sides, so Spark can split hot digests."""
        schema = "digest BINARY, keep_id BIGINT, group_size BIGINT, batch STRING"
        return self.spark.read.schema(schema).parquet(self.path)


def decisions(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """One row per document: which row of its text stays, and whether it is this one.

    Texts that an earlier batch held are not kept.  If a row with the same id and text is repeated,
    one of them is kept.  An empty table gives no rows.  ``group_size`` counts rows in the batch that first held the text.
    """
    own = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), digest(F.col("text")).alias("digest"))
    # Numbered before the join, so that Spark can still split the rows of a frequent digest there.
    copy = F.row_number().over(Window.partitionBy("digest", "id").orderBy(F.lit(1)))
    return own.withColumn("copy", copy).join(index.rows(), "digest").select(
        "doc_id", F.when(F.col("keep_id") > NO_ID, F.col("keep_id")).alias("keep_id"), "group_size",
        ((F.col("batch") == batch) & (F.col("id") == F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def survivors(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """The documents that stay, with all their columns; each text is shuffled once."""
    own = docs.select(F.struct("*").alias("row"), digest(F.col("text")).alias("digest"),
                      F.coalesce("doc_id", F.lit(NO_ID)).alias("keep_id"))
    first = index.rows().where(F.col("batch") == batch).select("digest", "keep_id")
    copy = F.row_number().over(Window.partitionBy("digest", "keep_id").orderBy(F.lit(1)))
    return own.join(first, ["digest", "keep_id"]).withColumn("copy", copy).where("copy = 1").select("row.*")


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate all documents as the first batch of a new index."""
    docs = read(spark, folder, "documents")
    index = DigestIndex(spark, fresh_folder(spark, "digest-index"))
    index.add(docs, "documents")
    return decisions(docs, index, "documents")
