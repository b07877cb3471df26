"""Sharding by rendezvous hashing: each record goes to the shard that scores highest for its key.

A shard's score depends on the key and that shard alone, so adding a shard moves only the records
that the new one wins, and removing one moves only its own.  With weights, a shard's expected share
is its weight over the sum of all weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.llm.common import read, running_total


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard number of a key; null keys count as one key.  Weights must be above 0."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def score(shard: int, weight: float) -> Column:
        # A uniform number in (0, 1) from 53 bits of the hash of key and shard.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Slots follow a hash of the key; rows that repeat a key are in the same shard, next to each
    other.  Columns of the input named ``shard`` or ``slot`` are replaced.
    """
    placed = rows.drop("shard", "slot").select(F.struct("*").alias("row"), shard_of(F.col(key), weights).alias("shard"),
                                               F.xxhash64(F.lit("slot"), F.col(key)).alias("_order"), F.lit(1).alias("_one"))
    return running_total(placed, "shard", "_order", "_one", "slot").select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``shard=<n>/`` folders; each file holds ``rows_per_file`` consecutive slots at most."""
    files = sharded.withColumn("_file", F.floor(F.col("slot") / rows_per_file))
    (files.repartition("shard", "_file").sortWithinPartitions("shard", "slot").drop("_file")
     .write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Place every document in one of eight equal shards by its id.

    ``size`` is the text's UTF-8 length plus 1 (null: 1), ``text_crc32`` its checksum (null: that
    of the empty text), ``grown_shard`` the shard it would have with one more shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, "doc_id", [1.0] * shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
