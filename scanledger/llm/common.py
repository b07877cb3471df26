"""Helpers shared by the text operators: reading tables, staging results, totals without hot tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanledger.session import checkpointed, fresh_folder

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"
#: Slices of each group that running totals are made in; a group of 10^9 rows has 250,000 in each.
SLICE_BITS = 12
#: Rows that a Python worker is given at a time, where they hold whole texts.
TEXT_ROWS = 500
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def bound_text_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python workers in small batches, unless the session has its own setting.

    Spark's default of 10,000 rows would hold tens of megabytes of text twice in the executor and
    again in the worker.  Only the size of batches changes, never a result.
    """
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, str(TEXT_ROWS))


def staged(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, which cuts its lineage.

    ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *order: Column, name: str = "number") -> DataFrame:
    """Number all rows from 0 in the given order without sorting them in one task."""
    placed = checkpointed(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("_part", before.alias("_before"))  # one row per partition
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1))
            .drop("_part", "_place", "_before"))


def running_total(df: DataFrame, group: str, order: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same group, in order of a 64-bit hash.

    ``group`` must not be null.  Each group is cut into slices by the leading bits of ``order``;
    totals of slices give each slice its start, so that a group with a third of all rows is spread
    over many tasks.  Rows with equal hashes follow each other in the order of ``value``.
    """
    cut = df.withColumn("_slice", F.shiftright(order, 64 - SLICE_BITS))
    sums = cut.groupBy(group, "_slice").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy(group, "_slice").orderBy(order, value)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (cut.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(starts, [group, "_slice"])
            .withColumn(name, F.col("_offset") + F.col("_within"))
            .drop("_slice", "_offset", "_within"))
