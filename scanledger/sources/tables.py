"""Reading the stored tables (and flat exports of them) with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scanledger import commits, schemas
from scanledger.files import exists


def table_path(spark: SparkSession, store: str, table: str) -> str:
    """Where a table lives in a store folder: ``<store>/<table>.parquet`` or ``<store>/<table>``."""
    flat = f"{store.rstrip('/')}/{table}.parquet"
    return flat if exists(spark, flat) else f"{store.rstrip('/')}/{table}"


def read_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """All rows of one table of a store, with its declared schema.

    A flat Parquet file, a plain table folder and a table kept by commits (see
    :mod:`scanledger.commits`) read the same.  Partition values keep their string type because the
    schema is given, so a host called ``007`` is not read back as the integer 7.
    """
    schema, path = schemas.TABLES[table], table_path(spark, store, table)
    last = 0 if path.endswith(".parquet") else commits.last_commit(spark, store)
    if last == 0:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    rows = spark.read.schema(StructType([*schema, StructField("generation", StringType())])).parquet(path)
    used = commits.current(spark, store, last).where(F.col("table_name") == table)
    if table in commits.BY_SCAN:
        used = used.select("generation", F.col("part").alias("scan_uuid"))
        return rows.join(used, ["generation", "scan_uuid"], "left_semi").select(*schema.fieldNames())
    return rows.join(used, "generation", "left_semi").select(*schema.fieldNames())


class Tables:
    """Lazy accessors for the tables of one store folder."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store

    def __getattr__(self, table: str) -> DataFrame:
        if table not in schemas.TABLES:
            raise AttributeError(table)
        return read_table(self.spark, self.store, table)
