"""Rebuilding a store from its exported text listings, and accounting for every row of the old one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger import schemas
from scanledger.files import remove_own
from scanledger.session import fresh_folder
from scanledger.sinks.store import read_store_table, register_scans, write_tables
from scanledger.sources import listings


def restore_from_listings(spark: SparkSession, store: str, exported: str) -> None:
    """Fill a store from the listings below ``<exported>/results/<day>/<scan_uuid>/`` alone.

    Rows name their own host and scan, so a scan is restored even if only one of its listings is left.
    Scans are registered, in order of their times, after their rows are written: from the earliest to
    the latest status change among their entries.  Running it again gives the same store.
    """
    folders = f"{exported.rstrip('/')}/results/*/*"
    # Joining split entries reads the lines several times, so they are unpacked and numbered once.
    unpacked = fresh_folder(spark, "unpacked")
    listings.read_lines(spark, folders, "index_*.lst.gz").write.parquet(unpacked)
    index, _ = listings.parse_index_listing(spark.read.schema(schemas.LISTING_LINES).parquet(unpacked))
    checksums, _ = listings.parse_checksum_tsv(listings.read_lines(spark, folders, "checksum_*.lst.tsv.gz"))
    write_tables(store, {"fs_index": index, "fs_checksum": checksums})
    remove_own(spark, unpacked)
    changed = F.col("last_status_change_time")
    rows = read_store_table(spark, store, "fs_index").select("scan_uuid", "hostname", changed).unionByName(
        read_store_table(spark, store, "fs_checksum").select("scan_uuid", "hostname"), allowMissingColumns=True)
    register_scans(spark, store, rows.groupBy("scan_uuid").agg(
        F.min("hostname").alias("hostname"), F.min(changed).alias("scan_time_start"), F.max(changed).alias("scan_time_finish"),
        F.lit("0.0.0").alias("version")))


def missing_rows(kept: DataFrame, restored: DataFrame, tag: str) -> DataFrame:
    """Per scan, how many rows were restored and how many of the rows kept are not among them.

    Rows are counted by a digest of all their columns, so a row that came back changed counts as
    missing, and one that was there twice has to come back twice.
    """
    def digests(df: DataFrame, side: str) -> DataFrame:
        row = F.to_json(F.struct(*sorted(df.columns)), {"ignoreNullFields": "false"})
        return df.select("scan_uuid", F.sha2(row, 256).alias("row"), F.lit(int(side == "kept")).alias("kept"),
                         F.lit(int(side == "restored")).alias("restored"))

    counts = digests(kept, "kept").unionByName(digests(restored, "restored")).groupBy("scan_uuid", "row").agg(
        F.sum("kept").alias("kept"), F.sum("restored").alias("restored"))
    return counts.groupBy("scan_uuid").agg(F.sum("restored").alias(f"{tag}_rows"),
                                           F.sum(F.greatest(F.col("kept") - F.col("restored"), F.lit(0))).alias(f"{tag}_lost"))


def restoration_report(spark: SparkSession, store: str, index: DataFrame, checksums: DataFrame, history: DataFrame) -> DataFrame:
    """What of each exported scan is in a restored store: one row per registered scan that has entries.

    ``index_rows`` and ``checksum_rows`` are in the restored store; ``index_lost`` and ``checksum_lost``
    are rows of the given tables that are not.
    """
    scans = history.join(index.select("scan_uuid"), "scan_uuid", "left_semi").select(
        "scan_uuid", "hostname", F.to_date("scan_time_start").alias("day")).dropDuplicates(["scan_uuid"])
    for table, rows, tag in (("fs_index", index, "index"), ("fs_checksum", checksums, "checksum")):
        restored = read_store_table(spark, store, table)
        scans = scans.join(missing_rows(rows.select(*schemas.TABLES[table].fieldNames()), restored, tag), "scan_uuid", "left")
    return scans.select("hostname", "scan_uuid", "day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
        "index_rows", "checksum_rows", "index_lost", "checksum_lost")])
