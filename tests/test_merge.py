"""Merging the databases of several hosts into one store."""

import datetime as dt

from pyspark.sql import functions as F
from support import spark_rows

from scanledger import schemas
from scanledger.session import fresh_folder
from scanledger.sinks.store import merge_databases, read_store_table

#: Host, own id, day the scan began and its UUID; the clock of "a" went back before its third scan.
SCANS = [("a", 1, 2, "a1"), ("a", 2, 9, "a2"), ("a", 3, 4, "a3"), ("b", 1, 2, "b1"), ("b", 2, 5, "b2"), ("c", 1, 9, "c1")]


def databases(spark, scans, unregistered=()):
    """Two equal entries and one checksum for each scan but c1, made up for the test."""
    history = [(own, scan, dt.datetime(2024, 1, day), None, "1", host) for host, own, day, scan in scans]
    full = [(host, scan) for host, _, _, scan in scans if scan != "c1"] + list(unregistered)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.FS_INDEX if f.name not in ("hostname", "scan_uuid", "name")]
    entries = spark.createDataFrame([(h, s, "/f") for h, s in full for _ in range(2)], "hostname string, scan_uuid string, name string")
    sums = spark.createDataFrame([(h, s, "md5", "0" * 32, "/f") for h, s in full], schemas.FS_CHECKSUM)
    return entries.select("*", *missing), sums, spark.createDataFrame(history, schemas.FS_SCAN_HISTORY)


def test_merged_history_keeps_each_hosts_order_and_later_merges_add_new_scans(spark):
    store = fresh_folder(spark, "t-merge")
    first = [s for s in SCANS if s[3] != "b2"]
    added = merge_databases(spark, store, *databases(spark, first, [("d", "d-unregistered")]))
    assert sorted(tuple(r) for r in added.collect()) == [
        (1, "a", 1, "a1", 2, 1), (2, "b", 1, "b1", 2, 1), (3, "a", 2, "a2", 2, 1), (4, "a", 3, "a3", 2, 1), (5, "c", 1, "c1", 0, 0)]
    assert merge_databases(spark, store, *databases(spark, first, [("d", "d-unregistered")])).count() == 0
    assert [tuple(r) for r in merge_databases(spark, store, *databases(spark, SCANS)).collect()] == [(6, "b", 2, "b2", 2, 1)]
    index, sums, _ = databases(spark, SCANS, [("d", "d-unregistered")])
    columns = schemas.INDEX_COLUMNS
    assert spark_rows(read_store_table(spark, store, "fs_index").select(*columns)) == spark_rows(index.select(*columns))
    assert spark_rows(read_store_table(spark, store, "fs_checksum")) == spark_rows(sums)
    assert read_store_table(spark, store, "fs_scan_history").count() == len(SCANS)
