"""Jobs that parse listings or write a store.

The read-only parsers take ``(spark, store)`` like the reports.  Jobs that
write take the tables of ``source`` as their input, and write into a store
folder made for this run below the session's checkpoint folder (the shared
folder named by ``spark.checkpoint.dir``); each returns its report read back
from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.operators import history, versions
from scanledger.plans import reports
from scanledger.session import fresh_folder
from scanledger.sinks import ingest, restore, store, views
from scanledger.sources import listings, run_logs
from scanledger.sources.tables import Tables, read_table


def parse_index_listing(spark: SparkSession, source: str) -> DataFrame:
    """Typed index rows of all index listing lines."""
    return listings.parse_index_listing(Tables(spark, source).listing_lines)[0]


def index_listing_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Index listing records that cannot become typed rows, with the reason."""
    return listings.parse_index_listing(Tables(spark, source).listing_lines)[1]


def normalize_times(spark: SparkSession, source: str) -> DataFrame:
    """Whole-second file times of index listing lines."""
    return listings.normalize_times(Tables(spark, source).listing_lines)


def parse_checksum_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Checksum rows of digest manifests tied to their host and scan."""
    return listings.parse_checksum_manifest(Tables(spark, source).listing_lines)[0]


def parse_checksum_tsv(spark: SparkSession, source: str) -> DataFrame:
    """Accepted rows of the 5-field checksum listings."""
    return listings.parse_checksum_tsv(Tables(spark, source).listing_lines)[0]


def _work_store(spark: SparkSession, source: str, purpose: str, tables: list[str]) -> str:
    out = fresh_folder(spark, purpose)
    store.import_tables(spark, source, out, tables)
    return out


def register_scans(spark: SparkSession, source: str) -> DataFrame:
    """Register the scans of the listings in a store holding ``source``'s history; returns the new rows."""
    out = _work_store(spark, source, "register", ["fs_scan_history"])
    added = ingest.register_listing_scans(spark, out, Tables(spark, source).listing_lines)
    return added


def import_listings(spark: SparkSession, source: str) -> DataFrame:
    """Import all listing sets of ``source`` into a store holding its history; one row per imported scan."""
    out = _work_store(spark, source, "import", ["fs_scan_history"])
    return ingest.import_listings(spark, out, Tables(spark, source).listing_lines)


def hash_pending_scan(spark: SparkSession, source: str) -> DataFrame:
    """Hash the waiting file contents of ``source`` into a store; returns the checksum rows written."""
    out = _work_store(spark, source, "hash", ["fs_scan_history"])
    ingest.hash_pending_scan(spark, out, Tables(spark, source).file_contents)
    return read_table(spark, out, "fs_checksum")


def store_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Store every scan of ``source`` whose rows repeat no path; one status row per scan."""
    out = fresh_folder(spark, "snapshot")
    t = Tables(spark, source)
    return store.store_snapshot(spark, out, t.fs_index, t.fs_checksum)


def compact_store(spark: SparkSession, source: str) -> DataFrame:
    """Load ``source`` into a store and rewrite it without exact repeated rows; counts per scan."""
    out = _work_store(spark, source, "compact", store.SCAN_TABLES)
    return store.compact_store(spark, out)


def prune_old_scans(spark: SparkSession, source: str, keep: int = 3) -> DataFrame:
    """Load ``source`` into a store and keep only each host's newest ``keep`` scans there; the plan per history row."""
    out = _work_store(spark, source, "prune", store.SCAN_TABLES + ["fs_scan_history"])
    return store.prune_old_scans(spark, out, keep)


def upsert_host_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Merge ``source``'s account rows into an account table; the merged table."""
    out = fresh_folder(spark, "accounts")
    return store.upsert_host_accounts(spark, out, Tables(spark, source).host_accounts)


def export_listings(spark: SparkSession, source: str) -> DataFrame:
    """Write every registered scan of ``source`` as gzip listings; one row per written line.

    Rows that can't be written as one line go to ``rejects`` beside the listings.
    """
    t, out = Tables(spark, source), fresh_folder(spark, "export")
    lines, rejects = ingest.export_listings(spark, t.fs_index, t.fs_checksum, t.fs_scan_history, f"{out}/listings")
    rejects.write.parquet(f"{out}/rejects")
    return lines


def publish_views(spark: SparkSession, source: str) -> DataFrame:
    """Publish the tables and views of ``source`` to SQL; returns the newest scan's report view."""
    out = _work_store(spark, source, "views", store.SCAN_TABLES + ["fs_scan_history"])
    views.publish_views(spark, out)
    return spark.table("fs_full_report_last").select(
        "hostname", "scan_uuid", "name", "type", "checksum_scan_uuid", "checksum"
    ).withColumn("view", F.lit("fs_full_report_last"))


def publish_stored_views(spark: SparkSession, source: str) -> DataFrame:
    """Save the tables and views of ``source`` in a store; each relation as another session sees it.

    Returns ``name``, ``column_names`` and ``rows``.
    """
    out = _work_store(spark, source, "stored-views", store.SCAN_TABLES + ["fs_scan_history"])
    views.save_views(spark, out)
    reader, seen = spark.newSession(), []
    for name in views.open_views(reader, out):
        columns = ",".join(reader.table(name).columns)
        seen.append((name, columns, reader.sql(f"SELECT count(*) FROM {name}").first()[0]))
    return spark.createDataFrame(seen, "name string, column_names string, rows long")


def restore_from_listings(spark: SparkSession, source: str) -> DataFrame:
    """Export every scan of ``source`` as text, fill a new store from the files alone and compare the two.

    Returns one row per scan with the rows restored and lost.
    """
    t, exported, out = Tables(spark, source), fresh_folder(spark, "export"), fresh_folder(spark, "restored")
    tables = (t.fs_index, t.fs_checksum, t.fs_scan_history)
    ingest.export_listings(spark, *tables, exported)
    restore.restore_from_listings(spark, out, exported)
    return restore.restoration_report(spark, out, *tables)


def _with_rejects(spark: SparkSession, parsed: tuple[DataFrame, DataFrame], table: str) -> DataFrame:
    """Write accepted rows as ``table`` and the other lines as ``<table>_rejects``; the rows written."""
    out, (rows, rejects) = fresh_folder(spark, table), parsed
    rows.write.parquet(f"{out}/{table}")
    rejects.write.parquet(f"{out}/{table}_rejects")
    return spark.read.schema(rows.schema).parquet(f"{out}/{table}")


def import_run_logs(spark: SparkSession, source: str) -> DataFrame:
    """Load the run logs of ``source`` into a table of runs; lines of no known form go to its rejects."""
    return _with_rejects(spark, run_logs.parse_runs(Tables(spark, source).run_log_lines), "scan_runs").select(
        *run_logs.RUN_COLUMNS)


def scan_read_errors(spark: SparkSession, source: str) -> DataFrame:
    """Load the error logs of ``source`` into a table of read errors; other lines go to its rejects."""
    return _with_rejects(spark, run_logs.parse_read_errors(Tables(spark, source).run_log_lines), "read_errors")


def integrity_report(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Write the review report of each host's latest scan as a table by host and scan.

    Every scan also has a row without a name, so that a rerun that finds nothing replaces what an
    earlier one found.  Returns the findings of this run, read back from the table.
    """
    out = out or fresh_folder(spark, "integrity-report")
    latest = history.latest_per_host(Tables(spark, source).fs_scan_history).select("hostname", "scan_uuid")
    rows = reports.integrity_findings(spark, source)
    (rows.unionByName(latest, allowMissingColumns=True).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("hostname", "scan_uuid").parquet(out))
    written = spark.read.schema(rows.schema).parquet(out).where("name IS NOT NULL")
    return written.join(latest, ["hostname", "scan_uuid"], "left_semi").select(*rows.columns)


def build_version_history(spark: SparkSession, source: str, stored: str | None = None) -> DataFrame:
    """Write each file's states over its host's scans as a table; with ``stored``, a table written before, only add newer scans."""
    t, out = Tables(spark, source), fresh_folder(spark, "versions")
    tables = (t.fs_index, t.fs_checksum, t.fs_scan_history)
    rows = (versions.extend_version_history(spark.read.parquet(stored), *tables) if stored
            else versions.version_history(*tables))
    rows.write.parquet(out)
    return spark.read.schema(rows.schema).parquet(out)
