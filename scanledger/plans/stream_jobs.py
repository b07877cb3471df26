"""Streaming jobs run over a landing folder, draining what has landed.

``landing`` is a folder that receives Parquet files of one table as they
arrive.  Each job drains it (``availableNow``), waits, and returns the output
table it keeps below ``out`` (default: a new folder under the checkpoint
root).  Run the functions of :mod:`scanledger.streaming.jobs` with
``available_now=False`` to keep them running; a restart on the same ``out``
resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanledger import schemas
from scanledger.session import fresh_folder
from scanledger.sources.tables import Tables
from scanledger.streaming import jobs


def stream_import_listings(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    """Typed index rows of listing lines, parsed as the lines land (rejects in ``out/index_rejects``)."""
    out = out or fresh_folder(spark, "stream-listings")
    jobs.import_listings_stream(spark, landing, out).awaitTermination()
    return jobs.read_output(spark, out, "index_rows").select("source_file", "line_no", *schemas.INDEX_COLUMNS)


def stream_watchlist_alerts(spark: SparkSession, landing: str, tables: str, out: str | None = None) -> DataFrame:
    """Alerts for landed checksum rows holding a digest of ``tables``' watchlist."""
    out = out or fresh_folder(spark, "stream-alerts")
    watch = Tables(spark, tables).digest_watchlist
    jobs.watchlist_alerts_stream(spark, landing, watch, out).awaitTermination()
    return jobs.read_output(spark, out, "alerts")


def stream_changed_paths(spark: SparkSession, landing: str, tables: str, out: str | None = None) -> DataFrame:
    """Changed paths of every landed history row against the same host's previous scan."""
    out = out or fresh_folder(spark, "stream-changed")
    jobs.changed_paths_stream(spark, landing, Tables(spark, tables).fs_checksum, out).awaitTermination()
    return jobs.read_output(spark, out, "changed").select("hostname", "previous_scan_uuid", "scan_uuid", "name")


def stream_scan_activity(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    """Hourly scans started, hosts scanning and unfinished scans of the landed history."""
    out = out or fresh_folder(spark, "stream-activity")
    jobs.scan_activity_stream(spark, landing, out).awaitTermination()
    return jobs.read_output(spark, out, "activity").select("window_start", "scans", "hosts", "unfinished")


def stream_dedup_index(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    """Each distinct landed index row once."""
    out = out or fresh_folder(spark, "stream-dedup")
    jobs.dedup_index_stream(spark, landing, out).awaitTermination()
    return jobs.read_output(spark, out, "fs_index").select(*schemas.INDEX_COLUMNS)
