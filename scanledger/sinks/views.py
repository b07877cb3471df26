"""The tables and views of a store under the names that users know in SQL.

:func:`publish_views` binds them in the running session.  :func:`save_views` keeps with the store which
scans the views are about, so that :func:`open_views` offers the same views in any later session, also
after newer scans have been added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.operators import diffs, entries, history, lookups
from scanledger.sinks.store import read_store_table, write_tables


def _register(spark: SparkSession, store: str, pair: DataFrame, only_complete: bool) -> list[str]:
    """Make temporary views of the tables, and of what a pair of scans (one row or none) says."""
    ix, cs, h = (read_store_table(spark, store, table) for table in ("fs_index", "fs_checksum", "fs_scan_history"))
    row = pair.first()
    scan = row["scan_uuid"] if row and row["scan_uuid"] is not None else ""  # no scan has an empty name
    last = entries.index_last(ix, h, scan)
    views = {
        "fs_index": entries.committed(ix, h) if only_complete else ix,
        "fs_checksum": entries.committed(cs, h) if only_complete else cs,
        "fs_scan_history": h,
        "fs_index_last": last,
        "fs_checksum_last": entries.checksum_last(cs, h, scan),
        "fs_full_report_last": lookups.full_report(last, cs),
        "fs_scan_history_extended": history.scan_durations(h),
        "fs_checksum_diff_last": diffs.changed_names(entries.of_pair(cs, pair), pair, []),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def publish_views(spark: SparkSession, store: str, scan_uuid: str | None = None) -> list[str]:
    """Register the three tables and five views as temp views bound to the newest (or given) scan.

    Views: ``fs_index_last``, ``fs_checksum_last``, ``fs_full_report_last``, ``fs_scan_history_extended``
    and ``fs_checksum_diff_last``.  The tables show registered scans only.
    """
    h = read_store_table(spark, store, "fs_scan_history")
    pair = history.newest_pair(h) if scan_uuid is None else history.previous_scan(h).where(
        F.col("scan_uuid") == scan_uuid).select("scan_uuid", "previous_scan_uuid")
    return _register(spark, store, pair, only_complete=True)


def save_views(spark: SparkSession, store: str) -> None:
    """Save the views with the store, bound to the newest scan and the one before it.

    They take the place of earlier ones in one step; saving again without a newer scan changes nothing.
    """
    write_tables(store, {"saved_views": history.newest_pair(read_store_table(spark, store, "fs_scan_history"))})


def open_views(spark: SparkSession, store: str) -> list[str]:
    """Offer a store's tables, with all their rows, and its saved views to this session's SQL; their names."""
    return _register(spark, store, read_store_table(spark, store, "saved_views"), only_complete=False)
