"""Point lookups and reports that join entries to checksums.

Watchlists are small fixed tables joined on equality (digest or path), so the
planner broadcasts them; the large side is never shuffled for a lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanledger.functions.digests import clean_digest
from scanledger.schemas import INDEX_COLUMNS


def full_report(index: DataFrame, checksums: DataFrame, same_scan: bool = False) -> DataFrame:
    """Entries joined by path to checksum rows: 19 index columns, then 5 checksum columns.

    With ``same_scan`` a checksum row must also belong to the entry's scan;
    otherwise every checksum the path ever had, on any host, matches.  The
    checksum side's host, scan and name come out as ``checksum_hostname``,
    ``checksum_scan_uuid`` and ``checksum_name``.
    """
    c = checksums.select(
        F.col("hostname").alias("checksum_hostname"),
        F.col("scan_uuid").alias("checksum_scan_uuid"),
        "checksum_type",
        "checksum",
        F.col("name").alias("checksum_name"),
    )
    cond = index["name"] == c["checksum_name"]
    if same_scan:
        cond = cond & (index["scan_uuid"] == c["checksum_scan_uuid"])
    return index.join(c, cond).select(
        *[index[x] for x in INDEX_COLUMNS],
        "checksum_hostname",
        "checksum_scan_uuid",
        "checksum_type",
        "checksum",
        "checksum_name",
    )


def watched_digests(watchlist: DataFrame) -> DataFrame:
    """Valid watchlist digests (trimmed, lower-cased, 32 hex) with their smallest label."""
    return (
        watchlist.select(clean_digest(F.col("checksum")).alias("checksum"), "label")
        .where(F.col("checksum").isNotNull())
        .groupBy("checksum")
        .agg(F.min("label").alias("label"))
    )


def find_by_checksum(checksums: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every distinct (host, scan, path, digest) holding a watched digest, with its label."""
    w = watched_digests(watchlist)
    return (
        checksums.select("hostname", "scan_uuid", "name", "checksum")
        .join(w, "checksum")
        .groupBy("hostname", "scan_uuid", "name", "checksum")
        .agg(F.min("label").alias("label"))
    )


def find_by_path(checksums: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Distinct checksum rows of watched paths; an entry with a host applies to that host only."""
    w = watchlist.select(F.col("name").alias("w_name"), F.col("hostname").alias("w_host"))
    c = checksums.select("hostname", "scan_uuid", "name", "checksum")
    cond = (c["name"] == w["w_name"]) & (w["w_host"].isNull() | (w["w_host"] == c["hostname"]))
    return c.join(w, cond, "left_semi").distinct()


def file_timeline(checksums: DataFrame, history: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Digest history of watched paths: one row per (host, path, registered scan, digest).

    ``changed`` compares with the smallest digest of the same host and path in
    the scan with the next-lower id that hashed it.
    """
    hits = find_by_path(checksums, watchlist).join(history.select("scan_uuid", "id"), "scan_uuid")
    per_scan = hits.groupBy("hostname", "name", "id").agg(F.min("checksum").alias("scan_min"))
    w = Window.partitionBy("hostname", "name").orderBy("id")
    prev = per_scan.select("hostname", "name", "id", F.lag("scan_min").over(w).alias("prev_min"))
    return hits.join(prev, ["hostname", "name", "id"]).select(
        "hostname",
        "name",
        "id",
        "scan_uuid",
        "checksum",
        (F.col("prev_min").isNotNull() & (F.col("prev_min") != F.col("checksum"))).alias("changed"),
    )


def watch_hits_by_host(checksums: DataFrame, history: DataFrame, watchlist: DataFrame,
                       latest: DataFrame) -> DataFrame:
    """Per host and watched digest: label, scans, paths, first and last start, and whether the latest scan holds it."""
    w = watched_digests(watchlist)
    h = history.select("scan_uuid", "scan_time_start")
    rows = checksums.select("hostname", "scan_uuid", "name", "checksum").join(w, "checksum").join(h, "scan_uuid")
    rows = rows.join(latest.select("hostname", F.col("scan_uuid").alias("latest_scan")), "hostname", "left")
    return rows.groupBy("hostname", "checksum").agg(
        F.min("label").alias("label"),
        F.count_distinct("scan_uuid").alias("scans"),
        F.count_distinct("name").alias("paths"),
        F.min("scan_time_start").alias("first_seen"),
        F.max("scan_time_start").alias("last_seen"),
        F.coalesce(F.bool_or(F.col("scan_uuid") == F.col("latest_scan")), F.lit(False)).alias("in_latest"),
    )


def orphan_checksums(index: DataFrame, checksums: DataFrame) -> DataFrame:
    """Distinct checksum rows whose path has no index row in the same scan."""
    names = index.select("scan_uuid", "name")
    return (
        checksums.select("hostname", "scan_uuid", "name", "checksum")
        .join(names, ["scan_uuid", "name"], "left_anti")
        .select("hostname", "scan_uuid", "name", "checksum")
        .distinct()
    )


def unhashed_files(index: DataFrame, checksums: DataFrame) -> DataFrame:
    """Regular files of a scan that got no checksum row in it, with their largest size."""
    files = (
        index.where(F.col("type") == "f")
        .groupBy("hostname", "scan_uuid", "name")
        .agg(F.max("size_bytes").alias("size_bytes"))
    )
    return files.join(checksums.select("scan_uuid", "name"), ["scan_uuid", "name"], "left_anti").select(
        "hostname", "scan_uuid", "name", "size_bytes"
    )


def digest_first_seen(checksums: DataFrame, history: DataFrame) -> DataFrame:
    """Per digest: the first registered scan holding it, its host, its smallest path there, and the last id."""
    h = history.select("scan_uuid", "id", F.col("hostname").alias("h_host"))
    rows = checksums.select("scan_uuid", "name", "checksum").join(h, "scan_uuid")
    first = F.min(F.struct("id", "name", "scan_uuid", "h_host"))
    return rows.groupBy("checksum").agg(first.alias("f"), F.max("id").alias("last_id")).select(
        "checksum",
        F.col("f.id").alias("first_id"),
        F.col("f.scan_uuid").alias("first_scan_uuid"),
        F.col("f.h_host").alias("first_hostname"),
        F.col("f.name").alias("first_name"),
        "last_id",
    )


def volatile_files(checksums: DataFrame, history: DataFrame) -> DataFrame:
    """Paths with at least two distinct digests over their host's registered scans."""
    rows = checksums.select("hostname", "scan_uuid", "name", "checksum").join(
        history.select("scan_uuid", "id"), "scan_uuid"
    )
    agg = rows.groupBy("hostname", "name").agg(
        F.count_distinct("scan_uuid").alias("scans"),
        F.count_distinct("checksum").alias("versions"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    return agg.where("versions >= 2")


def content_spread(checksums: DataFrame) -> DataFrame:
    """Per digest: distinct hosts, scans and paths holding it, and all its rows."""
    return checksums.groupBy("checksum").agg(
        F.count_distinct("hostname").alias("hosts"),
        F.count_distinct("scan_uuid").alias("scans"),
        F.count_distinct("name").alias("paths"),
        F.count("*").alias("rows"),
    )

