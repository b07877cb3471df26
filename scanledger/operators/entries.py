"""Entry-level projections and filters: exclusions, regular files, path and mode attributes, owners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions import modes, paths
from scanledger.operators.history import newest_scan


def exclude_paths(index: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Rows whose ``name`` matches none of the whole-path globs.

    Each glob becomes a ``LIKE`` predicate; patterns with a literal prefix
    (``/dev/*``) turn into ``startsWith`` filters that reach the Parquet scan.
    """
    if not patterns:
        return index
    hit = None
    for p in patterns:
        m = paths.matches_glob(F.col("name"), p)
        hit = m if hit is None else hit | m
    return index.where(~hit)


def regular_files(index: DataFrame) -> DataFrame:
    """Rows of regular files (type ``f``); each hard link is its own row."""
    return index.where(F.col("type") == "f").select("hostname", "scan_uuid", "name", "size_bytes", "inode_number")


def scan_roots(index: DataFrame) -> DataFrame:
    """Per scan, the smallest name of a depth-0 row."""
    return index.where(F.col("depth_in_tree") == 0).groupBy("scan_uuid").agg(F.min("name").alias("root"))


def path_attributes(index: DataFrame) -> DataFrame:
    """Depth, base name and parent directory derived from each name and its scan's root."""
    roots = scan_roots(index)
    rows = index.select("hostname", "scan_uuid", "name").join(roots, "scan_uuid")
    inside = (
        (F.col("root") == "/")
        | (F.col("name") == F.col("root"))
        | F.col("name").startswith(F.concat(F.col("root"), F.lit("/")))
    )
    name = F.col("name")
    depth = F.size(paths.path_parts(name)) - F.size(paths.path_parts(F.col("root")))
    base = F.when(name == "/", F.lit("/")).otherwise(paths.basename(name))
    return rows.where(inside).select(
        "hostname",
        "scan_uuid",
        "name",
        depth.cast("int").alias("depth_in_tree"),
        base.alias("basename"),
        paths.parent_directory(name).alias("parent_directory"),
    )


def mode_attributes(index: DataFrame) -> DataFrame:
    """Numeric mode per row and the permission text and type letter derived back from it."""
    mode = modes.mode_from(F.col("type"), F.col("permissions_num"))
    return index.select("hostname", "scan_uuid", "name", mode.alias("mode")).select(
        "hostname",
        "scan_uuid",
        "name",
        "mode",
        modes.permissions_text(F.col("mode")).alias("permissions_num"),
        modes.type_letter(F.col("mode")).alias("type"),
    )


def stamp_scan(df: DataFrame, hostname: str, scan_uuid: str) -> DataFrame:
    """Prefix every row with its host and scan (the UUID is made once, by the caller)."""
    return df.select(F.lit(hostname).alias("hostname"), F.lit(scan_uuid).alias("scan_uuid"), "*")


def of_scan(df: DataFrame, scan_uuid: str | None, history: DataFrame) -> DataFrame:
    """Rows of one scan: the given one, or the newest registered scan."""
    if scan_uuid is not None:
        return df.where(F.col("scan_uuid") == scan_uuid)
    # The one UUID is fetched, so that the filter selects partitions before the scan is planned.
    newest = newest_scan(history).first()["scan_uuid"]
    return df.where(F.col("scan_uuid") == newest) if newest is not None else df.limit(0)


def of_pair(df: DataFrame, pair: DataFrame) -> DataFrame:
    """Rows of the two scans of a one-row ``pair``, chosen before the table is read."""
    scans = [u for row in pair.select("previous_scan_uuid", "scan_uuid").take(1) for u in row if u is not None]
    return df.where(F.col("scan_uuid").isin(scans))


def index_last(index: DataFrame, history: DataFrame, scan_uuid: str | None = None) -> DataFrame:
    """All entries of the newest registered scan (or of ``scan_uuid``), repeats kept."""
    return of_scan(index, scan_uuid, history)


def checksum_last(checksums: DataFrame, history: DataFrame, scan_uuid: str | None = None) -> DataFrame:
    """All checksum rows of the newest registered scan (or of ``scan_uuid``)."""
    return of_scan(checksums, scan_uuid, history)


def committed(df: DataFrame, history: DataFrame) -> DataFrame:
    """Rows of registered scans only; a load that never got its history row stays hidden."""
    return df.join(history.select("scan_uuid"), "scan_uuid", "left_semi").select(*df.columns)


def of_latest_scans(df: DataFrame, latest: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rows belonging to each host's latest scan (``latest`` from ``latest_per_host``)."""
    picked = latest.select("scan_uuid", *extra)
    if extra:
        return df.join(picked, "scan_uuid")
    return df.join(picked, "scan_uuid", "left_semi").select(*df.columns)


def account_names(accounts: DataFrame, kind: str) -> DataFrame:
    """Per host and numeric id of one kind, the smallest account name."""
    return (
        accounts.where(F.col("kind") == kind)
        .groupBy("hostname", "numeric_id")
        .agg(F.min("account_name").alias("account_name"))
    )


def resolve_owners(index: DataFrame, accounts: DataFrame) -> DataFrame:
    """Owner and group names looked up per host, falling back to the number as text."""
    users = account_names(accounts, "user").select(
        "hostname", F.col("numeric_id").alias("user_id"), F.col("account_name").alias("u_name")
    )
    groups = account_names(accounts, "group").select(
        "hostname", F.col("numeric_id").alias("group_id"), F.col("account_name").alias("g_name")
    )
    rows = index.select("hostname", "scan_uuid", "name", "user_id", "group_id")
    joined = rows.join(users, ["hostname", "user_id"], "left").join(groups, ["hostname", "group_id"], "left")
    return joined.select(
        "hostname",
        "scan_uuid",
        "name",
        "user_id",
        "group_id",
        F.coalesce("u_name", F.col("user_id").cast("string")).alias("user_name"),
        F.coalesce("g_name", F.col("group_id").cast("string")).alias("group_name"),
    )
