"""Listing and hashing file trees on storage that every executor sees.

The walk keeps the folders still to be listed in a DataFrame.  Each round spreads them over tasks, which
list entries with ``os.scandir`` and ``os.lstat`` (links are not followed), and is written to a folder of
this run before the next one starts, which cuts the lineage and fixes what was seen.  Hashing reads each
regular file in chunks inside the tasks; file bytes never enter a shuffle.  Python runs only here, for the file-system calls.
"""

from __future__ import annotations

import datetime as dt
import grp
import hashlib
import os
import pwd
import re
import stat
from collections import deque
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanledger.functions.paths import glob_to_like
from scanledger.session import fresh_folder

ENTRY_SCHEMA = (
    "last_access_time timestamp_ntz, last_status_change_time timestamp_ntz, last_modification_time timestamp_ntz, "
    "depth_in_tree int, basename string, parent_directory string, group_name string, group_id bigint, "
    "user_name string, user_id bigint, inode_number bigint, symlink_target string, hardlinks_count bigint, "
    "permissions_num string, name string, size_bytes bigint, type string, is_dir boolean"
)
ERROR_SCHEMA = "name string, stage string, message string"
CHUNK = 1 << 20
ROWS_AT_ONCE = 10_000
#: What opening a file costs, in bytes that could be read in the same time.
OPENING_BYTES = 1 << 16

_TYPES = [(stat.S_ISREG, "f"), (stat.S_ISDIR, "d"), (stat.S_ISLNK, "l"), (stat.S_ISFIFO, "p"),
          (stat.S_ISSOCK, "s"), (stat.S_ISCHR, "c"), (stat.S_ISBLK, "b")]


def _type_letter(mode: int) -> str:
    for test, letter in _TYPES:
        if test(mode):
            return letter
    return "U"


def _perm_text(mode: int) -> str:
    low = mode & 0o7777
    return "0" if low == 0 else "0" + format(low, "o")


def _when(ts: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(int(ts), dt.UTC).replace(tzinfo=None)


def _owner(uid: int) -> str:
    try:
        return pwd.getpwuid(uid).pw_name
    except KeyError:
        return str(uid)


def _group(gid: int) -> str:
    try:
        return grp.getgrgid(gid).gr_name
    except KeyError:
        return str(gid)


def _entry(path: str, depth: int) -> dict:
    st = os.lstat(path)
    base = path.rstrip("/").rsplit("/", 1)[-1] or "/"
    parent = path[: len(path) - len(path.rsplit("/", 1)[-1]) - 1] if "/" in path else "."
    return {
        "last_access_time": _when(st.st_atime),
        "last_status_change_time": _when(st.st_ctime),
        "last_modification_time": _when(st.st_mtime),
        "depth_in_tree": depth,
        "basename": base,
        "parent_directory": parent,
        "group_name": _group(st.st_gid),
        "group_id": st.st_gid,
        "user_name": _owner(st.st_uid),
        "user_id": st.st_uid,
        "inode_number": st.st_ino,
        "symlink_target": _readable(os.readlink(path)) if stat.S_ISLNK(st.st_mode) else "",
        "hardlinks_count": st.st_nlink,
        "permissions_num": _perm_text(st.st_mode),
        "name": path,
        "size_bytes": st.st_size,
        "type": _type_letter(st.st_mode),
        "is_dir": stat.S_ISDIR(st.st_mode),
    }


#: Trees that hold no files of their own: devices, kernel and process state, the swap file.
DEFAULT_EXCLUDE = ("/dev/*", "/proc/*", "/run/*", "/sys/*", "/cgroup/*", "/swap")


def _readable(path: str) -> str:
    """A path as valid text, bytes that aren't UTF-8 written as ``\\xff``."""
    return path.encode("utf-8", "surrogateescape").decode("utf-8", "backslashreplace")


def _matches(patterns: Sequence[str], after: str = "") -> Callable[[str], bool]:
    """Whether a path, with ``after`` added, matches a glob in which ``*`` stands for any text."""
    texts = [re.escape(p).replace(r"\*", ".*").replace(r"\?", ".") for p in patterns]
    found = re.compile("|".join(texts), re.DOTALL).fullmatch if texts else lambda path: None
    return lambda path: found(path + after) is not None


def _list(path: str, depth: int) -> Iterator[dict]:
    """The entries of one folder, or what kept them from being listed."""
    try:
        with os.scandir(path) as it:
            names = [e.name for e in it]
    except OSError as e:
        yield {"name": path, "stage": "list", "message": _readable(str(e))}
        return
    prefix = path if path.endswith("/") else path + "/"
    for n in names:
        if _readable(n) != n:
            yield {"name": _readable(prefix + n), "stage": "name", "message": "not valid UTF-8"}
            continue
        try:
            yield _entry(prefix + n, depth + 1)
        except OSError as e:
            yield {"name": prefix + n, "stage": "lstat", "message": str(e)}


def _frame(rows: list[dict]) -> pd.DataFrame:
    """Rows with None for what they lack."""
    return pd.DataFrame([[row.get(c) for c in WALK_COLUMNS] for row in rows], columns=WALK_COLUMNS, dtype=object)


def _walk(closed: Sequence[str], limit: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Walk below the given folders until ``limit`` entries are listed; folders left over are handed back."""

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stays_out, listed, rows = _matches([p for p in closed if p.endswith("*")], "/"), 0, []
        for batch in batches:
            todo = deque(zip(batch["name"], map(int, batch["depth_in_tree"])))
            while todo:
                path, depth = todo.popleft()
                if listed >= limit:
                    rows.append({"name": path, "depth_in_tree": depth, "stage": TO_LIST})
                    continue
                for row in _list(path, depth):
                    rows.append(row)
                    listed += 1
                    if row.get("is_dir") and not stays_out(row["name"]):
                        todo.append((row["name"], depth + 1))
                    if len(rows) >= ROWS_AT_ONCE:
                        yield _frame(rows)
                        rows = []
        yield _frame(rows)

    return walk


ENTRY_SCHEMA_COLS = [c.split(" ")[0] for c in ENTRY_SCHEMA.split(", ")]
WALK_COLUMNS = [*ENTRY_SCHEMA_COLS, "stage", "message"]
#: The stage of folders that still have to be listed.
TO_LIST = "to list"


def _root_entries(roots: Sequence[str]) -> pd.DataFrame:
    return pd.DataFrame([_entry(r, 0) for r in roots], columns=ENTRY_SCHEMA_COLS)


def scan_metadata(spark: SparkSession, roots: Sequence[str], exclude: Sequence[str] = DEFAULT_EXCLUDE,
                  tasks: int | None = None, entries_per_task: int = 20_000) -> tuple[DataFrame, DataFrame]:
    """List every entry below ``roots`` with the 17 index attributes.

    In each round a task walks below its folders until it has listed about ``entries_per_task``
    entries, and hands back the folders it didn't get to, which are spread over all tasks of the next
    round.  Rounds thus depend on how much there is, not on how deep it lies.

    Hidden and empty entries are listed, links are not followed.  Entries matching an exclusion glob are
    left out; a directory is not descended into only if a glob that ends in ``*`` covers all that can
    lie below it.  Names that are not valid UTF-8 are returned as errors, and such link targets with
    their odd bytes as ``\\xff``.  Returns ``(entries, errors)``.
    """
    tasks = tasks or spark.sparkContext.defaultParallelism
    stage = fresh_folder(spark, "walk")
    schema = f"{ENTRY_SCHEMA}, stage string, message string"
    listed = spark.createDataFrame(_root_entries(roots), ENTRY_SCHEMA).withColumns({"stage": F.lit(None).cast("string"), "message": F.lit(None).cast("string")})
    listed.write.parquet(f"{stage}/round=0")
    stays_out, number = _matches([p for p in exclude if p.endswith("*")], "/"), 0
    left = spark.createDataFrame([(r, 0) for r in roots if os.path.isdir(r) and not os.path.islink(r) and not stays_out(r)],
                                 "name string, depth_in_tree int")
    while not left.isEmpty():
        number += 1
        left.repartition(tasks).mapInPandas(_walk(exclude, entries_per_task), schema).write.parquet(f"{stage}/round={number}")
        left = spark.read.schema(schema).parquet(f"{stage}/round={number}").where(F.col("stage") == TO_LIST).select("name", "depth_in_tree")
    everything = spark.read.schema(schema).parquet(stage)
    entries = everything.where(F.col("stage").isNull()).select(*ENTRY_SCHEMA_COLS[:-1])
    for p in exclude:
        entries = entries.where(~F.col("name").like(glob_to_like(p)))
    return entries, everything.where(F.col("stage") != TO_LIST).select("name", "stage", "message")


def _hash_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        out = []
        for name in b["name"]:
            h = hashlib.md5()
            try:
                with open(name, "rb") as fh:
                    while chunk := fh.read(CHUNK):
                        h.update(chunk)
                out.append((name, h.hexdigest(), None))
            except OSError as e:
                out.append((name, None, str(e)))
        yield pd.DataFrame(out, columns=["name", "checksum", "error"])


def dealt_by_size(files: DataFrame, tasks: int) -> DataFrame:
    """Spread files (``name``, ``size_bytes``) so that no task gets more than its share of all bytes and one file.

    Running totals of the bytes say which share a file begins in.  They are made within slices of the
    files, whose own totals are few.
    """
    sized = files.select("name", (F.greatest(F.coalesce("size_bytes", F.lit(0)), F.lit(0)) + OPENING_BYTES).alias("bytes"),
                         F.pmod(F.xxhash64("name"), F.lit(4096)).alias("slice"))
    sums = sized.groupBy("slice").agg(F.sum("bytes").alias("sum"))
    every = Window.partitionBy(F.lit(0))  # 4096 rows
    before = F.sum("sum").over(every.orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("sum")
    starts = sums.select("slice", before.alias("start"), F.sum("sum").over(every).alias("total"))
    within = Window.partitionBy("slice").orderBy("name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = F.col("start") + F.sum("bytes").over(within) - F.col("bytes")
    placed = sized.join(F.broadcast(starts), "slice").select("name", F.floor(at / F.col("total") * tasks).cast("int").alias("share"))
    return placed.repartitionById(tasks, F.least("share", F.lit(tasks - 1))).select("name")


def scan_checksums(spark: SparkSession, files: DataFrame, tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """MD5 of every listed file (``name``, ``size_bytes``); unreadable files become error rows.

    The path table is small next to the bytes behind it, so files are dealt out by their bytes over
    an explicit number of tasks; the largest file still bounds the run time.
    """
    tasks = tasks or spark.sparkContext.defaultParallelism
    hashed = dealt_by_size(files, tasks).mapInPandas(_hash_files, "name string, checksum string, error string").checkpoint()
    ok = hashed.where(F.col("checksum").isNotNull()).select(F.lit("md5").alias("checksum_type"), "checksum", "name")
    errors = hashed.where(F.col("checksum").isNull()).select("name", F.lit("hash").alias("stage"),
                                                               F.col("error").alias("message"))
    return ok, errors


def run_scan(spark: SparkSession, roots: Sequence[str], store: str, hostname: str,
             exclude: Sequence[str] = DEFAULT_EXCLUDE,
             export_to: str | None = None, version: str = "0.1.0") -> str:
    """Take one snapshot: list, hash the regular files of that listing, store, register, publish, export.

    Read errors of both steps go to the store's ``scan_errors`` table, by scan.
    """
    import uuid

    from scanledger.operators.entries import regular_files, stamp_scan
    from scanledger.sinks import ingest
    from scanledger.sinks.store import read_store_table, register_scans, write_tables
    from scanledger.sinks.views import publish_views

    scan_uuid = str(uuid.uuid4())
    start = dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)
    entries, unlisted = scan_metadata(spark, roots, exclude)
    index = stamp_scan(entries, hostname, scan_uuid)
    checksums, unread = scan_checksums(spark, regular_files(index))
    checksums = stamp_scan(checksums, hostname, scan_uuid)
    index = index.checkpoint()
    checksums = checksums.checkpoint()
    finish = dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)
    errors = stamp_scan(unlisted.unionByName(unread), hostname, scan_uuid)
    write_tables(store, {"fs_index": index, "fs_checksum": checksums, "scan_errors": errors})
    row = spark.createDataFrame(
        [(scan_uuid, hostname, start, finish, version)],
        "scan_uuid string, hostname string, scan_time_start timestamp_ntz, scan_time_finish timestamp_ntz, version string",
    )
    register_scans(spark, store, row)
    publish_views(spark, store)
    if export_to:
        h = read_store_table(spark, store, "fs_scan_history").where(F.col("scan_uuid") == scan_uuid)
        ingest.export_listings(spark, index, checksums, h, export_to)
    return scan_uuid
