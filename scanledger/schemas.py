"""Explicit schemas of the stored tables and of the side outputs.

Every table is read with one of these schemas, never by inference, so a
host named ``007`` stays a string and timestamps stay zone-less.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


FS_INDEX = _struct(
    ("hostname", StringType()),
    ("scan_uuid", StringType()),
    ("last_access_time", TimestampNTZType()),
    ("last_status_change_time", TimestampNTZType()),
    ("last_modification_time", TimestampNTZType()),
    ("depth_in_tree", IntegerType()),
    ("basename", StringType()),
    ("parent_directory", StringType()),
    ("group_name", StringType()),
    ("group_id", LongType()),
    ("user_name", StringType()),
    ("user_id", LongType()),
    ("inode_number", LongType()),
    ("symlink_target", StringType()),
    ("hardlinks_count", LongType()),
    ("permissions_num", StringType()),
    ("name", StringType()),
    ("size_bytes", LongType()),
    ("type", StringType()),
)

FS_CHECKSUM = _struct(
    ("hostname", StringType()),
    ("scan_uuid", StringType()),
    ("checksum_type", StringType()),
    ("checksum", StringType()),
    ("name", StringType()),
)

FS_SCAN_HISTORY = _struct(
    ("id", LongType()),
    ("scan_uuid", StringType()),
    ("scan_time_start", TimestampNTZType()),
    ("scan_time_finish", TimestampNTZType()),
    ("version", StringType()),
    ("hostname", StringType()),
)

LISTING_LINES = _struct(
    ("line_id", LongType()),
    ("source_file", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

RUN_LOG_LINES = LISTING_LINES

SCAN_MOUNTS = _struct(
    ("mount_id", LongType()),
    ("hostname", StringType()),
    ("scan_uuid", StringType()),
    ("mount_point", StringType()),
    ("device_id", LongType()),
)

HOST_ACCOUNTS = _struct(
    ("account_id", LongType()),
    ("hostname", StringType()),
    ("kind", StringType()),
    ("numeric_id", LongType()),
    ("account_name", StringType()),
)

FILE_CONTENTS = _struct(
    ("content_id", LongType()),
    ("hostname", StringType()),
    ("scan_uuid", StringType()),
    ("name", StringType()),
    ("content", BinaryType()),
)

DIGEST_WATCHLIST = _struct(
    ("entry_id", LongType()),
    ("checksum", StringType()),
    ("label", StringType()),
    ("listed_at", TimestampNTZType()),
)

PATH_WATCHLIST = _struct(
    ("entry_id", LongType()),
    ("name", StringType()),
    ("hostname", StringType()),
    ("reason", StringType()),
)

EXCLUDE_RULES = _struct(
    ("rule_id", LongType()),
    ("pattern", StringType()),
    ("enabled", BooleanType()),
    ("note", StringType()),
)

IMAGE_ENTRIES = _struct(
    ("entry_id", LongType()),
    ("hostname", StringType()),
    ("scan_uuid", StringType()),
    ("parent_directory", StringType()),
    ("name", StringType()),
    ("type", StringType()),
    ("symlink_target", StringType()),
    ("size_bytes", LongType()),
    ("checksum", StringType()),
)

# Errors met while listing or hashing the files of a scan: the path, the stage and the message.
SCAN_ERRORS = _struct(("hostname", StringType()), ("scan_uuid", StringType()), ("name", StringType()), ("stage", StringType()),
                      ("message", StringType()))

# Lines of a scan's listings that could not be loaded.
LISTING_REJECTS = _struct(("hostname", StringType()), ("scan_uuid", StringType()), ("source_file", StringType()), ("line_no", LongType()),
                          ("line", StringType()), ("reason", StringType()))

# The scans that a store's saved views are about.
SAVED_VIEWS = _struct(("scan_uuid", StringType()), ("previous_scan_uuid", StringType()))

TABLES: dict[str, StructType] = {
    "fs_index": FS_INDEX,
    "fs_checksum": FS_CHECKSUM,
    "fs_scan_history": FS_SCAN_HISTORY,
    "listing_lines": LISTING_LINES,
    "host_accounts": HOST_ACCOUNTS,
    "file_contents": FILE_CONTENTS,
    "digest_watchlist": DIGEST_WATCHLIST,
    "path_watchlist": PATH_WATCHLIST,
    "exclude_rules": EXCLUDE_RULES,
    "run_log_lines": RUN_LOG_LINES,
    "scan_mounts": SCAN_MOUNTS,
    "image_entries": IMAGE_ENTRIES,
    "scan_errors": SCAN_ERRORS,
    "listing_rejects": LISTING_REJECTS,
    "saved_views": SAVED_VIEWS,
}

INDEX_COLUMNS = FS_INDEX.fieldNames()
CHECKSUM_COLUMNS = FS_CHECKSUM.fieldNames()
HISTORY_COLUMNS = FS_SCAN_HISTORY.fieldNames()

EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"
