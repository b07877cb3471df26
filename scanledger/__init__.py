"""scanledger: file inventories and integrity checks as Spark jobs.

Each scan of a file tree is a snapshot of two large tables, ``fs_index``
(one row per directory entry) and ``fs_checksum`` (one MD5 per regular file),
registered in a small ``fs_scan_history``.  The operators in
:mod:`scanledger.operators` are plain functions over DataFrames; the jobs in
:mod:`scanledger.plans` read a store folder and run them.
"""

__version__ = "0.1.0"
