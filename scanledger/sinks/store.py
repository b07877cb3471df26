"""The store: a folder holding the tables as Parquet.

``fs_index`` and ``fs_checksum`` are partitioned by ``hostname`` and ``scan_uuid``, so readers of one
scan prune to it.  Every write adds new folders and makes them current by one commit (see
:mod:`scanledger.commits`); until then the store is as before, and a rerun starts afresh.  The history
is the marker of complete scans: :func:`scanledger.operators.entries.committed` shows a scan only once
it is registered, which always happens after its rows are written.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanledger import schemas
from scanledger.commits import BY_SCAN, LOG_SCHEMA, commit, current
from scanledger.files import children
from scanledger.operators.history import numbered_in_order
from scanledger.sources.tables import exists, read_table

PARTITIONS = ["hostname", "scan_uuid"]
SCAN_TABLES = ["fs_index", "fs_checksum"]
FLAT_TABLES = ["fs_scan_history", "listing_lines", "host_accounts", "file_contents",
               "digest_watchlist", "path_watchlist", "exclude_rules"]


def table_dir(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/{table}"


def write_generation(df: DataFrame, store: str, table: str, scans: DataFrame | None = None) -> DataFrame:
    """Write rows as a new generation of a table; the log rows that would make it current.

    Rows of scan tables are dealt out by scan, but Spark splits a large scan over several tasks and
    files; each file is sorted by name.  ``scans`` (``scan_uuid``) names scans to replace even if
    they have no rows any more.
    """
    spark, generation, folder = df.sparkSession, uuid.uuid4().hex, table_dir(store, table)
    if exists(spark, f"{folder}.parquet") or any(not name.startswith("generation=") for name in children(spark, folder)):
        raise ValueError(f"{store} holds {table} in a form that can only be read; load it into a new folder with import_tables")
    path = f"{folder}/generation={generation}"
    rows = df.select(*schemas.TABLES[table].fieldNames())
    if table not in BY_SCAN:
        rows.write.parquet(path)
        part = generation if table == "fs_scan_history" else ""
        return spark.createDataFrame([(table, part, generation)], LOG_SCHEMA)
    order = [c for c in ("name", "line_no") if c in rows.columns]
    rows.hint("rebalance", *PARTITIONS).sortWithinPartitions(*PARTITIONS, *order).write.partitionBy(*PARTITIONS).parquet(path)
    written = spark.createDataFrame([], "scan_uuid string")
    if any(name.startswith("hostname=") for name in children(spark, path)):
        written = spark.read.schema("hostname string, scan_uuid string").parquet(path).select("scan_uuid").distinct()
    changes = written.withColumn("generation", F.lit(generation))
    if scans is not None:
        gone = scans.select("scan_uuid").distinct().join(written, "scan_uuid", "left_anti")
        changes = changes.unionByName(gone.withColumn("generation", F.lit(None).cast("string")))
    return changes.select(F.lit(table).alias("table_name"), F.col("scan_uuid").alias("part"), "generation")


def write_tables(store: str, tables: dict[str, DataFrame], scans: DataFrame | None = None) -> None:
    """Write rows of several tables and make them current together.

    In tables kept by scan they replace the scans present and those named by ``scans``, in the history
    they are added, and other tables they replace.
    """
    changes = [write_generation(df, store, table, scans) for table, df in tables.items()]
    every = functools.reduce(DataFrame.unionByName, changes)
    commit(every.sparkSession, store, lambda last: every)


def write_scans(df: DataFrame, store: str, table: str) -> None:
    """Write rows of whole scans, replacing only the scans present."""
    write_tables(store, {table: df})


def read_store_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A table of the store; an absent table reads as empty."""
    if not exists(spark, table_dir(store, table)):
        return spark.createDataFrame([], schemas.TABLES[table])
    return read_table(spark, store, table)


def import_tables(spark: SparkSession, source: str, store: str, tables: Sequence[str] | None = None) -> None:
    """Load flat exports of the tables (``<source>/<table>.parquet``) into a store folder."""
    write_tables(store, {table: read_table(spark, source, table) for table in tables or SCAN_TABLES + FLAT_TABLES})


def duplicate_path_scans(index: DataFrame, checksums: DataFrame) -> DataFrame:
    """Scans in which some table holds two rows with the same name."""
    def dup(df: DataFrame) -> DataFrame:
        return df.groupBy("scan_uuid", "name").count().where("count > 1").select("scan_uuid")

    return dup(index).unionByName(dup(checksums)).distinct()


def store_snapshot(spark: SparkSession, store: str, index: DataFrame, checksums: DataFrame) -> DataFrame:
    """Write whole scans to the store, refusing any scan whose rows repeat a path.

    Returns one row per scan: ``hostname``, ``scan_uuid``, ``index_rows``,
    ``checksum_rows`` and ``status`` (``stored`` or ``refused``).  Writing a
    scan again replaces it, so a retry changes nothing; scans not in the input
    are left alone.
    """
    refused = duplicate_path_scans(index, checksums).withColumn("refused", F.lit(True))
    ix = index.groupBy("scan_uuid").agg(F.count("*").alias("index_rows"), F.min("hostname").alias("h1"))
    cs = checksums.groupBy("scan_uuid").agg(F.count("*").alias("checksum_rows"), F.min("hostname").alias("h2"))
    report = (
        ix.join(cs, "scan_uuid", "full")
        .join(refused, "scan_uuid", "left")
        .select(
            F.least("h1", "h2").alias("hostname"),
            "scan_uuid",
            F.coalesce("index_rows", F.lit(0)).alias("index_rows"),
            F.coalesce("checksum_rows", F.lit(0)).alias("checksum_rows"),
            F.when(F.col("refused"), F.lit("refused")).otherwise(F.lit("stored")).alias("status"),
        )
    )
    report = report.checkpoint()
    ok = report.where("status = 'stored'").select("scan_uuid")
    write_tables(store, {"fs_index": index.join(ok, "scan_uuid", "left_semi"),
                         "fs_checksum": checksums.join(ok, "scan_uuid", "left_semi")})
    return report


def register_scans(spark: SparkSession, store: str, scans: DataFrame) -> DataFrame:
    """Append history rows for scans not yet registered, with the next ids in start-time order.

    ``scans`` holds ``scan_uuid``, ``hostname``, ``scan_time_start``, ``scan_time_finish`` and
    ``version``.  If another writer commits first, ids are given again, so no id is given twice.
    Returns the rows added; a rerun adds nothing.
    """
    # New registrations are few (one per scan), so one ordered window over them is cheap.
    number = F.row_number().over(Window.orderBy("scan_time_start", "scan_uuid"))
    offered = scans.dropDuplicates(["scan_uuid"]).checkpoint()
    return _append_history(spark, store, offered, lambda rows: rows.withColumn("number", number)).select(
        *schemas.FS_SCAN_HISTORY.fieldNames())


def _append_history(spark: SparkSession, store: str, offered: DataFrame, numbered: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Register the scans of ``offered`` that the history lacks; ``numbered`` gives them a ``number`` from 1."""
    added = []

    def prepare(last: int) -> DataFrame:
        history = read_store_table(spark, store, "fs_scan_history")
        top = history.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top"))
        rows = numbered(offered.join(history.select("scan_uuid"), "scan_uuid", "left_anti")).crossJoin(top).withColumn(
            "id", (F.col("top") + F.col("number")).cast("bigint")).drop("top", "number").checkpoint()
        added.append(rows)
        return write_generation(rows, store, "fs_scan_history")

    commit(spark, store, prepare)
    return added[-1]


def merge_databases(spark: SparkSession, store: str, index: DataFrame, checksums: DataFrame, history: DataFrame) -> DataFrame:
    """Merge databases that hosts keep of their own scans into a store with one history.

    ``hostname`` tells whose database a row is from; each has its own history ids.  The new ids follow
    the time a scan started or, if a clock went back, the latest start among the host's earlier scans,
    then host and own id: so every host's scans keep their order.  Entries and checksums are written
    as they are, also those of scans without a history row, and the history only after them.  Scans
    that the store has registered are passed over, so merging again adds nothing and a later merge
    gives higher ids.

    Returns the scans added: ``id``, ``hostname``, ``own_id``, ``scan_uuid`` and the ``index_rows`` and
    ``checksum_rows`` stored under that host and scan.
    """
    known = read_store_table(spark, store, "fs_scan_history").select("scan_uuid")
    new = {table: rows.join(known, "scan_uuid", "left_anti") for table, rows in zip(SCAN_TABLES, (index, checksums))}
    write_tables(store, new)
    earlier = Window.partitionBy("hostname").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    offered = history.withColumn("reached", F.max("scan_time_start").over(earlier)).withColumnRenamed("id", "own_id").checkpoint()
    added = _append_history(spark, store, offered, lambda rows: numbered_in_order(rows, "reached", "hostname", "own_id"))
    for table, count in zip(SCAN_TABLES, ("index_rows", "checksum_rows")):
        counts = read_store_table(spark, store, table).groupBy(*PARTITIONS).agg(F.count("*").alias(count))
        added = added.join(counts, PARTITIONS, "left")
    return added.select("id", "hostname", "own_id", "scan_uuid", *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("index_rows", "checksum_rows")])


def compact_store(spark: SparkSession, store: str) -> DataFrame:
    """Rewrite the scans that hold exact repeated rows, without them.

    Both tables change by one commit, after all new files are complete.  Returns per scan the row
    counts before and after; a rerun changes nothing.
    """
    counted, rewritten = [], {}
    for table, tag in (("fs_index", "index"), ("fs_checksum", "checksum")):
        rows = read_store_table(spark, store, table)
        copies = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
        counts = copies.groupBy("scan_uuid").agg(
            F.min("hostname").alias(f"{tag}_host"), F.sum("copies").alias(f"{tag}_before"), F.count("*").alias(f"{tag}_after")).checkpoint()
        repeated = counts.where(F.col(f"{tag}_after") < F.col(f"{tag}_before")).select("scan_uuid")
        rewritten[table] = rows.join(repeated, "scan_uuid", "left_semi").distinct()
        counted.append(counts)
    write_tables(store, rewritten)
    return counted[0].join(counted[1], "scan_uuid", "full").select(
        "scan_uuid",
        F.least("index_host", "checksum_host").alias("hostname"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ["index_before", "index_after", "checksum_before", "checksum_after"]],
    )


def prune_plan(history: DataFrame, keep: int = 3) -> DataFrame:
    """``keep`` or ``drop`` for every history row: each host keeps its ``keep`` newest scans."""
    w = Window.partitionBy("hostname").orderBy(F.desc("id"))
    return history.select(
        "id", "scan_uuid", "hostname",
        F.when(F.row_number().over(w) <= keep, F.lit("keep")).otherwise(F.lit("drop")).alias("action"),
    )


def prune_old_scans(spark: SparkSession, store: str, keep: int = 3) -> DataFrame:
    """Drop all but each host's ``keep`` newest scans from the store; scans without a history row stay.

    Entries, checksums and history rows go by one commit.  Files are left to an administrator, who
    finds them by :func:`scanledger.commits.superseded`.  Returns the plan.
    """
    plans = []

    def prepare(last: int) -> DataFrame:
        history = read_store_table(spark, store, "fs_scan_history")
        plans.append(prune_plan(history, keep).checkpoint())
        dropped = plans[-1].where("action = 'drop'").select(F.col("scan_uuid").alias("part")).distinct()
        used = current(spark, store, last)
        gone = used.where(F.col("table_name").isin(SCAN_TABLES)).join(dropped, "part", "left_semi").unionByName(
            used.where("table_name = 'fs_scan_history'"))
        kept = history.join(plans[-1].where("action = 'keep'").select("id"), "id", "left_semi")
        return gone.withColumn("generation", F.lit(None).cast("string")).unionByName(write_generation(kept, store, "fs_scan_history"))

    commit(spark, store, prepare)
    return plans[-1]


def upsert_host_accounts(spark: SparkSession, store: str, incoming: DataFrame) -> DataFrame:
    """Merge account rows into the store's account table: per (host, kind, id) the highest account_id wins.

    Names are kept exactly.  The merged table takes the place of the stored one by one commit, so a
    stop loses nothing and merging the same input again changes nothing.
    """
    win = F.max_by(F.struct("account_name", "account_id"), "account_id")

    def prepare(last: int) -> DataFrame:
        held = read_store_table(spark, store, "host_accounts")
        merged = held.unionByName(incoming.select(*held.columns)).groupBy("hostname", "kind", "numeric_id").agg(win.alias("w"))
        return write_generation(merged.select("hostname", "kind", "numeric_id", "w.*"), store, "host_accounts")

    commit(spark, store, prepare)
    return read_table(spark, store, "host_accounts").select("hostname", "kind", "numeric_id", "account_name", "account_id")
