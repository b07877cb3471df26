"""Streaming jobs: each reads a table as a stream of files and keeps an output table current.

Every job runs ``foreachBatch`` with a checkpoint folder, so a restart
resumes after the last committed batch.  Batch writes are idempotent (an
anti-join against what is already written, or a replace of the partitions a
batch touches), so a batch replayed after a stop neither loses nor repeats
rows.  State lives in tables, not in executor memory, which keeps it
bounded by the data rather than by the heap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scanledger import schemas
from scanledger.files import remove_own
from scanledger.functions.times import cut_to
from scanledger.operators import diffs, history, lookups
from scanledger.sinks.store import PARTITIONS, exists, table_dir
from scanledger.sources import listings

#: Up to this many keys of landed rows are named in a filter, which leaves other partitions unread; more go by a join.
LISTED_KEYS = 1000


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A table's files as a stream, ``files_per_batch`` files per micro-batch."""
    return spark.readStream.schema(schemas.TABLES[table]).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _replace(rows: DataFrame, touched: DataFrame, key: str, path: str) -> None:
    """Replace the partitions of all ``touched`` keys, also of those that have no rows any more.

    Spark leaves a partition alone that gets no row, so each gets one that holds nothing but its key;
    :func:`read_output` leaves these out.
    """
    (rows.unionByName(touched.select(key).distinct(), allowMissingColumns=True)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path))


def _under_landed(kept: DataFrame, landed: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The values of ``key`` that landed rows have, and the rows of a kept table partitioned by it under these (NULL equal to NULL).

    Few values are looked up here, so that using them doesn't read the landed rows again.
    """
    keys = landed.select(key).distinct()
    few = [r[0] for r in keys.limit(LISTED_KEYS + 1).collect()]
    if len(few) > LISTED_KEYS:
        other = keys.withColumnRenamed(key, "landed_key")
        return keys, kept.join(other, F.col(key).eqNullSafe(F.col("landed_key")), "left_semi")
    rows = kept.where(F.col(key).isin(few) | (F.col(key).isNull() & F.lit(None in few)))
    return kept.sparkSession.createDataFrame([(value,) for value in few], keys.schema), rows


#: The tables that the jobs keep, with their columns.
OUTPUTS = {
    "index_rows": StructType([schemas.LISTING_LINES["line_no"], *schemas.FS_INDEX, schemas.LISTING_LINES["source_file"]]),
    "index_rejects": "line_no long, line string, reason string, source_file string",
    "changed": "name string, hostname string, previous_scan_uuid string, scan_uuid string",
    "alerts": "hostname string, scan_uuid string, name string, checksum string, label string",
    "activity": "window_start timestamp_ntz, scans long, hosts long, unfinished long",
    "fs_index": schemas.FS_INDEX,
}
#: Rows without this column aren't shown: an alert needs a host, and the others only mark a replaced partition.
NEEDED = {"index_rows": "line_no", "index_rejects": "line_no", "changed": "name", "alerts": "hostname"}


def read_output(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The rows of one of the ``OUTPUTS`` kept below ``out``; none if nothing has arrived yet."""
    rows = _read(spark, table_dir(out, table), OUTPUTS[table])
    return rows.where(F.col(NEEDED[table]).isNotNull()) if table in NEEDED else rows


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def import_listings_stream(spark: SparkSession, source: str, out: str, available_now: bool = True) -> StreamingQuery:
    """Parse index listing lines as they land into ``out/index_rows`` and ``out/index_rejects``.

    Landed lines are kept in ``out/landed`` partitioned by file.  Each batch
    re-groups only the files it touched, over all their landed lines, so an
    entry split across two batches is still joined; the typed rows and
    rejects of those files are replaced as a whole.
    """
    landed = table_dir(out, "landed")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(listings.file_kind(F.col("source_file")) == "index")
        batch.write.mode("append").partitionBy("source_file").parquet(landed)
        touched, lines = _under_landed(spark.read.schema(schemas.LISTING_LINES).parquet(landed), batch, "source_file")
        lines = lines.dropDuplicates(["source_file", "line_no"])
        # Both tables come from the same records, which are parsed once; only rejects show their line.
        records = listings.typed_records(lines).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        parsed = table_dir(out, f"_parsed-{uuid.uuid4().hex}")
        records.write.parquet(parsed)
        records = spark.read.schema(records.schema).parquet(parsed)
        for df, name in zip(listings.split_records(records), ("index_rows", "index_rejects")):
            _replace(df, touched, "source_file", table_dir(out, name))
        remove_own(spark, parsed)

    return _run(read_stream(spark, source, "listing_lines"), handle, table_dir(out, "_checkpoint"), available_now)


def watchlist_alerts_stream(spark: SparkSession, source: str, watchlist: DataFrame, out: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append one alert per (host, scan, path, digest) holding a watched digest to ``out/alerts``."""
    alerts = table_dir(out, "alerts")
    cols = ["hostname", "scan_uuid", "name", "checksum", "label"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        hits = lookups.find_by_checksum(batch, watchlist)
        seen = _read(spark, alerts, OUTPUTS["alerts"])
        new = hits.join(seen, ["hostname", "scan_uuid", "name", "checksum"], "left_anti").select(*cols)
        new.write.mode("append").parquet(alerts)

    return _run(read_stream(spark, source, "fs_checksum"), handle, table_dir(out, "_checkpoint"), available_now)


def changed_paths_stream(spark: SparkSession, source: str, checksums: DataFrame, out: str,
                         available_now: bool = True) -> StreamingQuery:
    """As scans are registered, keep ``out/changed`` equal to the diff of every consecutive same-host pair.

    Baselines follow history ids, not arrival order: a scan registered late
    also re-computes the pair of the same host's next scan.
    """
    seen_path = table_dir(out, "history_seen")
    changed = table_dir(out, "changed")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(seen_path)
        seen = spark.read.schema(schemas.FS_SCAN_HISTORY).parquet(seen_path).dropDuplicates(["id"])
        pairs = history.consecutive_pairs(seen)
        new_ids = batch.select("id", "hostname")
        # A new row changes its own pair and the pair of the same host's next row.
        nxt = pairs.alias("p").join(new_ids.alias("n"), "hostname").where("p.id > n.id").groupBy("n.id").agg(
            F.min("p.id").alias("next_id"))
        affected = new_ids.select("id").unionByName(nxt.select(F.col("next_id").alias("id"))).distinct()
        todo = pairs.join(affected, "id", "left_semi").select("hostname", "previous_scan_uuid", "scan_uuid")
        keys = ["hostname", "previous_scan_uuid", "scan_uuid"]
        result = diffs.changed_names(checksums, todo, keys).select(*keys, "name")
        _replace(result, todo, "scan_uuid", changed)

    return _run(read_stream(spark, source, "fs_scan_history"), handle, table_dir(out, "_checkpoint"), available_now)


def scan_activity_stream(spark: SparkSession, source: str, out: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``out/activity`` as hourly counts of scans started, hosts and unfinished scans.

    Late rows land in their own hour: each batch re-computes only the hours it touched.
    """
    seen_path = table_dir(out, "history_seen")
    activity = table_dir(out, "activity")
    hour = cut_to(F.col("scan_time_start"), 13, ":00:00")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(seen_path)
        seen = spark.read.schema(schemas.FS_SCAN_HISTORY).parquet(seen_path).dropDuplicates(["id"])
        hours = batch.where(F.col("scan_time_start").isNotNull()).select(hour.alias("window_start")).distinct()
        rows = seen.where(F.col("scan_time_start").isNotNull()).withColumn("window_start", hour)
        agg = rows.join(hours, "window_start", "left_semi").groupBy("window_start").agg(
            F.count("*").alias("scans"),
            F.count_distinct("hostname").alias("hosts"),
            F.count(F.when(F.col("scan_time_finish").isNull(), 1)).alias("unfinished"),
        ).withColumn("hour_key", F.regexp_replace(F.substring(F.col("window_start").cast("string"), 1, 13), "[- ]", ""))
        (agg.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("hour_key").parquet(activity))

    return _run(read_stream(spark, source, "fs_scan_history"), handle, table_dir(out, "_checkpoint"), available_now)


def dedup_index_stream(spark: SparkSession, source: str, out: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct index row once to ``out/fs_index`` (NULLs equal to NULLs)."""
    target = table_dir(out, "fs_index")
    cols = schemas.INDEX_COLUMNS

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*cols, F.lit(False).alias("kept"))
        if exists(spark, target):
            _, have = _under_landed(spark.read.schema(schemas.FS_INDEX).parquet(target), batch, "scan_uuid")
            rows = rows.unionByName(have.select(*cols, F.lit(True).alias("kept")))
        new = rows.groupBy(*cols).agg(F.max("kept").alias("kept")).where(~F.col("kept")).select(*cols)
        # Without this every task would write a file for each scan.
        new.hint("rebalance", *PARTITIONS).write.mode("append").partitionBy(*PARTITIONS).parquet(target)

    return _run(read_stream(spark, source, "fs_index"), handle, table_dir(out, "_checkpoint"), available_now)
