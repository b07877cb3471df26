"""What happened to files between scans, how fast scans ran and what devices hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions.paths import ancestors, parent_directory
from scanledger.functions.times import duration_seconds


def scan_throughput(runs: DataFrame, index: DataFrame, checksums: DataFrame) -> DataFrame:
    """Files listed and bytes hashed per second in each run, from the times of its own walks.

    Runs whose scan has no entries are left out.  A rate is NULL if its walk did not end or took no
    whole second.
    """
    scans = runs.select("scan_uuid").distinct()
    size = F.max(F.when(F.col("type") == "f", F.col("size_bytes"))).alias("size")
    names = index.join(scans, "scan_uuid", "left_semi").groupBy("scan_uuid", "name").agg(size)
    hashed = (checksums.join(scans, "scan_uuid", "left_semi").select("scan_uuid", "name").distinct()
              .withColumn("hashed", F.lit(True)))
    done = names.join(hashed, ["scan_uuid", "name"], "left").groupBy("scan_uuid").agg(
        F.count("*").alias("files_listed"),
        F.coalesce(F.sum(F.when(F.col("hashed"), F.col("size"))), F.lit(0)).alias("bytes_hashed"))
    timed = runs.join(done, "scan_uuid").select(
        "run_id", "hostname", "scan_uuid", "files_listed", "bytes_hashed",
        duration_seconds(F.col("list_start"), F.col("list_finish")).alias("list_seconds"),
        duration_seconds(F.col("hash_start"), F.col("hash_finish")).alias("hash_seconds"))

    def rate(amount: str, seconds: str) -> F.Column:
        return F.when(F.col(seconds) > 0, F.col(amount) / F.col(seconds))

    return timed.select(
        "run_id", "hostname", "scan_uuid", "files_listed", "list_seconds",
        rate("files_listed", "list_seconds").alias("files_per_second"), "bytes_hashed", "hash_seconds",
        rate("bytes_hashed", "hash_seconds").alias("bytes_per_second"))


def storage_by_device(entries: DataFrame, mounts: DataFrame) -> DataFrame:
    """Files, their apparent size, inodes and the bytes these really hold, per host and device.

    ``entries`` are those of one scan per host.  A file lies on the scan's mount with the longest
    path that is the file or a directory above it; of two mounts at one place the later one counts.
    The mount is sought once per directory, by equi-joins with the directories above it.
    """
    files = entries.where("type = 'f'").select(
        "hostname", "scan_uuid", "name", "inode_number", "size_bytes", parent_directory(F.col("name")).alias("directory"))
    mounted = mounts.groupBy("scan_uuid", "mount_point").agg(F.max_by("device_id", "mount_id").alias("device"))
    above = files.select("scan_uuid", "directory").distinct().select(
        "scan_uuid", "directory", F.explode(ancestors(F.concat("directory", F.lit("/")))).alias("mount_point"))
    by_directory = above.join(mounted, ["scan_uuid", "mount_point"]).groupBy("scan_uuid", "directory").agg(
        F.max_by("device", F.length("mount_point")).alias("of_directory"))
    itself = mounted.select("scan_uuid", F.col("mount_point").alias("name"), F.col("device").alias("of_name"))
    placed = files.join(by_directory, ["scan_uuid", "directory"], "left").join(itself, ["scan_uuid", "name"], "left").withColumn(
        "device_id", F.coalesce("of_name", "of_directory"))

    def sizes(key: str, count: str, total: str) -> DataFrame:
        largest = placed.groupBy("hostname", "device_id", key).agg(F.max("size_bytes").alias("size"))
        return largest.groupBy("hostname", "device_id").agg(F.count("*").alias(count), F.sum("size").alias(total))

    both = sizes("name", "files", "apparent_bytes").unionByName(sizes("inode_number", "inodes", "real_bytes"), allowMissingColumns=True)
    return both.groupBy("hostname", "device_id").agg(
        *[F.max(c).alias(c) for c in ("files", "apparent_bytes", "inodes", "real_bytes")])


def explain_removed_paths(index: DataFrame, checksums: DataFrame, pairs: DataFrame, errors: DataFrame) -> DataFrame:
    """Why each path that had a checksum in a scan has none in its host's next scan.

    ``reason`` is the first that holds: ``no_data`` (the next scan has no entries), ``unhashed`` (the
    file is there), ``replaced`` (something else is there), ``hidden`` (a directory above it could not
    be listed), ``deleted``.  ``message`` is the read error of an unhashed file, if there was one.
    """
    pairs, here = pairs.select("hostname", "previous_scan_uuid", "scan_uuid"), ["scan_uuid", "name"]
    before = checksums.select(F.col("scan_uuid").alias("previous_scan_uuid"), "name").join(pairs, "previous_scan_uuid").distinct()
    lost = before.join(checksums.select(*here), here, "left_anti")
    scans = pairs.select("scan_uuid").distinct()
    listed = index.join(scans, "scan_uuid", "left_semi")
    filled = listed.select("scan_uuid").distinct().withColumn("filled", F.lit(True))
    present = listed.groupBy(*here).agg(F.max(F.col("type") == "f").alias("is_file"))
    unread = errors.where("walk = 'hash'").groupBy(*here).agg(F.min("message").alias("error"))
    found = lost.join(filled, "scan_uuid", "left").join(present, here, "left").join(unread, here, "left")
    unlisted = errors.where("walk = 'list'").select("scan_uuid", F.col("name").alias("directory")).distinct()
    # Only paths in scans with such errors are looked up by their directories.
    below = (lost.join(unlisted.select("scan_uuid").distinct(), "scan_uuid", "left_semi")
             .select(*here, F.explode(ancestors(F.col("name"))).alias("directory"))
             .join(unlisted, ["scan_uuid", "directory"], "left_semi").select(*here).distinct().withColumn("hidden", F.lit(True)))
    reason = (F.when(F.col("filled").isNull(), "no_data").when(F.col("is_file"), "unhashed")
              .when(F.col("is_file").isNotNull(), "replaced").when(F.col("hidden"), "hidden").otherwise("deleted"))
    return found.join(below, here, "left").withColumn("reason", reason).select(
        "hostname", "previous_scan_uuid", "scan_uuid", "name", "reason",
        F.when(F.col("reason") == "unhashed", F.col("error")).alias("message"))


def recovery_sources(changes: DataFrame, checksums: DataFrame, latest: DataFrame, history: DataFrame) -> DataFrame:
    """Where the former content of modified and removed files can still be had.

    ``copies`` counts the paths that hold it in the latest scans of all hosts; the source named is on
    the same host if possible, else on the smallest.  ``last_id`` is the newest scan that ever held
    the content.  Digests are summed up before they are joined, so a content that millions of files
    share does not multiply rows.
    """
    lost = changes.where("change IN ('modified', 'removed')").select("hostname", "name", "change", "old_checksum")
    held = checksums.join(lost.select(F.col("old_checksum").alias("checksum")).distinct(), "checksum", "left_semi")
    now = held.join(latest.select("scan_uuid"), "scan_uuid", "left_semi").select("hostname", "name", "checksum").distinct()
    per_host = now.groupBy("checksum", "hostname").agg(F.count("*").alias("n"), F.min("name").alias("first_name"))
    anywhere = per_host.groupBy(F.col("checksum").alias("old_checksum")).agg(
        F.sum("n").alias("copies"), F.min(F.struct("hostname", "first_name")).alias("other"))
    same_host = per_host.select(F.col("checksum").alias("old_checksum"), "hostname", F.col("first_name").alias("own_name"))
    newest = held.select("checksum", "scan_uuid").distinct().join(history.select("scan_uuid", "id"), "scan_uuid").groupBy(
        F.col("checksum").alias("old_checksum")).agg(F.max("id").alias("last_id"))
    own = F.col("own_name").isNotNull()
    return (lost.join(same_host, ["old_checksum", "hostname"], "left").join(anywhere, "old_checksum", "left")
            .join(newest, "old_checksum", "left").select(
                "hostname", "name", "change", "old_checksum", F.coalesce("copies", F.lit(0)).alias("copies"),
                F.when(own, F.col("hostname")).otherwise(F.col("other.hostname")).alias("source_hostname"),
                F.when(own, F.col("own_name")).otherwise(F.col("other.first_name")).alias("source_name"), "last_id"))


def integrity_findings(latest: DataFrame, found: dict[str, DataFrame], changes: DataFrame,
                       checksums: DataFrame) -> DataFrame:
    """One row per host and path that any check found, with all reasons, the change and the digest.

    ``found`` maps a reason to the ``hostname, name`` rows of its check; ``latest`` and
    ``checksums`` are of each host's latest scan, ``changes`` has at most one row per path.
    """
    hits = None
    for reason, rows in found.items():
        one = rows.select("hostname", "name", F.lit(reason).alias("reason"))
        hits = one if hits is None else hits.unionByName(one)
    paths = hits.groupBy("hostname", "name").agg(F.array_join(F.array_sort(F.collect_set("reason")), ",").alias("reasons"))
    digests = checksums.join(paths, ["hostname", "name"], "left_semi").groupBy("hostname", "name").agg(
        F.max("checksum").alias("checksum"))
    return (paths.join(latest.select("hostname", "scan_uuid"), "hostname")
            .join(changes.select("hostname", "name", "change"), ["hostname", "name"], "left")
            .join(digests, ["hostname", "name"], "left")
            .select("hostname", "scan_uuid", "name", "reasons", "change", "checksum"))
