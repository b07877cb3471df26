"""Version histories: each file's states over the scans of its host, one row per unbroken run of scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanledger.session import checkpointed

#: Up to this many new scans are named in a filter.
LISTED_SCANS = 1000
STATE = ["type", "permissions_num", "user_id", "group_id", "size_bytes", "last_modification_time",
         "symlink_target", "checksum"]
COLUMNS = ["hostname", "name", *STATE, "first_id", "last_id", "scans", "is_current"]


def version_history(index: DataFrame, checksums: DataFrame, history: DataFrame) -> DataFrame:
    """One row per host, name, state and unbroken run of the host's registered scans that have entries.

    For each scan, the rows with ``first_id <= id <= last_id`` are its distinct names and states.
    """
    return _runs(index, checksums, _numbered(_present(index, history))).select(*COLUMNS)


def extend_version_history(stored: DataFrame, index: DataFrame, checksums: DataFrame, history: DataFrame) -> DataFrame:
    """``stored`` with the scans that it lacks; equal to a new :func:`version_history` over all scans.

    Of most hosts only the entries of scans newer than the newest stored one are read.  Where an older
    scan got its entries late, the host's history is made anew.  Scans that are no longer in the
    tables stay in the history.
    """
    present = checkpointed(_present(index, history))
    known = stored.groupBy("hostname").agg(F.max("last_id").alias("known_id"))
    late = _late_hosts(stored, present, known).withColumn("late", F.lit(True))
    placed = checkpointed(present.join(known, "hostname", "left").join(late, "hostname", "left"))
    wanted = placed.where("late OR known_id IS NULL OR id > known_id").select(*present.columns)
    scans = _numbered(wanted)
    uuids = [r[0] for r in wanted.select("scan_uuid").distinct().limit(LISTED_SCANS + 1).collect()]
    if len(uuids) <= LISTED_SCANS:  # a list prunes partitions and row groups; more scans go by the join alone
        index, checksums = (df.where(F.col("scan_uuid").isin(uuids)) for df in (index, checksums))
    fresh = _runs(index, checksums, scans).withColumn("touches", F.col("first_seq") == 1)
    stored = stored.join(late, "hostname", "left_anti")
    newest = known.select("hostname", F.col("known_id").alias("last")).unionByName(
        scans.select("hostname", F.col("id").alias("last"))).groupBy("hostname").agg(F.max("last").alias("newest"))
    # A run that reached the host's newest stored scan goes on in one that starts with the first new scan.
    both = stored.withColumn("touches", F.col("is_current")).unionByName(fresh.drop("first_seq"))
    run = F.when(~F.col("touches"), F.col("first_id")).alias("run")
    return both.groupBy("hostname", "name", *STATE, run).agg(
        F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"), F.sum("scans").alias("scans"),
    ).join(newest, "hostname").withColumn("is_current", F.col("last_id") == F.col("newest")).select(*COLUMNS)


def _late_hosts(stored: DataFrame, present: DataFrame, known: DataFrame) -> DataFrame:
    """Hosts with a scan that has entries now and is older than the newest stored one, but isn't in ``stored``.

    Such a scan lies inside a stored run that counts fewer scans than there are, or outside all runs.
    Only different runs matter, of which a host has few, whatever the number of its files.
    """
    runs = stored.select("hostname", "first_id", "last_id", "scans").distinct()
    seq = _numbered(present).select("hostname", "id", "seq")
    ends = [seq.toDF("hostname", f"{end}_id", f"{end}_seq") for end in ("first", "last")]
    longer = runs.join(ends[0], ["hostname", "first_id"]).join(ends[1], ["hostname", "last_id"]).where(
        "last_seq - first_seq + 1 > scans").select("hostname")
    old = present.join(known, "hostname").where("id <= known_id").select("hostname", "id", F.lit(None).cast("long").alias("last_id"))
    reached = F.max("last_id").over(Window.partitionBy("hostname").orderBy("id"))
    places = old.unionByName(runs.select("hostname", F.col("first_id").alias("id"), "last_id")).withColumn("reached", reached)
    outside = places.where("last_id IS NULL AND (reached IS NULL OR reached < id)").select("hostname")
    return longer.unionByName(outside).distinct()


def _present(index: DataFrame, history: DataFrame) -> DataFrame:
    """The registered scans that have entries."""
    return history.select("hostname", "scan_uuid", "id").distinct().join(
        index.select("scan_uuid").distinct(), "scan_uuid", "left_semi")


def _numbered(scans: DataFrame) -> DataFrame:
    """Scans numbered per host from 1, and whether they are the last."""
    order = Window.partitionBy("hostname").orderBy("id")
    return scans.select("*", F.row_number().over(order).alias("seq"), F.lead("id").over(order).isNull().alias("last"))


def _runs(index: DataFrame, checksums: DataFrame, scans: DataFrame) -> DataFrame:
    digests = checksums.join(scans, "scan_uuid", "left_semi").select("scan_uuid", "name", "checksum").distinct()
    states = index.drop("hostname").join(scans, "scan_uuid").join(digests, ["scan_uuid", "name"], "left").select(
        "hostname", "name", *STATE, "seq", "id", "last").distinct()
    key = ["hostname", "name", *STATE]
    place = F.row_number().over(Window.partitionBy(*key).orderBy("seq"))
    return states.withColumn("run", F.col("seq") - place).groupBy(*key, "run").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("scans"),
        F.max("last").alias("is_current"), F.min("seq").alias("first_seq")).drop("run")
